"""Distribution tails for the experiment tests.

Spark ships Apache Commons Math, so the tails are evaluated JVM-side with
``java_method`` on the one-row test results: no Python round trip and no SciPy.
A NULL argument would fail the reflective call, so every call is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _java_double(cls: str, method: str, *args: Column) -> Column:
    return F.java_method(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X > statistic) for X ~ chi-square(dof): the regularized upper gamma Q(dof/2, statistic/2)."""
    call = _java_double(_GAMMA, "regularizedGammaQ", dof / F.lit(2.0), statistic / F.lit(2.0))
    return F.when(statistic.isNotNull() & dof.isNotNull() & (dof > 0), call)


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided tail P(|T| > |t|) for T ~ Student-t(dof): I_{dof/(dof+t^2)}(dof/2, 1/2)."""
    x = dof / (dof + t * t)
    call = _java_double(_BETA, "regularizedBeta", x, dof / F.lit(2.0), F.lit(0.5))
    return F.when(t.isNotNull() & dof.isNotNull() & (dof > 0), call)
