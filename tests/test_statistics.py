"""Experiment statistics against independently computed values."""

from __future__ import annotations

import math

import pytest

from basketry.operators import experiments
from tests.fixtures import experiment_rows


def _frame(spark, control, treatment):
    (spec, rows), = experiment_rows(control, treatment).items()
    return spark.createDataFrame(rows, spec.struct)


def _conversions(converted, total):
    return [(1, 10.0)] * converted + [(0, 0.0)] * (total - converted)


def test_chi_square_with_continuity_correction(spark):
    exp = _frame(spark, _conversions(10, 100), _conversions(20, 100))
    row = experiments.chi_square_test(exp).first()
    assert row["dof"] == 1
    assert row["statistic"] == pytest.approx(3.176471, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.074706, abs=1e-6)
    plain = experiments.chi_square_test(exp, correction=False).first()
    assert plain["statistic"] == pytest.approx(3.921569, abs=1e-6)
    # One degree of freedom: the tail equals erfc(sqrt(x / 2)).
    assert plain["p_value"] == pytest.approx(math.erfc(math.sqrt(plain["statistic"] / 2)), rel=1e-9)


def test_correction_stops_at_zero(spark):
    row = experiments.chi_square_test(_frame(spark, _conversions(10, 20), _conversions(11, 21))).first()
    assert row["statistic"] == 0
    assert row["p_value"] == pytest.approx(1.0)


def test_no_degrees_of_freedom(spark):
    row = experiments.chi_square_test(_frame(spark, _conversions(0, 5), _conversions(0, 7))).first()
    assert (row["statistic"], row["dof"], row["p_value"]) == (0.0, 0, 1.0)


def test_contingency_includes_empty_cells(spark):
    rows = experiments.ab_contingency(_frame(spark, _conversions(0, 5), _conversions(2, 7))).collect()
    cells = {(r["group"], r["converted"]): (r["observed"], r["expected"]) for r in rows}
    assert cells[("Control", 1)] == (0, pytest.approx(5 * 2 / 12))
    assert len(cells) == 4


def test_welch_t_test(spark):
    control = [(1, a) for a in (40, 50, 60, 55)]
    treatment = [(1, a) for a in (62, 70, 81, 66, 74)]
    row = experiments.welch_t_test(_frame(spark, control, treatment)).first()
    assert row["statistic"] == pytest.approx(-3.593876, abs=1e-6)
    assert row["dof"] == pytest.approx(6.015033, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.011402, abs=1e-6)


def test_welch_needs_two_amounts_per_arm(spark):
    row = experiments.welch_t_test(_frame(spark, [(1, 10.0), (0, 0.0)], [(1, 20.0), (1, 30.0)])).first()
    assert row["n_control"] == 1 and row["statistic"] is None and row["p_value"] is None


def test_summary_rounds_half_to_even_and_uses_positive_amounts(spark):
    # 1 converter in 8 users: 12.5%; amounts 10.125 is not representable in cents, use 10.12 and 10.13.
    control = [(1, 10.12), (0, 10.13)] + [(0, 0.0)] * 6 + [(0, None)]
    row = {r["group"]: r for r in experiments.ab_summary(_frame(spark, control, [(1, 5.0)])).collect()}["Control"]
    assert row["total_users"] == 9 and row["converted_users"] == 1
    assert row["conversion_rate"] == 11.11
    assert row["average_order_value"] == 10.12  # 10.125 rounds to even


def test_analysis_reports_direction_and_significance(spark):
    exp = _frame(spark, _conversions(10, 100), _conversions(20, 100))
    rows = {r["test"]: r for r in experiments.ab_test_analysis(exp).collect()}
    assert rows["conversion"]["difference"] == pytest.approx(0.10)
    assert rows["conversion"]["significant"] is False
    assert rows["order_value"]["p_value"] is None and rows["order_value"]["significant"] is False
