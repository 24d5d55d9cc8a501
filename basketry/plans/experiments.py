"""Experiment analysis jobs over a folder holding ``ab_test_data``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from basketry.config import stable_token
from basketry.operators import experiments, resampling
from basketry.plans.segments import default_output
from basketry.sources.tables import ShopTables

log = logging.getLogger(__name__)


def _experiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).experiment()


def ab_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-arm users, converters, conversion rate and average order value."""
    return experiments.ab_summary(_experiment(spark, source_dir))


def ab_contingency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed and expected users per arm and outcome."""
    return experiments.ab_contingency(_experiment(spark, source_dir))


def chi_square_test(spark: SparkSession, source_dir: str, correction: bool = True) -> DataFrame:
    """Chi-square test of arm against conversion."""
    return experiments.chi_square_test(_experiment(spark, source_dir), correction)


def welch_t_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Welch t-test of converters' purchase amounts."""
    return experiments.welch_t_test(_experiment(spark, source_dir))


def ab_test_analysis(spark: SparkSession, source_dir: str, alpha: float = 0.05, show: bool = True) -> DataFrame:
    """Both tests with significance at ``alpha``; with ``show`` the per-arm summary is logged first."""
    experiment = _experiment(spark, source_dir)
    if show:
        for r in experiments.ab_summary(experiment).collect():
            log.info("arm summary: %s", r.asDict())
    return experiments.ab_test_analysis(experiment, alpha)


def ab_revenue_interval(spark: SparkSession, source_dir: str, replicates: int = resampling.REPLICATES) -> DataFrame:
    """How much more revenue per user the treatment arm brings, with a 95% confidence interval."""
    return resampling.ab_revenue_interval(_experiment(spark, source_dir), replicates)


def experiment_from_log(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, alpha: float = 0.05
) -> DataFrame:
    """Turn the raw checkout log into the experiment's user table, and run both tests on it.

    The table goes to ``output_dir`` (default: a folder for this source below the shared
    work folder), replacing earlier contents, and the tests to ``<output_dir>_tests``. How many
    users saw both arms, and so were left out, is logged with them.
    """
    users, in_both_arms = experiments.experiment_users(ShopTables(spark, source_dir).raw("checkout_events"))
    target = output_dir or default_output(spark, f"experiment_users_{stable_token(source_dir)}")
    users.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    log.info("users left out, assigned to both arms: %d", in_both_arms.count())
    experiments.ab_test_analysis(written, alpha).write.mode("overwrite").parquet(f"{target}_tests")
    for row in spark.read.parquet(f"{target}_tests").collect():
        log.info("test: %s", row.asDict())
    return written
