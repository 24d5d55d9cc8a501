"""Confidence intervals by resampling, for measures too skewed for a t-test.

Users with the same amount are drawn together: among n of them, each is drawn a Poisson
number of times, and so all of them are. A replicate therefore costs one number for each
distinct amount, not for each user, and all replicates come from one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.experiments import CONTROL, TREATMENT

#: With so many replicates, an end of a 95% interval is off by 0.35% of the interval's length (standard error).
REPLICATES = 40_000


def _draw(batches: Iterator[pa.RecordBatch], replicates: int) -> Iterator[pa.RecordBatch]:
    """Rows (arm, cents, users) to rows (arm, replicate, cents, users) as drawn, summed over the task.

    The amount is the seed, so neither the order of rows nor their tasks change a draw.
    """
    drawn: dict[int, np.ndarray] = {}
    for batch in batches:
        for arm, cents, users in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            times = np.random.default_rng([arm, int(cents < 0), abs(cents)]).poisson(users, replicates)
            total = drawn.setdefault(arm, np.zeros((2, replicates), dtype=np.int64))
            total += [times * cents, times]
    for arm, (cents, users) in drawn.items():
        columns = np.full(replicates, arm), np.arange(replicates), cents, users
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["arm", "replicate", "cents", "users"])


def ab_revenue_interval(experiment: DataFrame, replicates: int = REPLICATES, confidence: float = 0.95) -> DataFrame:
    """Difference in revenue per user between the arms, buyers or not, with a confidence interval.

    The interval holds the middle ``confidence`` of the differences found when each arm's
    users are drawn anew with replacement. Users without an amount are left out. Means and
    difference are exact; if an arm is empty, what needs it is NULL. Returns one row.
    """
    arm = F.when(F.col("group") == CONTROL, 0).when(F.col("group") == TREATMENT, 1)
    cents = (F.col("purchase_amount") * 100).cast("long")
    known = experiment.where("purchase_amount is not null").select(arm.alias("arm"), cents.alias("cents")).where("arm is not null")
    amounts = known.groupBy("arm", "cents").agg(F.count(F.lit(1)).alias("users"))

    def of_arm(number: int, value: str) -> F.Column:
        return F.sum(F.when(F.col("arm") == number, F.col(value)))

    sums = amounts.withColumn("total", (F.col("cents") * F.col("users")).cast("decimal(38,0)")).agg(
        *(F.coalesce(of_arm(k, "users"), F.lit(0)).alias(f"{name}_users") for k, name in enumerate(("control", "treatment"))),
        *(of_arm(k, "total").alias(f"total_{k}") for k in (0, 1)),
    )
    means = [
        (F.col(f"total_{k}").cast("double") / 100 / F.nullif(F.col(f"{name}_users"), F.lit(0))).alias(f"{name}_mean")
        for k, name in enumerate(("control", "treatment"))
    ]
    summary = sums.select("control_users", "treatment_users", *means)

    drawn = amounts.mapInArrow(partial(_draw, replicates=replicates), "arm long, replicate long, cents long, users long")
    per_replicate = drawn.groupBy("replicate").agg(
        *(of_arm(k, value).alias(f"{value}_{k}") for k in (0, 1) for value in ("cents", "users"))
    )
    # The number of users drawn varies; what that adds to the sum is taken off at the arm's mean.
    moves = [
        (F.col(f"cents_{k}") / 100 - F.col(f"users_{k}") * F.col(f"{name}_mean")) / F.col(f"{name}_users")
        for k, name in enumerate(("control", "treatment"))
    ]
    difference = F.col("treatment_mean") - F.col("control_mean")
    outside = (1 - confidence) / 2
    ends = per_replicate.join(F.broadcast(summary)).agg(
        F.percentile(difference + moves[1] - moves[0], F.array(F.lit(outside), F.lit(1 - outside))).alias("ends")
    )
    return summary.select(
        "*", difference.alias("difference"), ends.select(F.get("ends", F.lit(0))).scalar().alias("ci_low"), ends.select(F.get("ends", F.lit(1))).scalar().alias("ci_high")
    )
