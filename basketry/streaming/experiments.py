"""Streaming experiment summary: per-arm sums kept current as user rows arrive.

The ids of users seen so far are keyed state of the stream, so no batch reads stored users.
User rows carry no time after which a copy can't come, so ids stay until the experiment ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.experiments import arm_sums, summary_from_sums
from basketry.schema import EXPERIMENT
from basketry.streaming.common import parquet_stream, read_sums, start, write_sums, writer_name


def _add_arms(parts: DataFrame) -> DataFrame:
    return parts.groupBy("group").agg(*[F.sum(c).alias(c) for c in parts.columns if c != "group"])


def maintain_ab_summary(
    spark: SparkSession,
    experiment_path: str,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep per-arm sums current; a repeated user row counts once even in a later batch."""

    writer = writer_name(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_sums(arm_sums(batch), f"{state_dir}/arm_parts", writer, batch_id, _add_arms)

    stream = parquet_stream(spark, experiment_path, EXPERIMENT.struct, max_files_per_trigger)
    return start(stream.dropDuplicates(["user_id"]), handle, checkpoint, available_now)


def read_ab_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current per-arm summary."""
    parts = read_sums(spark, f"{state_dir}/arm_parts")
    if parts is None:
        return spark.createDataFrame(
            [], "group string, total_users bigint, converted_users bigint, conversion_rate double, average_order_value double"
        )
    return summary_from_sums(_add_arms(parts))
