"""Session settings sized for the shop jobs.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, splits skewed join partitions (a hot customer), and turns joins
with a small runtime side into broadcasts.  Shuffle partitions are sized from
the input so each holds roughly ``target_partition_bytes``.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from basketry.sources.paths import total_bytes

MB = 1024 * 1024
UNKNOWN_SIZE_PARTITIONS = 2000
PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_conf(
    data_bytes: int | None = None,
    cores: int = 8,
    target_partition_bytes: int = 128 * MB,
    expansion: float = 4.0,
) -> dict[str, str]:
    """Settings for the shop jobs.

    ``data_bytes`` is the compressed input size; shuffled data is assumed to be
    ``expansion`` times larger once decoded. Partitions never drop below two
    per core, so small inputs still use every core. With an unknown size there are
    ``UNKNOWN_SIZE_PARTITIONS``: adaptive execution merges small partitions but never
    adds any to an aggregation.
    """
    partitions = UNKNOWN_SIZE_PARTITIONS
    if data_bytes is not None:
        partitions = max(2 * cores, -(-int(data_bytes * expansion) // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        PARTITIONS: str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        # Streams keep the state of their keys on disk, not on the heap.
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
        "spark.sql.parquet.filterPushdown": "true",
    }


def build_session(
    app_name: str = "basketry",
    master: str | None = None,
    source_dir: str | None = None,
    cores: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with ``recommended_conf`` for ``source_dir``; ``extra`` settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    cores = cores or os.cpu_count() or 8
    extra = extra or {}
    for key, value in {**recommended_conf(None, cores), **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if source_dir and PARTITIONS not in extra:
        # The size can be asked for only now: the session knows the store of the source.
        spark.conf.set(PARTITIONS, recommended_conf(total_bytes(spark, source_dir), cores)[PARTITIONS])
    return spark
