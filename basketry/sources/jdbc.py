"""Publishing warehouse tables to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Empty and refill ``table`` in the database at ``url`` with the rows of ``df``.

    ``truncate`` keeps the target's declared schema (keys, types) and only
    replaces rows; each partition writes in batches over its own connection.
    Connection settings, credentials included, come from the caller.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )


def publish_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str]) -> list[str]:
    """Publish each table in load order (dimensions first); returns the table names written."""
    written = []
    for name, df in tables.items():
        export_jdbc(df, url, name, properties)
        written.append(name)
    return written
