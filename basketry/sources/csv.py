"""CSV extracts: typed reading with declared schemas, and exports that read back exactly.

The options are fixed in one place so that what ``write_csv_table`` writes,
``read_csv_table`` reads back as the same rows: RFC 4180 quoting (a quote
inside text is doubled), values kept with their leading and trailing spaces,
NULL as an empty field and empty text as a quoted empty field, dates as
yyyy-MM-dd and order times as yyyy-MM-dd HH:mm:ss.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schema import SPECS

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A quoted empty field ("") is empty text; Spark would read it as NULL like an
# unquoted empty field, so it is read as this marker and turned back into "".
EMPTY_TEXT_MARKER = "\u0000empty\u0000"

READ_OPTIONS = {
    **{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"},
    "emptyValue": EMPTY_TEXT_MARKER,
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


class MalformedExtractError(ValueError):
    """A CSV extract holds a record that does not parse to its declared types."""


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder or file with a header; with ``schema`` nothing is inferred.

    Malformed records fail the job (FAILFAST). Without a schema the types are
    inferred, which is opt-in. Only a table with text may have line breaks inside a
    field; files of the others are split, so a large extract is read by many tasks.
    """
    has_text = schema is None or any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    reader = spark.read.options(**READ_OPTIONS, multiLine=has_text)
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        df = reader.schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f"`{f.name}`") == F.lit(EMPTY_TEXT_MARKER), F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def read_optional_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Like ``read_csv_table``, but a missing path yields None so the caller can skip it."""
    try:
        df = read_csv_table(spark, path, schema)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header row, replacing what was there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def export_tables_csv(tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Export each table to ``<target_dir>/<name>``; returns table_name and rows_written.

    The count is taken from the exported table itself, which for Parquet
    sources comes from file footers rather than a second pass over the CSV.
    """
    if not tables:
        return SparkSession.active().createDataFrame([], "table_name string, rows_written bigint")
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        write_csv_table(df, path)
        rows.append((name, df.count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def _validated_count(df: DataFrame) -> int:
    """Row count that parses every column, so FAILFAST sees every field."""
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.max(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])).alias("h"))
    return int(probe.first()["n"])


def ingest_csv_extracts(spark: SparkSession, csv_dir: str, names=None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read each shop extract ``<csv_dir>/<name>`` with its declared schema.

    A missing extract is skipped. A malformed record raises
    ``MalformedExtractError`` naming the extract. Returns the frames and a
    summary of table_name and rows_read (every record, repeats included).
    """
    names = list(names or SPECS)
    frames: dict[str, DataFrame] = {}
    counts = []
    for name in names:
        path = f"{csv_dir.rstrip('/')}/{name}"
        df = read_optional_csv(spark, path, SPECS[name].struct)
        if df is None:
            continue
        try:
            n = _validated_count(df)
        except Exception as exc:
            if "MALFORMED" in str(exc).upper() or "Malformed" in str(exc):
                raise MalformedExtractError(f"malformed record in {path}: {exc}") from exc
            raise
        frames[name] = df
        counts.append((name, n))
    return frames, spark.createDataFrame(counts, "table_name string, rows_read bigint")
