"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, folder of corpus tables) and works on all documents that
the stage before it kept. ``run`` applies them in order and keeps every stage's table.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import work_dir
from basketry.llm import queries
from basketry.llm.decontamination import find_benchmark_passages
from basketry.llm.jaccard import ngram_jaccard_join
from basketry.llm.packing import pack_texts
from basketry.llm.quality import score_quality


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality network takes for junk."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    scored = score_quality(docs, queries.quality_network(docs, labels))
    return scored.where(F.col("score") >= queries.QUALITY_CUT).drop("score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near-duplicate texts keep the document with the smallest id, once.

    Ids may be null or repeated, so a row is known by a hash of its id and text.
    """
    row_hash = F.xxhash64("doc_id", "text").alias("row_hash")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_hash).alias("row")
    groups = ngram_jaccard_join(docs.select(row, "text"), "row")
    extra = groups.where("row <> component_id").select("row.row_hash")
    kept = docs.select("*", row_hash).join(extra, "row_hash", "left_anti")
    return kept.dropDuplicates(["row_hash"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return find_benchmark_passages(docs, benchmark).where(F.size("hits") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is a Parquet table.

    The tables lie in a new folder for each run, below the shared folder that
    ``spark.checkpoint.dir`` names, so that the effect of every stage can be looked into.
    """
    folder = work_dir(spark, "corpus_pipeline", uuid4().hex)

    def apply(docs: DataFrame, stage: tuple[int, tuple]) -> DataFrame:
        at, (name, function) = stage
        target = f"{folder}/{at}-{name.replace(' ', '-')}"
        function(spark, docs, source_dir).write.parquet(target)
        return spark.read.parquet(target)

    return reduce(apply, enumerate(STAGES, 1), spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet"))
