"""Jobs that apply the operators of this package to a folder of corpus tables."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import work_dir
from basketry.llm.alignment import align_texts, link_support
from basketry.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts, read_ranks, token_bytes
from basketry.llm.centroids import cluster_vectors
from basketry.llm.decontamination import find_benchmark_passages
from basketry.llm.embeddings import near_duplicate_vectors
from basketry.llm.html_text import extract_main_text
from basketry.llm.jaccard import ngram_jaccard_join
from basketry.llm.licenses import RESERVED, find_licenses
from basketry.llm.links import saved
from basketry.llm.packing import pack_texts
from basketry.llm.quality import ByteNetwork, fit_quality, score_quality
from basketry.llm.reputation import Rule, filter_urls
from basketry.llm.sharding import assign_shards
from basketry.llm.warc import read_warc, write_warc

QUALITY_EXAMPLES = 6000
QUALITY_CUT = 0.3
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of texts that share three quarters of their five-word runs."""
    return ngram_jaccard_join(_table(spark, source_dir, "documents"))


def held_out() -> F.Column:
    """Whether a document's quality label is kept from training: a fifth of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_network(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """The quality network, fitted to ``QUALITY_EXAMPLES`` labelled documents at most.

    The examples are chosen by a hash of the id, never from the held-out fifth.
    """
    known = labels.where(~held_out()).where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(QUALITY_EXAMPLES)
    return fit_quality(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability of good quality, and whether its label was held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_network(docs, _table(spark, source_dir, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, _table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["last"] - hit["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's bytes lie in training sequences of 8 KiB, none with two near-duplicate texts."""
    text = F.coalesce("text", F.lit(""))
    # All that packing needs of a document goes through the join as its id, so no text is shuffled for it.
    row = F.struct("doc_id", "source", F.octet_length(text).alias("size"), F.xxhash64(text).alias("text_hash"))
    docs = _table(spark, source_dir, "documents").select(row.alias("row"), "text")
    groups = saved(ngram_jaccard_join(docs, "row"))
    # Texts without a word are in no group, but may be equal.
    cluster = F.when(F.col("n_shingles") > 0, F.xxhash64("component_id")).otherwise(F.col("row.text_hash"))
    return pack_texts(groups.select("row.*", cluster.alias("cluster")), cluster_column="cluster", size_column="size")


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding's links at cosine 0.9 or more, and the component they form."""
    return near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages may be used, by rules for their urls and by the reputation of their hosts.

    A page's url ends with the id of its document, so the document's quality label is the
    outcome of the page.
    """
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract("url", r"(?s)://[^/?#]*/[^/?#]*/(\d{1,18})", 1).try_cast("long")
    labels = _table(spark, source_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    outcomes = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id").select("url", "bad")
    return filter_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a new folder and list the records that are read back."""
    folder = work_dir(spark, "warc", uuid4().hex)
    write_warc(_table(spark, source_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen shards of equal bytes, each of documents that are alike in length, source and language."""
    docs = _table(spark, source_dir, "documents")
    placed = assign_shards(docs, ["n_chars", "source", "lang"], shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The license notices in each document, and the first license; reserved rights count if there is none."""
    found = find_licenses(_table(spark, source_dir, "documents").select("doc_id", "text"))
    granted = F.filter("notices", lambda notice: notice["license"] != RESERVED)
    first = F.coalesce(*(F.get(kind, F.lit(0))["license"] for kind in (granted, F.col("notices"))))
    return found.select("doc_id", first.alias("license"), "notices")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each page."""
    found = extract_main_text(_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _tokenizer_file(folder: str | None, name: str) -> str:
    """A file of public tokenizers, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def aligned_tokenizers(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary meet in each document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    files = (_tokenizer_file(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_texts(docs, *files).withColumn("groups_sha256", digest).drop("groups")
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return link_support(aligned).select(*columns)


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level tokens, and the digest of the text they decode to."""
    bpe = ByteBpe(read_ranks(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")))
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return decode_tokens(encode_texts(docs, bpe), bpe).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(token_bytes("tokens"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty clusters of embeddings after five rounds, with the spread and a digest of the centroid of each."""
    placed = cluster_vectors(_table(spark, source_dir, "embeddings"), k=40, rounds=5)
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)
