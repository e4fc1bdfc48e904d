"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes all that the one before it kept, and its result is written to the shared
checkpoint folder before the next one starts, so a lost executor costs only running tasks.
Null texts count as empty.  Documents may have further columns, whatever their names.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import contamination, near_duplicates, quality_rules, secret_scan
from tablesync.llm.bpe import Codec
from tablesync.llm.tables import read, staged

DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def _with_own_columns(stage):
    """Let a stage see the documents' further columns under names that no operator uses."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in DOCUMENT else f"_own_{k}" for k, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).toDF(*docs.columns)

    return run_stage


@_with_own_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.judge(docs, read(spark, sf_dir, "labels")).where("kept").select(docs.columns)


@_with_own_columns
def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.keep_one(docs).select(docs.columns)


@_with_own_columns
def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_leaks(docs, read(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


@_with_own_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    cleaned = secret_scan.redact(secret_scan.find_secrets(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    ids = docs.select("doc_id", Codec(spark).encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", drop_leaked),
    ("secret scans", redact_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "kept-documents")
    return STAGES[-1][1](spark, docs, sf_dir)
