"""Jobs over a folder of corpus tables, each ``job(spark, tables_dir) -> DataFrame``.

Every job runs one operator over its whole table and returns compact columns, such as
counts and digests, by which two results can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import (
    chat_format,
    contamination,
    main_text,
    manifest,
    near_duplicates,
    quality_rules,
    repeated_passages,
    secret_scan,
    shards,
    token_files,
    web_archives,
)
from tablesync.llm.bpe import Codec
from tablesync.llm.tables import read

SHARDS = 24


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 24 random shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    return shards.shuffle_into_shards(read(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the bytes that they decode to, as digests."""
    codec = Codec(spark)
    encoded = read(spark, tables_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: known forms counted by kind, and all spans."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = (count(kind) for kind in secret_scan.FORMS)
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules, and which documents the rules keep."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    judged = quality_rules.judge(docs, read(spark, tables_dir, "labels"))
    counts = (f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return judged.select("doc_id", *counts, quality_rules.base_failed(F.col("counts")).alias("base_failed"), "kept")


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its smallest doc_id."""
    return near_duplicates.find_classes(read(spark, tables_dir, "documents")).select("doc_id", "class_id")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits and place."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_leaks(docs, read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.edits", "leak.start", "leak.end")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in newly written archives describes it."""
    records = web_archives.deduplicated(read(spark, tables_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def format_chats(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back, as counts and digests."""
    codec = Codec(turns.sparkSession)
    found = chat_format.read_conversations(chat_format.format_conversations(turns, codec), codec)
    whole = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", "learned")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("string").cast("long").alias("formatted_chars"),
    )


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read from newly written files."""
    return token_files.read_files(token_files.write_files(read(spark, tables_dir, "documents")))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_text(read(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold, as counts and a digest."""
    cleaned = repeated_passages.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "cleaned.n_words", "cleaned.n_removed", F.sha2("cleaned.text", 256).alias("kept_sha256"))


def check_manifest(docs: DataFrame) -> DataFrame:
    """Build a manifest of documents and check against it the texts in ``text_now``."""
    fields = ("doc_id", "source", "lang", "n_chars")
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest(*fields, "text").alias("leaf"), manifest.leaf_digest(*fields, "text_now").alias("leaf_now"))
    found = manifest.build(leaves, "lang", "doc_id", "leaf", keep=["leaf_now"])
    checked = found.withColumn("folded_root", manifest.fold(F.col("leaf_now"), F.col("path")))
    proof = manifest.path_digest(F.col("path")).alias("proof_sha256")
    return checked.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
