"""Ready-to-run corpus jobs: ``(spark, folder) -> DataFrame`` over the folder's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.adaptive_quality import FEATURES, judge
from ledgerlake.llm.byte_bpe import decode_bytes, encode_bytes
from ledgerlake.llm.decontamination import mark_overlaps
from ledgerlake.llm.filter_audit import audit_text_filters
from ledgerlake.llm.hash_tree import layout, shard_rows
from ledgerlake.llm.near_dedup import near_duplicates
from ledgerlake.llm.packing import pack
from ledgerlake.llm.periodic_runs import collapse_runs
from ledgerlake.llm.phrase_dedup import remove_repeated_phrases
from ledgerlake.llm.suffix_dedup import remove_repeated_text


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def phrase_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 35 words that stand anywhere else too."""
    docs = documents(spark, folder).select("doc_id", "text")
    return remove_repeated_phrases(docs).select("doc_id", "n_words", "n_removed",
                                                F.sha2("kept", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the strings of 200 bytes that stand anywhere else too."""
    docs = documents(spark, folder).select("doc_id", "text")
    return remove_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                             F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's byte-level BPE ids and the bytes they decode to, as digests."""
    encoded = encode_bytes(documents(spark, folder).select("doc_id", "text")).select("doc_id", "ids")
    return decode_bytes(encoded).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                        F.sha2("ids", 256).alias("ids_sha256"),
                                        F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard among 24, its slot there, and its shard if one more were added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents(spark, folder).select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                                           F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, layout(24)).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                                               "slot", "grown_shard")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return pack(documents(spark, folder), with_ids=False)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the quality rules of its language and source keep it."""
    return judge(documents(spark, folder)).select("doc_id", *FEATURES, "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one that stays."""
    return near_duplicates(documents(spark, folder))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the longest, and digests of all runs and of the text
    that stays when each run is cut to one period."""
    runs = collapse_runs(docs.select("doc_id", "text"))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"].alias("start"),
                                                              r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (runs.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start",
                    (-F.col("best.rank")).alias("length"), "best.period",
                    F.expr("(-best.rank * 1000) div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that stand in any ten consecutive words of a benchmark text, and which texts those are."""
    marked = mark_overlaps(documents(spark, folder).select("doc_id", "text"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["length"])
    return marked.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.size("hits") > 0).alias("contaminated"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each language, for every order of them."""
    return audit_text_filters(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
