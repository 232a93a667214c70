"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written and read again as the next stage's
``docs``.  ``run`` applies all of them to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.adaptive_quality import judge
from ledgerlake.llm.near_dedup import NO_ID, near_duplicates
from ledgerlake.llm.packing import pack
from ledgerlake.llm.suffix_dedup import remove_repeated_text
from ledgerlake.session import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source.  Null and empty texts fail them."""
    return judge(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates, which have 80 % of their shingles in common.
    Rows that repeat its id and text go too: the next stage would take the text out of all of them.  Documents without
    words are like no other and stay."""
    of = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")
    stays = near_duplicates(docs, percent=80).where("kept").select(of)
    rows = docs.select(F.struct("*").alias("row"), of, F.xxhash64("text").alias("text"))
    return rows.join(stays, "id", "left_semi").dropDuplicates(["id", "text"]).select("row.*")


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that also stand elsewhere.  A null or empty text comes out empty."""
    cut = remove_repeated_text(docs, as_text=True)
    return cut.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, dealt into training sequences.  A null or empty text has its closing mark only."""
    return pack(docs)


STAGES = [("quality rules", keep_good_texts), ("near duplicates", keep_one_of_each_group),
          ("repeated text", cut_repeated_text), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
