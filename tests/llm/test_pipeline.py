"""The whole pipeline keeps clean documents, one of each group of copies, and every token once."""

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline as pipeline


def test_stages_in_order(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = docs
    for _, stage in pipeline.STAGES[:-1]:
        after = stage(spark, left, sf0001)
        assert after.columns == docs.columns
        assert after.join(left, "doc_id", "left_anti").count() == 0
        left = after.cache()
    good = spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1")
    first = pipeline.STAGES[0][1](spark, docs, sf0001)
    assert good.join(first, "doc_id", "left_anti").count() <= 0.05 * good.count()
    pieces = pipeline.run(spark, sf0001)
    per_doc = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all"))
    assert per_doc.where("n != all").count() == 0 and per_doc.count() == left.count()


def test_repeated_rows_leave_one_whole_text(spark, sf0001):
    # made-up texts for the test
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, text), (3, "another text that nobody else has written here"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    left = pipeline.keep_one_of_each_group(spark, docs, sf0001).cache()
    assert sorted(r.doc_id or -1 for r in left.collect()) == [-1, 1, 3]
    assert {r.text for r in pipeline.cut_repeated_text(spark, left, sf0001).where("doc_id = 1").collect()} == {text}


def test_copies_with_four_fifths_in_common_leave_one(spark, sf0001):
    # made-up texts for the test: 196 shingles each, 175 of them common, so 175 of 217 (80.6 %)
    words = [f"word{i}" for i in range(200)]
    edited = ["edited" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]
    edited[199] = "edited"
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in pipeline.keep_one_of_each_group(spark, docs, sf0001).collect()] == [1]
