"""Pair each text with the one that follows it by id, over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_next_text(texts: DataFrame, parts: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``texts`` with ``row`` (part, number), which names a row, ``key``, which equal rows share, and the next row's
    ``next_key`` and ``next_text``; the last row is followed by the first.

    Rows go by ascending id, a missing id first, and those of one id by their texts' hashes.  Ranges of about as many
    rows each, set by quantiles of the ids, are sorted apart, however the ids are spread; each also gets a copy of
    the first row after it.  The driver sees ``parts`` ids and first keys only.
    """
    marks = [(i + 1) / parts for i in range(parts - 1)] or [0.5]
    bounds = texts.agg(F.percentile_approx(id_col, marks, 100 * parts)).first()[0] or []
    key = F.struct(F.col(id_col).isNotNull().alias("known"), F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("id"),
                   F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("hash"))
    part = F.size(F.filter(F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<long>"), lambda b: b < F.col(id_col)))
    ranged = texts.withColumns({"key": key, "part": F.when(F.col(id_col).isNull(), 0).otherwise(part)})
    firsts = ranged.groupBy("part").agg(F.min("key").alias("key")).orderBy("part").collect()
    into = T.StructType([ranged.schema["key"], T.StructField("part", T.IntegerType()), T.StructField("wraps", T.BooleanType())])
    heads = texts.sparkSession.createDataFrame([(r.key, firsts[i - 1].part, i == 0) for i, r in enumerate(firsts)], into)
    copies = ranged.drop("part").join(F.broadcast(heads), "key").withColumn("copy", F.lit(True))
    rows = ranged.withColumns({"wraps": F.lit(False), "copy": F.lit(False)}).unionByName(copies)
    order = Window.partitionBy("part").orderBy("wraps", "key", "copy")
    return (rows.withColumns({"row": F.struct("part", F.row_number().over(order).alias("number")),
                              "next_key": F.lead("key").over(order), "next_text": F.lead(text_col).over(order)})
            .where("not copy").drop("part", "wraps", "copy"))
