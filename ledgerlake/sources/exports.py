"""Subject export files: one JSON document per request keyed by table, CSV per table with a
header, or XML; UTF-8 with ISO-8601 timestamps, empty tables omitted.

Files are written by Spark's own writers partitioned by ``request_id``, so every request's
files land in their own folder and no subject's data passes through the driver.  One task writes
a request's rows of a table, as one file; a request without any rows gets an empty JSON document.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _flat(df: DataFrame) -> DataFrame:
    """Arrays and maps as JSON text, for formats without nested values."""
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
                       for f in df.schema.fields])


def write_exports(requests: DataFrame, rows: Mapping[str, DataFrame], path: str,
                  compression: str | None = None) -> None:
    """Write the export files of every exported request under ``path``/<format>/.  ``compression``
    (for example "gzip") compresses each file with a writer codec instead of archiving them."""
    codec = {"compression": compression} if compression else {}
    fmt = requests.where(F.col("outcome") == "exported").select("request_id", "format")
    by_fmt = {f: fmt.where(F.col("format") == f).select("request_id") for f in ("json", "csv", "xml")}

    docs = by_fmt["json"]
    for name, df in rows.items():
        mine = df.join(by_fmt["json"], "request_id", "left_semi")
        cols = [c for c in df.columns if c != "request_id"]
        docs = docs.join(mine.groupBy("request_id").agg(F.collect_list(F.struct(*cols)).alias(name)), "request_id", "left")
    (docs.select("request_id", F.to_json(F.struct(*rows), {"timestampFormat": _ISO}).alias("value"))
     .write.mode("errorifexists").options(**codec).partitionBy("request_id").text(f"{path}/json"))

    for name, df in rows.items():
        (_flat(df.join(by_fmt["csv"], "request_id", "left_semi")).repartition("request_id")
         .write.mode("errorifexists").options(**codec).partitionBy("request_id")
         .option("header", True).option("encoding", "UTF-8").option("timestampFormat", _ISO)
         .csv(f"{path}/csv/{name}"))
        (_flat(df.join(by_fmt["xml"], "request_id", "left_semi")).repartition("request_id")
         .write.mode("errorifexists").options(**codec).partitionBy("request_id").format("xml")
         .option("rootTag", name).option("rowTag", "row").option("timestampFormat", _ISO)
         .save(f"{path}/xml/{name}"))
