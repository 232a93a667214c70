"""Scan a large CSV file and apply a list of steps.

Steps are plain data, so a request can carry them:

* ``{"filter": {column: value, ...}}`` keeps rows equal to every value (exact, case-sensitive;
  null never matches);
* ``{"group_by": [columns], "aggregates": {column: function}}`` groups and aggregates, naming
  each result ``<column>_<function>``; functions are sum, count, min, max, avg and mean.

The CSV is read with an explicit schema, split by Spark across tasks and planned lazily, so the
equality filter and the column selection are applied while scanning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AGGREGATES = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "avg": F.avg, "mean": F.avg}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """UTF-8 CSV with a header row, comma separator, double-quote quoting and empty fields as null."""
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").option("sep", ",")
            .option("quote", '"').option("escape", '"').option("nullValue", "").option("mode", "FAILFAST")
            .csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in the layout ``read_csv`` expects; decimals are written as plain text."""
    (df.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").option("quote", '"')
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""').csv(path))


def apply_steps(df: DataFrame, steps: Sequence[Mapping]) -> DataFrame:
    out = df
    for step in steps:
        if "filter" in step:
            for column, value in step["filter"].items():
                out = out.where(F.col(column) == F.lit(value))
        elif "group_by" in step:
            aggs = []
            for column, fn in step.get("aggregates", {}).items():
                if fn not in _AGGREGATES:
                    raise ValueError(f"unknown aggregate {fn!r}")
                res = _AGGREGATES[fn](F.col(column))
                if fn == "sum" and isinstance(df.schema[column].dataType, T.DecimalType):
                    res = res.cast("decimal(38,4)")
                aggs.append(res.alias(f"{column}_{fn}"))
            out = out.groupBy(*step["group_by"]).agg(*aggs)
        else:
            raise ValueError(f"unknown step {step!r}")
    return out


def file_pipeline(spark: SparkSession, path: str, schema: T.StructType, steps: Sequence[Mapping]) -> DataFrame:
    """Scan the CSV at ``path`` with ``schema`` and apply ``steps``."""
    return apply_steps(read_csv(spark, path, schema), steps)
