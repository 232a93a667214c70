"""What the text operators share: shipping this package, adding computed columns."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

import ledgerlake
from ledgerlake.session import prepare


def ready(spark: SparkSession) -> SparkSession:
    """Pin the session settings and send this library to the Python workers, once per application."""
    prepare(spark)
    sc = spark.sparkContext
    if getattr(sc, "_ledgerlake_shipped", None) != sc.applicationId:
        home = Path(ledgerlake.__file__).parent
        path = os.path.join(tempfile.mkdtemp(prefix="ledgerlake-"), "ledgerlake.zip")
        with zipfile.ZipFile(path, "w") as out:
            for f in sorted(home.rglob("*.py")):
                out.write(f, f.relative_to(home.parent))
        sc.addPyFile(path)
        sc._ledgerlake_shipped = sc.applicationId
    return spark


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The batch's texts as a large string array; a null text is empty."""
    return pc.fill_null(batch.column(column).cast(pa.large_string()), "")


def add_columns(df: DataFrame, fields: list[StructField], compute: Callable[[pa.RecordBatch], list],
                drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` without ``drop`` and with ``fields`` set (or replaced) from ``compute(batch)``, whose
    arrays come in the order of ``fields``.  All other columns pass through untouched."""
    new = {f.name for f in fields}
    keep = [c for c in df.columns if c not in new and c not in drop]
    schema = StructType([f for f in df.schema.fields if f.name in keep] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + made,
                                             names=keep + [f.name for f in fields])

    return df.mapInArrow(run, schema)
