"""Shared parameters and helpers of the ready-to-run jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import prepare, run_folder
from ledgerlake.sources.tables import read_table

# The reporting instant of the batch jobs: the start of 2025, UTC.
AS_OF_TEXT = "2025-01-01T00:00:00Z"


def ts(text: str) -> Column:
    """A UTC timestamp literal that does not depend on the session zone."""
    return F.lit(text).cast("timestamp")


def as_of() -> Column:
    return ts(AS_OF_TEXT)


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, folder, n) for n in names]


def write_outputs(spark: SparkSession, job: str, outputs: dict[str, DataFrame],
                  shared: list[DataFrame] | None = None) -> dict[str, str]:
    """Write each output of one run under a fresh run folder; returns name -> path.

    ``shared`` are intermediate results several outputs derive from (a run's decisions); they are
    kept in memory, spilling to disk, while the outputs are written, so each is computed once.  A
    lost cached block is recomputed from its lineage.
    """
    for df in shared or []:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        root = run_folder(spark, job)
        paths = {}
        for name, df in outputs.items():
            path = f"{root}/{name}"
            df.write.mode("errorifexists").parquet(path)
            paths[name] = path
        return paths
    finally:
        for df in shared or []:
            df.unpersist()


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
