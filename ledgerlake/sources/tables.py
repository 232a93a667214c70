"""Read the stored tables of a folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table as a DataFrame; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
