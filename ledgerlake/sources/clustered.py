"""Stored tables laid out by tenant, so that reading one tenant skips the files and row groups of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_clustered(df: DataFrame, path: str, *keys: str, files: int | None = None, row_group_bytes: int | None = None) -> None:
    """Write ``df`` to ``path``, a new folder, in files that hold consecutive ranges of ``keys``, each sorted by them.

    The first key is the one that readers filter by; the others let a large tenant spread over several files.  The
    session's shuffle settings choose the number of files unless ``files`` does.  Smaller row groups skip more of a
    file that several tenants share.
    """
    ranged = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    writer = ranged.sortWithinPartitions(*keys).write.mode("errorifexists")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(path)
