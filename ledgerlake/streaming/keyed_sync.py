"""Continuous sync of whole records whose latest version per key Spark keeps as streaming state.

The newest record of each key lives in the query's state store, so a micro-batch reads and writes only
the keys that it brings.  Changed keys are appended to a change table under the micro-batch's id; a
replayed micro-batch rewrites its own part with the same rows.  ``current_records`` reads the table as it
stands, and ``compact`` folds the changes so far into one part, so that reading never slows down.

Rejects come from a second query over the same files, with a checkpoint of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators import erp_sync as S
from ledgerlake.streaming.sources import await_done, trigger_options


def _write_part(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start_record_sync(calls: DataFrame, service: str, entity: str, out: str, checkpoint: str,
                      trigger_minutes: int | None = 60) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the sync of the landed list pages in ``calls``, a streaming DataFrame, into ``out``: one query
    for the records (``out``/changes), one for what is rejected and why (``out``/rejects).

    Of a key's records the one with the latest started_at wins, then the larger page offset, then the later
    position, in whatever order they arrive."""
    records, bad = S.landed_records(calls, service, dedupe=False)
    valid, invalid = S.checked_batch(records, entity)
    latest, options = S.batch_winners(valid), trigger_options(trigger_minutes)
    # An empty part, so that the table can be read before any record has landed.
    (calls.sparkSession.createDataFrame([], latest.schema).write.mode("overwrite").parquet(f"{out}/changes/batch_id=-1"))
    changes = (latest.writeStream.outputMode("update")
               .foreachBatch(lambda batch, batch_id: _write_part(batch, f"{out}/changes", batch_id))
               .option("checkpointLocation", f"{checkpoint}/changes").trigger(**options).start())
    rejects = (bad.unionByName(invalid).writeStream.outputMode("append")
               .foreachBatch(lambda batch, batch_id: _write_part(
                   batch.dropDuplicates(["call_id", "attempt", "position"]), f"{out}/rejects", batch_id))
               .option("checkpointLocation", f"{checkpoint}/rejects").trigger(**options).start())
    return changes, rejects


def current_records(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of every record synced so far."""
    return S.batch_winners(spark.read.parquet(f"{out}/changes").drop("batch_id"))


def compact(spark: SparkSession, out: str, target: str) -> DataFrame:
    """Write the records as they stand to ``target``, a new folder, and read them from there."""
    current_records(spark, out).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def run_record_sync(calls: DataFrame, service: str, entity: str, out: str, checkpoint: str) -> None:
    """Consume everything landed so far and stop."""
    for query in start_record_sync(calls, service, entity, out, checkpoint, trigger_minutes=None):
        await_done(query)
