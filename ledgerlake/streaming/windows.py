"""Windowed streaming aggregates: daily usage and per-minute request rates.

Both append closed windows to a file sink.  A window closes once the watermark passes its end;
when input stops, ``close_windows`` lands end-of-input marks timed after the last event so
the remaining windows close too.  Marks carry no data and are dropped right after the
watermark is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.text import path_only
from ledgerlake.streaming.sources import await_done, marker_stream, trigger_options

MARK_SCHEMA = T.StructType([T.StructField("mark_time", T.TimestampType())])


def usage_events(messages: DataFrame, request_log: DataFrame) -> DataFrame:
    """Metered events (tenant_id, resource, event_id, event_time) from the send and request logs."""
    sends = messages.where(F.col("sent_at").isNotNull()).select(
        "tenant_id", F.col("channel").alias("resource"), F.col("message_id").alias("event_id"),
        F.col("sent_at").alias("event_time"))
    calls = request_log.where(F.col("claim_tenant").isNotNull() & F.col("path").startswith("/api/")).select(
        F.col("claim_tenant").alias("tenant_id"), F.lit("api_calls").alias("resource"),
        F.col("request_id").alias("event_id"), F.col("ts").alias("event_time"))
    return sends.unionByName(calls)


def _with_marks(events: DataFrame, marks: DataFrame, time_col: str) -> DataFrame:
    m = marks.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != time_col
                       else F.col("mark_time").alias(time_col) for f in events.schema.fields],
                     F.lit(True).alias("_mark"))
    return events.withColumn("_mark", F.lit(False)).unionByName(m)


def _drop_marks(df: DataFrame, time_col: str) -> DataFrame:
    """Drop the marks after the watermark has seen them.  The predicate names the event-time column
    so the optimizer cannot push it below the watermark."""
    return df.where(~F.col("_mark") | F.col(time_col).isNull())


def daily_usage(events: DataFrame, marks: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Daily counts per tenant and resource, each event id counted once within the watermark."""
    e = _drop_marks(_with_marks(events, marks, "event_time").withWatermark("event_time", delay), "event_time")
    dedup = e.dropDuplicatesWithinWatermark(["event_id", "resource"])
    agg = dedup.groupBy(F.window("event_time", "1 day"), "tenant_id", "resource").agg(
        F.count(F.lit(1)).alias("used"))
    return agg.select("tenant_id", "resource", F.to_date(F.col("window.start")).alias("day"), "used")


def request_rates(log: DataFrame, marks: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """Per path and minute: requests, server errors and mean duration."""
    e = _with_marks(log.select(path_only(F.col("path")).alias("path"), "ts", "status_code", "seconds"), marks, "ts")
    e = _drop_marks(e.withWatermark("ts", delay), "ts")
    agg = e.groupBy(F.window("ts", "1 minute"), "path").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 500).alias("server_errors"),
        F.avg("seconds").alias("mean_seconds"))
    return agg.select("path", F.col("window.start").alias("minute"), "requests",
                      F.col("server_errors").cast("bigint"), "mean_seconds")


def start_append(result: DataFrame, out: str, checkpoint: str, trigger_minutes: int | None):
    return (result.writeStream.outputMode("append").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger_minutes)).start())


def close_windows(spark: SparkSession, marks_folder: str, last_event_time, horizon: str) -> None:
    """Land one end-of-input mark ``horizon`` after ``last_event_time`` (a one-row DataFrame column
    computed by Spark from the input), so the watermark passes every open window."""
    (last_event_time.select((F.col("t") + F.expr(f"INTERVAL {horizon}")).alias("mark_time"))
     .write.mode("append").parquet(marks_folder))


def run_closed(build, spark: SparkSession, root: str, last_event_time: DataFrame, horizon: str) -> DataFrame:
    """Run a windowed job to completion: consume the input, land an end mark, consume it, and return
    every closed window.  ``build(marks)`` returns the streaming result."""
    def run_once():
        marks = marker_stream(spark, f"{root}/marks", MARK_SCHEMA)
        await_done(start_append(build(marks), f"{root}/out", f"{root}/checkpoint", None))

    run_once()
    # A batch evicts state with the watermark left by the batch before it, so the first mark
    # moves the watermark and the second mark's batch emits the windows it closed.
    for _ in range(2):
        close_windows(spark, f"{root}/marks", last_event_time, horizon)
        run_once()
    return spark.read.parquet(f"{root}/out")
