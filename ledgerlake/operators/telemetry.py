"""Connector and API telemetry: success rates, ERP result codes, credit use, latency histograms
and percentiles, ERP sessions and the retry backlog."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J
from ledgerlake.functions.text import path_only
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.ordering import running_sum

# ERP result codes and their documented labels.
ERP_CODE_LABELS = {"200": "SUCCESS", "400": "INVALID", "401": "UNAUTHORIZED", "402": "LICENSE_ERROR",
                   "406": "CREDIT_ERROR", "419": "LOGIN_TIMEOUT", "500": "FAILURE", "501": "ERROR"}
CREDIT_PER_CALL = Decimal("0.0125")
FREE_SERVICES = ("login", "logout")
BALANCE_SERVICE = "sis_kontor_sorgula"
# Upper bounds (seconds) of the cumulative latency histogram.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, float("inf"))
SESSION_TIMEOUT_SECONDS = 3600


def distinct_attempts(calls: DataFrame, *cols: str) -> DataFrame:
    """Connector call rows, each (call_id, attempt) once."""
    keep = list(dict.fromkeys(["call_id", "attempt", *cols]))
    return calls.select(*keep).dropDuplicates(["call_id", "attempt"])


def is_failure(status: Column) -> Column:
    return status.isNull() | ~status.between(200, 299)


def connector_stats(calls: DataFrame) -> DataFrame:
    """Attempts, failed attempts and success rate per connector; every attempt is a request."""
    a = distinct_attempts(calls, "connector", "http_status")
    agg = a.groupBy("connector").agg(F.count(F.lit(1)).alias("requests"),
                                     F.count_if(is_failure(F.col("http_status"))).alias("errors"))
    rate = (F.col("requests") - F.col("errors")) / F.greatest(F.col("requests"), F.lit(1)) * 100.0
    return agg.select("connector", "requests", F.col("errors").cast("bigint"), rate.cast("double").alias("success_rate"))


def erp_error_rates(calls: DataFrame) -> DataFrame:
    """Per tenant and ERP result code (string or number, as text): replies, label and share."""
    v = J.object_or_null(F.col("body"))
    t = J.field_type(v, "code")
    scalar = t.isin(J.JSON_TEXT, J.JSON_INTEGER) | t.startswith("DECIMAL") | (t == "DOUBLE")
    replies = calls.where(F.col("connector") == "dia").withColumn("code", F.when(scalar, F.try_variant_get(v, "$.code", "string")))
    coded = distinct_attempts(replies.where(F.col("code").isNotNull()), "tenant_id", "code")
    per = coded.groupBy("tenant_id", "code").agg(F.count(F.lit(1)).alias("calls"))
    labels = F.create_map(*[x for k, lab in ERP_CODE_LABELS.items() for x in (F.lit(k), F.lit(lab))])
    total = F.sum("calls").over(Window.partitionBy("tenant_id"))
    return per.select("tenant_id", "code", F.coalesce(F.try_element_at(labels, F.col("code")), F.lit("UNKNOWN"))
                      .alias("label"), "calls", (F.col("calls") / total).cast("double").alias("share"))


def credit_consumption(calls: DataFrame, opening: Decimal = Decimal(1000)) -> DataFrame:
    """ERP credits per call reaching the ERP (login and logout free) and each tenant's running
    balance."""
    a = distinct_attempts(calls.where((F.col("connector") == "dia") & F.col("http_status").isNotNull()),
                          "tenant_id", "service", "started_at")
    credits = F.when(F.col("service").isin(*FREE_SERVICES), F.lit(Decimal(0))).otherwise(F.lit(CREDIT_PER_CALL)) \
        .cast("decimal(18,4)")
    run = running_sum(a.withColumn("credits", credits), ["tenant_id"],
                      [F.col("started_at"), F.col("call_id"), F.col("attempt")], F.col("credits"), "_used")
    return run.select("call_id", "attempt", "tenant_id", "service", "credits",
                      (F.lit(opening).cast("decimal(18,4)") - F.col("_used")).cast("decimal(18,4)").alias("balance"))


def erp_credit_balance(calls: DataFrame) -> DataFrame:
    """Per tenant: the latest credit balance that the ERP reported, the credits used by later calls, and what remains.
    Without a report, all calls count as used and the rest is null."""
    reply = J.object_or_null(F.col("body"))
    accepted = (F.col("service") == BALANCE_SERVICE) & (J.text(reply, "code") == "200")
    kontor = F.when(accepted, J.number_as_decimal(J.field(reply, "result"), "kontor"))
    a = distinct_attempts(calls.where(F.col("connector") == "dia").withColumn("reported", kontor),
                          "tenant_id", "service", "started_at", "http_status", "reported")
    at = F.struct("started_at", "call_id", "attempt")
    last = broadcast_if_small(a.where(F.col("reported").isNotNull()).groupBy("tenant_id").agg(
        F.max(at).alias("_at"), F.max_by("reported", at).alias("_reported")))
    charged = F.col("http_status").isNotNull() & ~F.col("service").isin(*FREE_SERVICES) & (F.col("_at").isNull() | (at > F.col("_at")))
    per = a.drop("reported").join(last, "tenant_id", "left").groupBy("tenant_id").agg(
        F.first("_at.started_at").alias("reported_at"), F.first("_reported").alias("reported"),
        (F.count_if(charged) * F.lit(CREDIT_PER_CALL)).cast("decimal(38,4)").alias("used"))
    return per.withColumn("remaining", (F.col("reported") - F.col("used")).cast("decimal(38,4)"))


def request_latency(log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS) -> DataFrame:
    """Per method, path (query string removed) and status: count, mean and a cumulative histogram.
    One aggregation computes every bucket; the rows are then unpivoted per bound."""
    g = log.select("method", path_only(F.col("path")).alias("path"), "status_code", "seconds")
    aggs = [F.count_if(F.col("seconds") <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(bounds)]
    agg = g.groupBy("method", "path", "status_code").agg(F.count(F.lit(1)).alias("count"),
                                                        F.avg("seconds").alias("mean_seconds"), *aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(b).cast("double").alias("le"),
                                        F.col(f"_le{i}").cast("bigint").alias("count_le"))
                               for i, b in enumerate(bounds)]))
    return agg.select("method", "path", "status_code", rows.alias("h"), "count", "mean_seconds").select(
        "method", "path", "status_code", "h.le", "h.count_le", "count", "mean_seconds")


def request_latency_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 duration per path from a mergeable quantile sketch; each value is
    an observed duration within rank error n / accuracy."""
    g = log.select(path_only(F.col("path")).alias("path"), "seconds")
    agg = g.groupBy("path").agg(F.count(F.lit(1)).alias("requests"),
                                F.percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return agg.select("path", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def erp_sessions(calls: DataFrame, timeout_seconds: int = SESSION_TIMEOUT_SECONDS) -> DataFrame:
    """Split each ERP login's calls into sessions that expire after ``timeout_seconds`` without a call
    (equality expires).  Windows are per login session, a naturally bounded group."""
    a = distinct_attempts(calls.where((F.col("connector") == "dia") & F.col("session_id").isNotNull()),
                          "tenant_id", "session_id", "started_at")
    w = Window.partitionBy("tenant_id", "session_id").orderBy("started_at", "call_id", "attempt")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("started_at").over(w))
    a = a.withColumn("_new", F.when(gap.isNull() | (gap >= timeout_seconds * 1_000_000), 1).otherwise(0))
    a = a.withColumn("session_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    agg = a.groupBy("tenant_id", "session_id", "session_no").agg(
        F.count(F.lit(1)).alias("calls"), F.min("started_at").alias("started_at"),
        F.max("started_at").alias("last_call_at"))
    return agg.select("tenant_id", "session_id", "session_no", "calls", "started_at", "last_call_at",
                      ((F.unix_micros("last_call_at") - F.unix_micros("started_at")) / 1e6).alias("lifetime_seconds"))


def retry_backlog(calls: DataFrame, as_of: Column, retry_count: int = 3, retry_delay_seconds: float = 1.0) -> DataFrame:
    """Each call classified from its last attempt: done, due, waiting or dead.  Only transport errors
    retry, up to ``retry_count`` retries, after ``retry_delay`` x attempts so far."""
    a = distinct_attempts(calls.where(F.col("started_at") <= as_of), "tenant_id", "service", "started_at",
                          "seconds", "http_status")
    last = a.groupBy("call_id").agg(
        F.max_by(F.struct("tenant_id", "service", "started_at", "seconds", "http_status"), "attempt").alias("l"),
        F.max("attempt").alias("attempts"))
    status = F.col("l.http_status")
    wait = F.col("l.seconds") + F.col("attempts") * F.lit(retry_delay_seconds)
    next_at = F.timestamp_micros(F.unix_micros("l.started_at") + F.round(wait * 1_000_000).cast("bigint"))
    done = F.coalesce(status.between(200, 299), F.lit(False))
    dead = status.isNotNull() & ~done | (status.isNull() & (F.col("attempts") >= retry_count + 1))
    state = F.when(done, "done").when(dead, "dead").when(next_at <= as_of, "due").otherwise("waiting")
    return last.select("call_id", F.col("l.tenant_id").alias("tenant_id"), F.col("l.service").alias("service"),
                       F.col("attempts").cast("int"), state.alias("state"),
                       F.when(~done & ~dead, next_at).alias("next_attempt_at"))
