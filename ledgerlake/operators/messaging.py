"""SMS, WhatsApp and webhook jobs.  They end at an outbox table or start from a landed log;
nothing is sent from here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import jsonfields as J
from ledgerlake.functions import phone as PH
from ledgerlake.functions.money import sms_cost, sms_parts
from ledgerlake.functions.signing import hmac_sha256_hex, key_pads
from ledgerlake.functions.text import blank
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.ordering import running_sum

SMS_MAX_CHARS = 1520
WHATSAPP_MAX_CHARS = 4096
SENDER_MAX_CHARS = 11
BULK_MAX_RECIPIENTS = 1000

# Gateway send reply codes and their meaning.
SEND_CODES = {"01": "bad_body", "02": "bad_header", "03": "bad_credentials", "04": "header_not_allowed",
              "05": "send_failure", "06": "low_balance", "07": "timeout", "08": "system_error",
              "09": "operator_error"}
# Gateway balance reply codes and their meaning.
BALANCE_CODES = {"30": "bad_credentials", "40": "system_error"}

# Event names a webhook may subscribe to.
WEBHOOK_EVENTS = ("user.created", "user.updated", "user.deleted", "tenant.updated", "subscription.upgraded",
                  "integration.configured", "sms.sent", "sms.delivered", "whatsapp.sent", "whatsapp.delivered",
                  "kvkk.consent_given", "kvkk.consent_withdrawn", "kvkk.data_exported", "kvkk.data_anonymized",
                  "dia.cari.created", "dia.cari.updated", "dia.stok.created", "dia.fatura.created",
                  "dia.sync.completed", "dia.sync.failed", "dia.session.expired")


def _lookup(mapping: dict[str, str], key: Column, default: str | None) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    found = F.try_element_at(m, key)
    return found if default is None else F.coalesce(found, F.lit(default))


def cleanse_contacts(messages: DataFrame) -> DataFrame:
    """Every message's raw number as the 90-prefixed form, a + form and a validity flag."""
    p = F.col("phone")
    return messages.select("message_id", "tenant_id", "phone", PH.normalized(p).alias("normalized"),
                           PH.display(p).alias("display"), PH.is_mobile(p).alias("valid"))


def dispatch_outbox(messages: DataFrame) -> DataFrame:
    """Validate recipient, text, sender and batch size per channel; the first failing check is the
    outcome.  Batch sizes are counted per batch and joined back, never gathered in one task."""
    sizes = (messages.where(F.col("batch_id").isNotNull()).groupBy("batch_id")
             .agg(F.count(F.lit(1)).alias("_batch_size")))
    # single sends have no batch; they bypass the join instead of sharing the null key's partition
    m = (messages.where(F.col("batch_id").isNotNull()).join(sizes, "batch_id", "left")
         .unionByName(messages.where(F.col("batch_id").isNull())
                      .withColumn("_batch_size", F.lit(None).cast("bigint"))))
    n = F.char_length(F.col("text"))
    sms, wa = F.col("channel") == "sms", F.col("channel") == "whatsapp"
    outcome = (F.when(~PH.is_mobile(F.col("phone")), "bad_phone")
               .when(sms & blank(F.col("text")), "blank_text")
               .when(sms & (n > SMS_MAX_CHARS), "text_too_long")
               .when(wa & blank(F.col("text")) & F.col("template").isNull(), "no_content")
               .when(wa & (n > WHATSAPP_MAX_CHARS), "text_too_long")
               .when(F.col("sender").isNotNull() & (F.char_length("sender") > SENDER_MAX_CHARS), "bad_sender")
               .when(F.coalesce(F.col("_batch_size"), F.lit(0)) > BULK_MAX_RECIPIENTS, "batch_too_large")
               .otherwise("accepted"))
    return m.select("message_id", "tenant_id", "batch_id", "channel", outcome.alias("outcome"),
                    PH.normalized(F.col("phone")).alias("phone"), "text", "template", "sender",
                    F.when((outcome == "accepted") & sms, sms_parts(F.col("text"))).cast("int").alias("parts"))


def sms_cost_per_tenant(messages: DataFrame) -> DataFrame:
    """Sent SMS count, parts and cost (0.05 lira per part) per tenant."""
    sent = messages.where((F.col("channel") == "sms") & F.col("sent_at").isNotNull() & F.col("text").isNotNull())
    agg = sent.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("messages"),
                                        F.sum(sms_parts(F.col("text"))).cast("bigint").alias("parts"))
    return agg.select("tenant_id", "messages", "parts", sms_cost(F.col("parts")).alias("cost"))


def _second_token(text: Column) -> Column:
    return F.nullif(F.get(F.split(F.trim(text), r"\s+"), 1), F.lit(""))


def gateway_outcomes(messages: DataFrame) -> DataFrame:
    """Each raw gateway reply as success with the gateway's message id, or an error code and meaning."""
    r = F.col("reply")
    ok = r.startswith("00")
    return messages.where(r.isNotNull()).select(
        "message_id", "tenant_id", ok.alias("success"), F.when(ok, _second_token(r)).alias("gateway_id"),
        F.when(~ok, r).alias("code"), F.when(~ok, _lookup(SEND_CODES, r, "unknown")).alias("meaning"))


def gateway_balance(calls: DataFrame) -> DataFrame:
    """Balance replies: success with the balance (0 when absent or not a number), or a code."""
    b = F.col("body")
    rows = (calls.where((F.col("connector") == "netgsm") & (F.col("service") == "balance") & b.isNotNull())
            .select("call_id", "attempt", "tenant_id", "body").dropDuplicates(["call_id", "attempt"]))
    ok = b.startswith("00")
    amount = _second_token(b)
    value = F.when(F.regexp_like(amount, F.lit(r"^-?[0-9]+(\.[0-9]+)?\z")), amount.try_cast("decimal(18,4)"))
    return rows.select("call_id", "attempt", "tenant_id", ok.alias("success"),
                       F.when(ok, F.coalesce(value, F.lit(0).cast("decimal(18,4)"))).alias("balance"),
                       F.when(~ok, b).alias("code"),
                       F.when(~ok, _lookup(BALANCE_CODES, b, "unknown")).alias("meaning"))


def bulk_send_summary(messages: DataFrame) -> DataFrame:
    """Per bulk batch: messages, successful and failed sends; usage is charged for successes only."""
    ok = F.coalesce(F.col("reply").startswith("00"), F.lit(False))
    agg = messages.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.min("tenant_id").alias("tenant_id"), F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("successful"))
    return agg.select("batch_id", "tenant_id", "total", F.col("successful").cast("bigint"),
                      (F.col("total") - F.col("successful")).alias("failed"),
                      F.col("successful").cast("bigint").alias("charged"))


def delivery_receipts(events: DataFrame) -> DataFrame:
    """delivery.receipt events with an object body: event_id, ts, received_at, message_id, status."""
    v = J.object_or_null(F.col("data"))
    return (events.where(F.col("event") == "delivery.receipt")
            .select("event_id", "tenant_id", "ts", "received_at", v.alias("_v"))
            .where(F.col("_v").isNotNull())
            .select("event_id", "tenant_id", "ts", "received_at", J.text(F.col("_v"), "message_id").alias("message_id"),
                    J.text(F.col("_v"), "status").alias("status"), J.text(F.col("_v"), "channel").alias("channel")))


def delivery_report(messages: DataFrame, events: DataFrame, start: dt.date, end: dt.date,
                    channel: str = "sms") -> DataFrame:
    """Status of each sent message requested in [start, end] from its latest receipt (by ts, then
    received_at, then event_id); without one it is pending.  Receipts are reduced to one row per
    message with a hash aggregate before the join, so repeated receipts never multiply rows."""
    lo = F.lit(start.isoformat() + "T00:00:00Z").cast("timestamp")
    hi = F.lit((end + dt.timedelta(days=1)).isoformat() + "T00:00:00Z").cast("timestamp")
    m = messages.where((F.col("channel") == channel) & F.col("sent_at").isNotNull()
                       & (F.col("requested_at") >= lo) & (F.col("requested_at") < hi))
    latest = (delivery_receipts(events).where(F.col("message_id").isNotNull()).groupBy("message_id")
              .agg(F.max_by(F.struct("status", "ts"), F.struct("ts", "received_at", "event_id")).alias("_r")))
    j = m.select("message_id", "tenant_id").join(latest, "message_id", "left")
    return j.select("message_id", "tenant_id", F.coalesce(F.col("_r.status"), F.lit("pending")).alias("status"),
                    F.col("_r.ts").alias("status_at"))


def webhook_errors(webhooks: DataFrame) -> Column:
    """Sorted error names of a subscription row."""
    names = F.array(*[F.lit(e) for e in WEBHOOK_EVENTS])
    ev = F.coalesce(F.col("events"), F.array().cast("array<string>"))
    checks = [
        F.when(~F.char_length("name").between(2, 100), F.lit("name_length")),
        F.when(~(F.col("url").startswith("http://") | F.col("url").startswith("https://")), F.lit("bad_url")),
        F.when(F.size(ev) == 0, F.lit("no_events")),
        F.when(F.size(F.array_except(ev, names)) > 0, F.lit("unknown_event")),
        F.when(F.size(F.array_distinct(ev)) < F.size(ev), F.lit("repeated_event")),
        F.when(F.col("secret").isNotNull() & ~F.char_length("secret").between(32, 128), F.lit("secret_length")),
        F.when(F.col("retry_count").isNotNull() & ~F.col("retry_count").between(0, 10), F.lit("retry_count")),
        F.when(F.col("timeout").isNotNull() & ~F.col("timeout").between(5, 60), F.lit("timeout")),
    ]
    return F.array_sort(F.array_compact(F.array(*checks)))


def webhook_subscription_check(webhooks: DataFrame) -> DataFrame:
    e = webhook_errors(webhooks)
    return webhooks.select("webhook_id", "tenant_id", (F.size(e) == 0).alias("valid"), e.alias("errors"))


def deliverable_subscriptions(webhooks: DataFrame) -> DataFrame:
    """Active, valid subscriptions exploded to one row per (tenant, subscribed event), with the
    HMAC key pads computed once per subscription."""
    ok = webhooks.where((F.size(webhook_errors(webhooks)) == 0) & F.coalesce(F.col("is_active"), F.lit(True)))
    inner, outer = key_pads(F.col("secret"))
    return ok.select("webhook_id", "tenant_id", "url", "secret", inner.alias("_ipad"), outer.alias("_opad"),
                     F.explode(F.array_distinct("events")).alias("event"))


def envelope(events: DataFrame) -> Column:
    """The delivery payload: event, ISO-8601 UTC timestamp, tenant, source and the parsed data."""
    stamp = F.concat(F.date_format(F.col("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))
    return F.to_json(F.struct(F.col("event"), stamp.alias("timestamp"), F.col("tenant_id"), F.col("source"),
                              F.try_parse_json(F.col("data")).alias("data")), {"ignoreNullFields": "false"})


def subscribed_events(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Events that some subscription of their tenant asks for, each once.  Only these are shuffled to drop copies."""
    wanted = broadcast_if_small(subscriptions.select("tenant_id", "event").distinct())
    return events.join(wanted, ["tenant_id", "event"], "left_semi").dropDuplicates(["event_id"])


def webhook_fanout(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One signed delivery per (event, matching subscription of its tenant).

    The subscriptions side is small (a few per tenant) and is broadcast after a size check, so
    the event stream is never shuffled; the match is an equi-join on (tenant, event name).
    """
    subs = broadcast_if_small(subscriptions)
    j = events.join(subs, ["tenant_id", "event"], "inner").withColumn("payload", envelope(events))
    sig = F.when(F.col("secret").isNotNull(), hmac_sha256_hex(F.col("_ipad"), F.col("_opad"), F.col("payload")))
    return j.select("event_id", "webhook_id", "tenant_id", "event", "url", "payload", sig.alias("signature"))


def send_requests(messages: DataFrame) -> DataFrame:
    """Quota requests: a single message is one request of demand 1; a bulk batch is one request whose
    demand is its size, at its earliest requested_at."""
    single = messages.where(F.col("batch_id").isNull()).select(
        "tenant_id", F.col("channel").alias("resource"), F.col("requested_at").alias("at"),
        F.col("message_id").alias("request_key"), F.lit(1).cast("bigint").alias("demand"), F.lit(False).alias("bulk"))
    bulk = messages.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.min("tenant_id").alias("tenant_id"), F.min("channel").alias("resource"), F.min("requested_at").alias("at"),
        F.count(F.lit(1)).alias("demand")).select(
        "tenant_id", "resource", "at", F.col("batch_id").alias("request_key"), "demand", F.lit(True).alias("bulk"))
    return single.unionByName(bulk)


def quota_admission(messages: DataFrame, tenants: DataFrame) -> DataFrame:
    """Admit sends in time order while the month's admitted demand fits the plan limit.

    Demands are positive, so once a request is refused every later one is refused too, and a
    request is admitted exactly when the running demand up to it fits.  A single send is its own
    request; only members of a batch are joined to their batch's decision.
    """
    reqs = send_requests(messages).withColumn("month", F.trunc(F.to_date("at"), "month"))
    limits = broadcast_if_small(tenants.select("tenant_id", "plan_limits"))
    reqs = reqs.join(limits, "tenant_id", "left").select(
        "request_key", "bulk", "tenant_id", "resource", "month", "at", "demand",
        F.coalesce(F.try_element_at(F.col("plan_limits"), F.col("resource")), F.lit(0).cast("decimal(18,4)")).alias("_limit"))
    run = running_sum(reqs, ["tenant_id", "resource", "month"], [F.col("at"), F.col("request_key")], F.col("demand"),
                      "_demand_so_far")
    decided = run.withColumn("admitted", (F.col("_limit") == -1) | (F.col("_demand_so_far") <= F.col("_limit")))
    columns = ["message_id", "tenant_id", "resource", "month", "admitted"]
    single = decided.where(~F.col("bulk")).withColumnRenamed("request_key", "message_id").select(*columns)
    members = messages.where(F.col("batch_id").isNotNull()).select("message_id", "tenant_id", "batch_id")
    batches = decided.where("bulk").select(F.col("request_key").alias("batch_id"), "resource", "month", "admitted")
    return single.unionByName(members.join(batches, "batch_id").select(*columns))
