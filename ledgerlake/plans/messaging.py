"""Messaging and webhook jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import messaging as MS
from ledgerlake.plans.common import read_back, tables, write_outputs


def cleanse_contacts(spark: SparkSession, folder: str) -> DataFrame:
    (messages,) = tables(spark, folder, "messages")
    return MS.cleanse_contacts(messages)


def sms_dispatch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the send log into an outbox of accepted messages and a rejects table."""
    (messages,) = tables(spark, folder, "messages")
    # decide once, write the decisions, and cut the outbox and the rejects from the written table
    decided = read_back(spark, write_outputs(spark, "sms_dispatch_run", {
        "decisions": MS.dispatch_outbox(messages)})["decisions"])
    write_outputs(spark, "sms_dispatch_run", {
        "outbox": decided.where(F.col("outcome") == "accepted"),
        "rejects": decided.where(F.col("outcome") != "accepted").select("message_id", "tenant_id", "channel",
                                                                       F.col("outcome").alias("reason"))})
    return decided.select("message_id", "tenant_id", "channel", "outcome", "phone", "parts")


def sms_cost(spark: SparkSession, folder: str) -> DataFrame:
    (messages,) = tables(spark, folder, "messages")
    return MS.sms_cost_per_tenant(messages)


def gateway_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    (messages,) = tables(spark, folder, "messages")
    return MS.gateway_outcomes(messages)


def gateway_balance(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return MS.gateway_balance(calls)


def bulk_send_summary(spark: SparkSession, folder: str) -> DataFrame:
    (messages,) = tables(spark, folder, "messages")
    return MS.bulk_send_summary(messages)


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    messages, events = tables(spark, folder, "messages", "platform_events")
    return MS.delivery_report(messages, events, dt.date(2024, 6, 1), dt.date(2024, 6, 30), "sms")


def webhook_subscription_check(spark: SparkSession, folder: str) -> DataFrame:
    (webhooks,) = tables(spark, folder, "webhooks")
    return MS.webhook_subscription_check(webhooks)


def webhook_dispatch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Signed deliveries for every event and matching subscription, written to an outbox."""
    events, webhooks = tables(spark, folder, "platform_events", "webhooks")
    subs = MS.deliverable_subscriptions(webhooks)
    outbox = MS.webhook_fanout(MS.subscribed_events(events, subs), subs)
    paths = write_outputs(spark, "webhook_dispatch_run", {"outbox": outbox})
    return read_back(spark, paths["outbox"])


def quota_admission(spark: SparkSession, folder: str) -> DataFrame:
    messages, tenants = tables(spark, folder, "messages", "tenants")
    return MS.quota_admission(messages, tenants)


def webhook_delivery_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 newest deliveries of every webhook from the fan-out of the landed events, with totals."""
    from ledgerlake.operators.joins import broadcast_if_small
    from ledgerlake.operators.listing import delivery_log_pages
    events, webhooks = tables(spark, folder, "platform_events", "webhooks")
    subs = MS.deliverable_subscriptions(webhooks).select("tenant_id", "event", "webhook_id").distinct()
    deliveries = MS.subscribed_events(events, subs).join(broadcast_if_small(subs), ["tenant_id", "event"])
    return delivery_log_pages(deliveries, page=1, size=50)
