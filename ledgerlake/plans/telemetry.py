"""Connector and request telemetry jobs over a folder of landed logs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import telemetry as TL
from ledgerlake.plans.common import tables, ts


def connector_stats(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return TL.connector_stats(calls)


def erp_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return TL.erp_error_rates(calls)


def credit_consumption(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return TL.credit_consumption(calls, Decimal(1000))


def request_latency(spark: SparkSession, folder: str) -> DataFrame:
    (log,) = tables(spark, folder, "request_log")
    return TL.request_latency(log)


def request_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    (log,) = tables(spark, folder, "request_log")
    return TL.request_latency_percentiles(log)


def erp_sessions(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return TL.erp_sessions(calls)


def retry_backlog(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return TL.retry_backlog(calls, ts("2024-07-01T00:00:00Z"), retry_count=3, retry_delay_seconds=1.0)


def erp_credit_balance(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return TL.erp_credit_balance(calls)
