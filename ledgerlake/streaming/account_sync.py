"""Continuous account sync: landed list pages -> latest record per account, merged into the stored accounts when asked.

The latest record of each account is streaming state (``keyed_sync``), so a micro-batch touches only the accounts
that it brings.  The stored table is read and merged once per snapshot, not once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators import erp_sync as S
from ledgerlake.sources.erp_pages import ACCOUNT_SERVICE
from ledgerlake.streaming.keyed_sync import current_records, start_record_sync


def start_account_sync(calls: DataFrame, out: str, checkpoint: str,
                       trigger_minutes: int | None = 60) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the continuous sync of ``calls`` (a streaming DataFrame) into ``out``: accounts and rejects."""
    return start_record_sync(calls, ACCOUNT_SERVICE, "account", out, checkpoint, trigger_minutes)


def account_snapshot(spark: SparkSession, stored: DataFrame, out: str, as_of: Column) -> DataFrame:
    """The stored accounts with everything synced so far."""
    synced = current_records(spark, out).drop("started_at", "page_offset", "position")
    return S.merge_snapshot(stored, synced, S.ACCOUNT_BUSINESS, as_of)
