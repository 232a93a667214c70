"""Audit events: one row per change made by a state-changing job.

Every job derives its events from its own outcomes, in the same run that writes the
change, so an audit row exists exactly when the change does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.text import stable_id

# Event types written by the jobs.
EVENT_TYPES = ("CONSENT_GIVEN", "CONSENT_WITHDRAWN", "DATA_EXPORT", "DATA_ANONYMIZED", "DATA_CLEANUP",
               "TENANT_CREATED", "TENANT_UPDATED", "PLAN_UPGRADED", "TRIAL_EXTENDED", "TENANT_SUSPENDED",
               "USER_DELETED", "ACCOUNT_CHANGED")

AUDIT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("tenant_id", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("record_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("subject_id", T.StringType()), T.StructField("processing_purpose", T.StringType()),
    T.StructField("request_id", T.StringType()), T.StructField("old_values", T.StringType()),
    T.StructField("new_values", T.StringType()), T.StructField("created_at", T.TimestampType()),
])


def audit_rows(df: DataFrame, event_type: str, table_name: str, at: Column, record_id: Column | None = None,
               actor: Column | None = None, subject: Column | None = None, purpose: Column | None = None,
               request_id: Column | None = None, old_values: Column | None = None,
               new_values: Column | None = None, tenant: Column | None = None) -> DataFrame:
    """Audit rows for every row of ``df``; value columns are rendered as JSON text."""
    none = F.lit(None).cast("string")

    def js(c):
        return none if c is None else F.to_json(c) if not isinstance(c, str) else F.lit(c)

    tenant = F.col("tenant_id") if tenant is None else tenant
    req = none if request_id is None else request_id.cast("string")
    rec = none if record_id is None else record_id.cast("string")
    return df.select(
        # A scheduled job has no request; its time tells one run's events from another's.
        stable_id(F.lit(event_type), tenant, F.coalesce(req, F.unix_micros(at).cast("string")), rec).alias("id"),
        tenant.alias("tenant_id"),
        F.lit(event_type).alias("event_type"), F.lit(table_name).alias("table_name"), rec.alias("record_id"),
        (none if actor is None else actor.cast("string")).alias("user_id"),
        (none if subject is None else subject.cast("string")).alias("subject_id"),
        (none if purpose is None else purpose.cast("string")).alias("processing_purpose"),
        req.alias("request_id"), js(old_values).alias("old_values"), js(new_values).alias("new_values"),
        at.alias("created_at"))


def _subject_event(outcomes: DataFrame, done: str, event_type: str, table_name: str, at: Column, record_id: str, **more) -> DataFrame:
    return audit_rows(outcomes.where(F.col("outcome") == done), event_type, table_name, at, record_id=F.col(record_id),
                      actor=F.col("actor_id"), subject=F.col("subject_id"), request_id=F.col("request_id"), **more)


def consent_given(outcomes: DataFrame, at: Column) -> DataFrame:
    """The record is the new consent, whose id follows from the request."""
    with_id = outcomes.withColumn("consent_id", stable_id(F.col("request_id")))
    return _subject_event(with_id, "accepted", "CONSENT_GIVEN", "consents", at, "consent_id", purpose=F.col("purpose"))


def consent_withdrawn(outcomes: DataFrame, at: Column) -> DataFrame:
    """One request may withdraw several consents, so the record is their subject."""
    return _subject_event(outcomes, "withdrawn", "CONSENT_WITHDRAWN", "consents", at, "subject_id", purpose=F.col("purpose"),
                          new_values=F.struct("rows_changed"))


def data_exported(outcomes: DataFrame, at: Column) -> DataFrame:
    return _subject_event(outcomes, "exported", "DATA_EXPORT", "tenant_users", at, "subject_id", new_values=F.struct("format"))


def data_anonymized(outcomes: DataFrame, at: Column) -> DataFrame:
    return _subject_event(outcomes, "anonymized", "DATA_ANONYMIZED", "tenant_users", at, "subject_id",
                          new_values=F.struct("users_changed", "consents_changed"))
