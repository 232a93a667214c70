"""Tenant, plan and usage jobs over a folder of stored tables and landed API requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import tenancy as TN
from ledgerlake.operators.audit import audit_rows
from ledgerlake.plans.common import as_of, read_back, tables, write_outputs
from ledgerlake.session import run_folder
from ledgerlake.sources.clustered import write_clustered
from ledgerlake.sources.tables import read_table, table_path


def tenant_onboarding_run(spark: SparkSession, folder: str) -> DataFrame:
    requests, tenants = tables(spark, folder, "api_requests", "tenants")
    outcomes, new_rows = TN.onboard_tenants(requests, tenants, as_of())
    audit = audit_rows(new_rows, "TENANT_CREATED", "tenants", as_of(), record_id=F.col("tenant_id"),
                       new_values=F.struct("subdomain", "plan"))
    paths = write_outputs(spark, "tenant_onboarding_run", {
        "outcomes": outcomes.select("request_id", "subdomain", "tax_number", "outcome", "trial_ends_at"),
        "tenants": tenants.unionByName(new_rows), "audit": audit}, shared=[outcomes])
    return read_back(spark, paths["outcomes"])


def update_tenants(spark: SparkSession, folder: str) -> DataFrame:
    requests, tenants = tables(spark, folder, "api_requests", "tenants")
    outcomes, snapshot = TN.update_tenants(requests, tenants)
    applied = outcomes.where(F.col("outcome") == "applied")
    audit = (audit_rows(applied.where(F.col("kind") == "tenant_update"), "TENANT_UPDATED", "tenants", as_of(),
                        record_id=F.col("tenant_id"), actor=F.col("actor_id"), request_id=F.col("request_id"),
                        new_values=F.struct("name", "subdomain", "tax_number", "timezone"))
             .unionByName(audit_rows(applied.where(F.col("kind") == "tenant_suspend"), "TENANT_SUSPENDED",
                                     "tenants", as_of(), record_id=F.col("tenant_id"), actor=F.col("actor_id"),
                                     request_id=F.col("request_id"))))
    paths = write_outputs(spark, "update_tenants", {
        "tenants": snapshot, "audit": audit,
        "refused": outcomes.where(F.col("outcome") == "refused").select("request_id", "tenant_id", "reason")},
        shared=[outcomes])
    return read_back(spark, paths["tenants"]).select("tenant_id", "name", "subdomain", "tax_number", "timezone",
                                                     "status", "is_active")


def upgrade_plans(spark: SparkSession, folder: str) -> DataFrame:
    requests, tenants = tables(spark, folder, "api_requests", "tenants")
    outcomes, snapshot = TN.upgrade_plans(requests, tenants, as_of())
    audit = audit_rows(outcomes.where(F.col("outcome") == "upgraded"), "PLAN_UPGRADED", "tenants", as_of(),
                       record_id=F.col("tenant_id"), actor=F.col("actor_id"), request_id=F.col("request_id"),
                       old_values=F.struct(F.col("from_plan").alias("plan")),
                       new_values=F.struct(F.col("to_plan").alias("plan")))
    paths = write_outputs(spark, "upgrade_plans", {
        "outcomes": outcomes.select("request_id", "tenant_id", "from_plan", "to_plan", "outcome",
                                    "subscription_end"),
        "tenants": snapshot, "audit": audit}, shared=[outcomes])
    return read_back(spark, paths["outcomes"])


def extend_trials(spark: SparkSession, folder: str) -> DataFrame:
    requests, tenants = tables(spark, folder, "api_requests", "tenants")
    outcomes, snapshot = TN.extend_trials(requests, tenants, as_of())
    audit = audit_rows(outcomes.where(F.col("outcome") == "extended"), "TRIAL_EXTENDED", "tenants", as_of(),
                       record_id=F.col("tenant_id"), actor=F.col("actor_id"), request_id=F.col("request_id"),
                       new_values=F.struct("trial_ends_at"))
    paths = write_outputs(spark, "extend_trials", {
        "outcomes": outcomes.select("request_id", "tenant_id", "outcome", "trial_ends_at"),
        "tenants": snapshot, "audit": audit}, shared=[outcomes])
    return read_back(spark, paths["outcomes"])


def subscription_report(spark: SparkSession, folder: str) -> DataFrame:
    (tenants,) = tables(spark, folder, "tenants")
    return TN.subscription_report(tenants, as_of())


def usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    tenants, messages, log = tables(spark, folder, "tenants", "messages", "request_log")
    rows, snapshot = TN.usage_rollup(tenants, TN.usage_increments(messages, log))
    paths = write_outputs(spark, "usage_rollup", {"usage": rows, "tenants": snapshot}, shared=[rows])
    return read_back(spark, paths["usage"])


def quota_report(spark: SparkSession, folder: str) -> DataFrame:
    (tenants,) = tables(spark, folder, "tenants")
    return TN.quota_report(tenants)


def usage_periods(spark: SparkSession, folder: str) -> DataFrame:
    tenants, messages, log = tables(spark, folder, "tenants", "messages", "request_log")
    return TN.usage_periods(tenants, messages, log, dt.datetime(2024, 12, 31, 12, 0, 0))


def attribute_requests(spark: SparkSession, folder: str) -> DataFrame:
    log, tenants = tables(spark, folder, "request_log", "tenants")
    return TN.attribute_requests(log, tenants)


def entitlement_audit(spark: SparkSession, folder: str) -> DataFrame:
    log, tenants, users = tables(spark, folder, "request_log", "tenants", "tenant_users")
    return TN.entitlement_audit(log, tenants, users)


def tenant_billing_statement(spark: SparkSession, folder: str) -> DataFrame:
    tenants, messages = tables(spark, folder, "tenants", "messages")
    return TN.billing_statement(tenants, messages, dt.date(2024, 12, 1), dt.date(2025, 1, 1))


def tenant_activity_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    t, a, i, ln, m, r = tables(spark, folder, "tenants", "accounts", "invoices", "invoice_lines", "messages",
                               "request_log")
    return TN.activity_dashboard(t, a, i, ln, m, r, year=2024)


def page_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Page 1 (20 per page) of every tenant's users, newest first, with each tenant's total."""
    from ledgerlake.operators.listing import user_pages
    (users,) = tables(spark, folder, "tenant_users")
    return user_pages(users, page=1, size=20, search=None)


# The ERP tables and the order of their rows within a tenant.
CLUSTERED = {"accounts": ("tenant_id", "erp_key", "id"), "invoices": ("tenant_id", "erp_key", "id"),
             "invoice_lines": ("tenant_id", "invoice_key", "erp_key")}


def tenant_clustering_run(spark: SparkSession, folder: str, files: int | None = None) -> DataFrame:
    """Rewrite the ERP tables with each tenant's rows together, so that later jobs for one tenant skip the other files.
    Returns rows and files of each tenant and table; a new run folder holds the tables, named as before."""
    root = run_folder(spark, "tenant_clustering_run")
    parts = []
    for name, keys in CLUSTERED.items():
        write_clustered(tables(spark, folder, name)[0], table_path(root, name), *keys, files=files)
        per_file = (read_table(spark, root, name).groupBy("tenant_id", F.col("_metadata.file_path").alias("path"))
                    .agg(F.count(F.lit(1)).alias("rows")))
        parts.append(per_file.groupBy(F.lit(name).alias("table_name"), "tenant_id").agg(
            F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files")))
    return parts[0].unionAll(parts[1]).unionAll(parts[2])
