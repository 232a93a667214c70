"""The audit trail of every request-driven job, derived from their outcomes in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import privacy as PV
from ledgerlake.operators import tenancy as TN
from ledgerlake.operators.audit import audit_rows, consent_given, consent_withdrawn, data_anonymized, data_exported
from ledgerlake.operators.access import data_access_records as _access_records
from ledgerlake.operators.changes import field_changes
from ledgerlake.plans import erp
from ledgerlake.plans.common import as_of, read_back, tables, write_outputs
from ledgerlake.plans.privacy import index_snapshots

# Categories of data behind the API's routes; deeper routes win, and "none" holds no such data.
ROUTE_CATEGORIES = [("/api/v1/dia", "business_erp"), ("/api/v1/dia/sync-status", "none"),
                    ("/api/v1/tenants/users", "personal"), ("/api/v1/tenants/kvkk", "personal")]


def audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per change the consent, export, erasure, deletion and tenant jobs make for the
    landed requests; nothing is written."""
    requests, consents, users, tenants = tables(spark, folder, "api_requests", "consents", "tenant_users", "tenants")
    at = as_of()
    parts = []
    intake, _ = PV.record_consents(requests, consents, at)
    parts.append(consent_given(intake, at))
    withdrawn, _ = PV.withdraw_consents(requests, consents, at)
    parts.append(consent_withdrawn(withdrawn, at))
    parts.append(data_exported(PV.export_requests(requests), at))
    parts.append(data_anonymized(PV.erasure_outcomes(requests, users, consents, at), at))
    deleted, _ = PV.soft_delete_users(requests, users, at)
    parts.append(audit_rows(deleted.where(F.col("outcome") == "deleted"), "USER_DELETED", "tenant_users", at,
                            record_id=F.col("user_id"), actor=F.col("actor_id"), subject=F.col("user_id"),
                            request_id=F.col("request_id")))
    swept, _ = PV.retention_sweep(users, at)
    parts.append(audit_rows(swept.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows")), "DATA_CLEANUP",
                            "tenant_users", at, new_values=F.struct("rows")))
    created, new_rows = TN.onboard_tenants(requests, tenants, at)
    parts.append(audit_rows(new_rows, "TENANT_CREATED", "tenants", at, record_id=F.col("tenant_id"),
                            new_values=F.struct("subdomain", "plan")))
    upgraded, _ = TN.upgrade_plans(requests, tenants, at)
    parts.append(audit_rows(upgraded.where(F.col("outcome") == "upgraded"), "PLAN_UPGRADED", "tenants", at,
                            record_id=F.col("tenant_id"), actor=F.col("actor_id"), request_id=F.col("request_id"),
                            old_values=F.struct(F.col("from_plan").alias("plan")),
                            new_values=F.struct(F.col("to_plan").alias("plan"))))
    extended, _ = TN.extend_trials(requests, tenants, at)
    parts.append(audit_rows(extended.where(F.col("outcome") == "extended"), "TRIAL_EXTENDED", "tenants", at,
                            record_id=F.col("tenant_id"), actor=F.col("actor_id"), request_id=F.col("request_id"),
                            new_values=F.struct("trial_ends_at")))
    updates, _ = TN.update_tenants(requests, tenants)
    applied = updates.where(F.col("outcome") == "applied")
    parts.append(audit_rows(applied.where(F.col("kind") == "tenant_update"), "TENANT_UPDATED", "tenants", at,
                            record_id=F.col("tenant_id"), actor=F.col("actor_id"), request_id=F.col("request_id"),
                            new_values=F.struct("name", "subdomain", "tax_number", "timezone")))
    parts.append(audit_rows(applied.where(F.col("kind") == "tenant_suspend"), "TENANT_SUSPENDED", "tenants", at,
                            record_id=F.col("tenant_id"), actor=F.col("actor_id"), request_id=F.col("request_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new value of every field that each state-changing job changes on the stored tables.  The changed
    tables are written first and compared from there, so the changes are exactly those that were stored."""
    requests, accounts, consents, users, tenants = tables(spark, folder, "api_requests", "accounts", "consents",
                                                          "tenant_users", "tenants")
    at = as_of()
    after = {"updated": TN.update_tenants(requests, tenants)[1], "upgraded": TN.upgrade_plans(requests, tenants, at)[1],
             "extended": TN.extend_trials(requests, tenants, at)[1], "users": PV.soft_delete_users(requests, users, at)[1],
             "consents": PV.withdraw_consents(requests, consents, at)[1]}
    paths = write_outputs(spark, "change_history", after)
    index_snapshots(spark, {"tenant_users": paths["users"], "consents": paths["consents"]})
    paths |= {"accounts": erp.sync_accounts(spark, folder)}
    tenant, own = F.col("tenant_id"), F.col("id")
    account = F.concat_ws("/", "erp_key", "company")
    keyed = lambda df: df.where(F.col("erp_key").isNotNull())
    parts = [
        field_changes(keyed(accounts), keyed(read_back(spark, paths["accounts"])), "accounts", account,
                      ["code", "name", "type", "tax_number", "active"], inserts=True),
        field_changes(tenants, read_back(spark, paths["updated"]), "tenants", tenant,
                      ["name", "subdomain", "tax_number", "timezone", "status", "is_active"]),
        field_changes(tenants, read_back(spark, paths["upgraded"]), "tenants", tenant,
                      ["plan", "is_trial", "subscription_start", "subscription_end", "next_billing_date", "plan_limits"]),
        field_changes(tenants, read_back(spark, paths["extended"]), "tenants", tenant, ["trial_ends_at", "trial_extended_count"]),
        field_changes(users, read_back(spark, paths["users"]), "tenant_users", own, ["deleted_at", "deleted_by"]),
        field_changes(consents, read_back(spark, paths["consents"]), "consents", own, ["is_given", "withdrawn_at"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return read_back(spark, write_outputs(spark, "change_history", {"changes": out})["changes"])


def data_access_records(spark: SparkSession, folder: str) -> DataFrame:
    """Which user read or changed which category of data, how often, per tenant and day; written as audit records."""
    log, tenants = tables(spark, folder, "request_log", "tenants")
    routes = spark.createDataFrame(ROUTE_CATEGORIES, "route string, category string")
    known = TN.attribute_log(log, tenants, ["user_id", "ts", "method", "path", "status_code"])
    paths = write_outputs(spark, "data_access_records", {"records": _access_records(known, routes)})
    return read_back(spark, paths["records"])
