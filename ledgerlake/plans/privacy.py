"""Data-protection jobs over a folder of stored tables and landed API requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import privacy as PV
from ledgerlake.operators.audit import audit_rows, consent_given, consent_withdrawn, data_anonymized, data_exported
from ledgerlake.plans.common import as_of, read_back, tables, write_outputs
from ledgerlake.session import run_folder
from ledgerlake.sources import subject_files as SF
from ledgerlake.sources.exports import write_exports


def index_snapshots(spark: SparkSession, paths: dict[str, str]) -> None:
    """Keep which of one run's new files of users and consents (table name -> path) hold whose data."""
    personal = {"tenant_users": ~F.col("is_anonymized"), "consents": PV.consent_mask_needed()}
    found = {name: path for name, path in paths.items() if name in personal}
    SF.write_index(SF.snapshot_files({name: (read_back(spark, path), personal[name]) for name, path in found.items()}),
                   os.path.dirname(next(iter(found.values()))))


def consent_intake_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate consent requests, refuse duplicates of active consents, record the rest."""
    requests, consents = tables(spark, folder, "api_requests", "consents")
    outcomes, new_rows = PV.record_consents(requests, consents, as_of())
    audit = consent_given(outcomes, as_of())
    paths = write_outputs(spark, "consent_intake_run", {
        "outcomes": outcomes.select("request_id", "tenant_id", "subject_id", "purpose", "outcome"),
        "consents": consents.unionByName(new_rows), "audit": audit}, shared=[outcomes])
    index_snapshots(spark, paths)
    return read_back(spark, paths["outcomes"])


def signup_consents(spark: SparkSession, folder: str) -> DataFrame:
    (requests,) = tables(spark, folder, "api_requests")
    return PV.signup_consents(requests)


def consent_withdrawal_run(spark: SparkSession, folder: str) -> DataFrame:
    requests, consents = tables(spark, folder, "api_requests", "consents")
    outcomes, snapshot = PV.withdraw_consents(requests, consents, as_of())
    audit = consent_withdrawn(outcomes, as_of())
    paths = write_outputs(spark, "consent_withdrawal_run", {
        "outcomes": outcomes.drop("seq", "actor_id"), "consents": snapshot, "audit": audit}, shared=[outcomes])
    index_snapshots(spark, paths)
    return read_back(spark, paths["outcomes"])


def consent_history(spark: SparkSession, folder: str) -> DataFrame:
    (consents,) = tables(spark, folder, "consents")
    return PV.consent_history(consents, as_of())


def legal_hold_screen(spark: SparkSession, folder: str) -> DataFrame:
    (requests,) = tables(spark, folder, "api_requests")
    req = PV.erasure_requests(requests).where(F.col("subject_id").isNotNull()).select(
        "request_id", "tenant_id", "subject_id", "seq")
    return PV.legal_hold_screen(req, PV.legal_holds(requests), as_of())


def subject_erasure_run(spark: SparkSession, folder: str) -> DataFrame:
    """Decide erasure requests, write the outcomes, then mask from the written outcomes: the
    decision is computed once and the snapshots and audit rows read it back.  ``superseded_files`` beside
    them lists the files that still hold the unmasked data: the tables as read, earlier snapshots and exports."""
    requests, users, consents = tables(spark, folder, "api_requests", "tenant_users", "consents")
    decided = write_outputs(spark, "subject_erasure_run", {
        "decisions": PV.erasure_outcomes(requests, users, consents, as_of())})
    outcomes = read_back(spark, decided["decisions"])
    users_new, consents_new = PV.apply_erasure(outcomes, users, consents, as_of())
    audit = data_anonymized(outcomes, as_of())
    paths = write_outputs(spark, "subject_erasure_run", {
        "outcomes": outcomes.select("request_id", "tenant_id", "subject_id", "outcome", "users_changed",
                                    "consents_changed"),
        "tenant_users": users_new, "consents": consents_new, "audit": audit})
    index_snapshots(spark, paths)
    left = PV.files_with_unmasked(outcomes, users, consents).unionByName(SF.files_of(spark, PV.erased_data(outcomes)))
    left.dropDuplicates(["table_name", "path"]).write.parquet(f"{os.path.dirname(paths['outcomes'])}/superseded_files")
    return read_back(spark, paths["outcomes"])


def retention_sweep_run(spark: SparkSession, folder: str) -> DataFrame:
    """Mask users whose retention date has passed.  ``superseded_files`` beside the new snapshot lists the files that still
    hold them unmasked: the table as read, earlier snapshots and exports."""
    (users,) = tables(spark, folder, "tenant_users")
    swept, snapshot = PV.retention_sweep(users, as_of())
    per_tenant = swept.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"))
    audit = audit_rows(per_tenant, "DATA_CLEANUP", "tenant_users", as_of(), new_values=F.struct("rows"))
    paths = write_outputs(spark, "retention_sweep_run", {"swept": swept, "tenant_users": snapshot,
                                                         "audit": audit})
    index_snapshots(spark, paths)
    due = users.where(PV.retention_due(as_of()))
    left = (due.groupBy(F.lit("tenant_users").alias("table_name"), F.col("_metadata.file_path").alias("path"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .unionByName(SF.files_of(spark, due.select("tenant_id", F.col("id").alias("record_id"),
                                                       F.lit("tenant_users").alias("table_name")), "record_id"))
            .unionByName(SF.files_of(spark, due.select("tenant_id", "subject_id", F.lit("export").alias("table_name")))))
    left.dropDuplicates(["table_name", "path"]).write.parquet(f"{os.path.dirname(paths['swept'])}/superseded_files")
    return read_back(spark, paths["swept"])


def breach_report(spark: SparkSession, folder: str) -> DataFrame:
    requests, consents = tables(spark, folder, "api_requests", "consents")
    return PV.breach_report(requests, consents)


def user_soft_delete(spark: SparkSession, folder: str) -> DataFrame:
    requests, users = tables(spark, folder, "api_requests", "tenant_users")
    outcomes, snapshot = PV.soft_delete_users(requests, users, as_of())
    paths = write_outputs(spark, "user_soft_delete", {"outcomes": outcomes.drop("seq", "actor_id"),
                                                      "tenant_users": snapshot}, shared=[outcomes])
    index_snapshots(spark, paths)
    return read_back(spark, paths["outcomes"])


def privacy_compliance_report(spark: SparkSession, folder: str) -> DataFrame:
    consents, users = tables(spark, folder, "consents", "tenant_users")
    return PV.privacy_compliance_report(consents, users, as_of())


def subject_export_run(spark: SparkSession, folder: str) -> DataFrame:
    """Answer export requests: gather each subject's rows, write the files and audit them."""
    requests, users, consents = tables(spark, folder, "api_requests", "tenant_users", "consents")
    root = run_folder(spark, "subject_export_run")
    PV.export_requests(requests).drop("body_v").write.parquet(f"{root}/requests")
    checked = read_back(spark, f"{root}/requests")
    rows = PV.subject_rows(checked, {"tenant_users": users, "consents": consents})
    write_exports(checked, rows, f"{root}/files")
    SF.write_index(SF.export_files(spark, checked, f"{root}/files"), root)
    PV.export_summary(checked, rows).write.parquet(f"{root}/outcomes")
    data_exported(checked, as_of()).write.parquet(f"{root}/audit")
    return read_back(spark, f"{root}/outcomes")


def consent_renewals_due(spark: SparkSession, folder: str) -> DataFrame:
    """Active consents expiring in the 30 days after 2025-01-01, per tenant and purpose."""
    (consents,) = tables(spark, folder, "consents")
    return PV.consent_renewals_due(consents, as_of(), days=30)


def processing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """What personal data each tenant processes, why, and for how long, from its active consents."""
    (consents,) = tables(spark, folder, "consents")
    return PV.processing_inventory(consents, as_of())
