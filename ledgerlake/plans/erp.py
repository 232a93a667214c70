"""ERP jobs over a folder of stored tables and landed connector calls."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import erp_sync as S
from ledgerlake.operators import erp_tables as E
from ledgerlake.operators import finance as FN
from ledgerlake.operators import listing as L
from ledgerlake.operators import reconciliation as R
from ledgerlake.operators.erp_records import validate_erp_records as _validate
from ledgerlake.plans.common import as_of, read_back, tables, ts, write_outputs
from ledgerlake.sources import erp_pages as P


def recent_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 newest invoices since 2024-07-01 of every tenant's company-1 active accounts."""
    accounts, invoices = tables(spark, folder, "accounts", "invoices")
    return L.recent_invoices(accounts, invoices, company=1, since=dt.date(2024, 7, 1), k=100)


def active_account_scan(spark: SparkSession, folder: str) -> DataFrame:
    (accounts,) = tables(spark, folder, "accounts")
    return L.active_account_scan(accounts, company=1)


def account_search(spark: SparkSession, folder: str) -> DataFrame:
    (accounts,) = tables(spark, folder, "accounts")
    return L.account_search(accounts, search="plastik", company=0, account_type=None, active=True,
                            limit=100, offset=0)


def list_query(spark: SparkSession, folder: str) -> DataFrame:
    (accounts,) = tables(spark, folder, "accounts")
    filters = [("type", "IN", ["AL", "ALSAT"]), ("company", "=", 1),
               ("source_changed_at", ">=", ts("2024-06-01T00:00:00Z")), ("sync_status", "!", "error")]
    return L.list_query(accounts, filters, [("name", "asc"), ("erp_key", "desc")],
                        ["tenant_id", "erp_key", "code", "name", "type"], limit=50, offset=10)


def account_enrich(spark: SparkSession, folder: str) -> DataFrame:
    (accounts,) = tables(spark, folder, "accounts")
    return L.account_enrich(accounts)


def tenant_scope(spark: SparkSession, folder: str) -> DataFrame:
    """The invoices of the tenant with the most invoices (ties: smallest id)."""
    (invoices,) = tables(spark, folder, "invoices")
    top = (invoices.groupBy("tenant_id").count()
           .orderBy(F.col("count").desc(), F.col("tenant_id").asc()).limit(1).collect())
    tenant = top[0]["tenant_id"] if top else None
    cols = ["id", "tenant_id", "erp_key", "company", "period", "number", "invoice_date", "account_key", "total",
            "vat_total", "type", "sync_status"]
    return L.tenant_scope(invoices, tenant).select(*cols)


def resolve_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    invoices, accounts = tables(spark, folder, "invoices", "accounts")
    return E.resolve_foreign_keys(invoices, accounts)


def incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Rows changed since 2024-10-01; the new marks are written beside the run."""
    accounts, invoices = tables(spark, folder, "accounts", "invoices")
    mark = ts("2024-10-01T00:00:00Z")
    marks = (accounts.select("tenant_id").distinct().withColumn("table_name", F.lit("accounts"))
             .unionByName(invoices.select("tenant_id").distinct().withColumn("table_name", F.lit("invoices")))
             .withColumn("mark", mark))
    rows, new_marks = E.incremental_extract({"accounts": accounts, "invoices": invoices}, marks, default_mark=mark)
    paths = write_outputs(spark, "incremental_extract", {"rows": rows, "marks": new_marks})
    return read_back(spark, paths["rows"])


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    accounts, invoices, lines, tenants = tables(spark, folder, "accounts", "invoices", "invoice_lines", "tenants")
    return E.integrity_report(accounts, invoices, lines, tenants)


def tenant_purge_run(spark: SparkSession, folder: str) -> DataFrame:
    """Remove cancelled tenants' ERP rows; consents, users and logs are untouched."""
    tenants, accounts, invoices, lines = tables(spark, folder, "tenants", "accounts", "invoices", "invoice_lines")
    removed = tenants.where(F.col("status") == "cancelled").select("tenant_id")
    kept, counts = E.purge_tenants({"accounts": accounts, "invoices": invoices, "invoice_lines": lines}, removed)
    paths = write_outputs(spark, "tenant_purge_run", {**kept, "removed": counts})
    return read_back(spark, paths["removed"])


def sync_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    tenants, accounts, invoices = tables(spark, folder, "tenants", "accounts", "invoices")
    return E.sync_status_summary(tenants, {"accounts": accounts, "invoices": invoices})


def erp_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return P.erp_response_ingest(calls)


def company_period_flatten(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return P.company_period_flatten(calls)


def validate_erp_records(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    records, _ = S.landed_records(calls, list(P.LIST_SERVICES), dedupe=False)
    return _validate(records).select("call_id", "attempt", "position", "tenant_id", "entity", "erp_key",
                                     "valid", "errors").dropDuplicates(["call_id", "attempt", "position"])


def sync_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return S.sync_run_stats(calls)


def sync_completeness(spark: SparkSession, folder: str) -> DataFrame:
    (calls,) = tables(spark, folder, "connector_calls")
    return S.sync_completeness(calls)


def _sync(spark: SparkSession, job: str, calls: DataFrame, service: str, entity: str,
          merge: Callable[[DataFrame], DataFrame]) -> dict[str, str]:
    """Landed pages of ``service`` -> checked records -> ``merge(valid records)`` as the new snapshot, written
    with the rejects and the run's statistics."""
    # Replies are parsed once, and their records checked once; both are kept (memory, spilling to
    # disk) for the three outputs.  Exact copies of a landed call yield identical candidates and the
    # winner choice is idempotent, so the pages are never shuffled to drop copies; the statistics drop
    # them on small per-call facts.
    replies = S.landed_replies(calls, service, dedupe=False).persist(StorageLevel.MEMORY_AND_DISK)
    checked = S.with_values(S.with_errors(S.records_of(replies), entity), entity).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, invalid = S.checked_batch(None, entity, checked)
        rejects = S.bad_replies(replies).unionByName(invalid).dropDuplicates(["call_id", "attempt", "position"])
        return write_outputs(spark, job, {"rejects": rejects, "stats": S.sync_stats(replies, checked),
                                          "snapshot": merge(valid)})
    finally:
        checked.unpersist()
        replies.unpersist()


def _merge_into(stored: DataFrame, business: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda valid: S.merge_snapshot(stored, S.batch_winners(valid).drop(*S.ORDER), business, as_of())


def sync_accounts(spark: SparkSession, folder: str) -> str:
    """Merge the landed account pages into the stored accounts; the folder of the new snapshot."""
    calls, accounts = tables(spark, folder, "connector_calls", "accounts")
    return _sync(spark, "account_sync_run", calls, P.ACCOUNT_SERVICE, "account",
                 _merge_into(accounts, S.ACCOUNT_BUSINESS))["snapshot"]


def account_sync_run(spark: SparkSession, folder: str) -> DataFrame:
    """Landed account pages -> validated records -> merged accounts snapshot, rejects and stats."""
    return read_back(spark, sync_accounts(spark, folder)).where(F.col("erp_key").isNotNull()).select(
        "tenant_id", "erp_key", "company", "period", "code", "name", "type", "tax_number", "active",
        "sync_status", "last_sync_at")


def invoice_sync_run(spark: SparkSession, folder: str) -> DataFrame:
    calls, invoices = tables(spark, folder, "connector_calls", "invoices")
    paths = _sync(spark, "invoice_sync_run", calls, P.INVOICE_SERVICE, "invoice", _merge_into(invoices, S.INVOICE_BUSINESS))
    return read_back(spark, paths["snapshot"]).where(F.col("erp_key").isNotNull()).select(
        "tenant_id", "erp_key", "company", "period", "number", "invoice_date", "account_key", "total",
        "vat_total", "type", "sync_status", "last_sync_at")


def invoice_line_sync_run(spark: SparkSession, folder: str) -> DataFrame:
    """Landed invoice line pages -> validated records -> merged invoice lines, rejects and stats."""
    calls, lines = tables(spark, folder, "erp_list_calls", "invoice_lines")
    paths = _sync(spark, "invoice_line_sync_run", calls, P.INVOICE_LINE_SERVICE, "invoice_line",
                  lambda valid: S.replace_rows(lines, valid, ["tenant_id", "erp_key"]))
    return read_back(spark, paths["snapshot"]).drop("source_changed_at")


def stock_sync_run(spark: SparkSession, folder: str) -> DataFrame:
    """Landed stock card pages -> validated records -> the stock card table."""
    (calls,) = tables(spark, folder, "connector_calls")
    paths = _sync(spark, "stock_sync_run", calls, P.STOCK_SERVICE, "stock", S.batch_winners)
    return read_back(spark, paths["snapshot"]).select(*S.STOCK_CARD)


def erp_write_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the ERP accepted each account write and reflects it in the lists it gave later."""
    requests, accounts, attempts, pages = tables(spark, folder, "api_requests", "accounts", "erp_write_calls",
                                                 "erp_list_calls")
    outcomes, _ = E.apply_batch(requests, accounts, as_of())
    writes = outcomes.where(F.col("outcome") == "applied")
    return R.reconcile_writes(writes, attempts, pages.where(F.col("service") == P.ACCOUNT_SERVICE))


def master_data_sync_run(spark: SparkSession, folder: str) -> DataFrame:
    """Landed code-table pages -> one table per code table, plus a result per table."""
    from ledgerlake.operators.erp_records import flag
    from ledgerlake.functions import jsonfields as J
    (calls,) = tables(spark, folder, "connector_calls")
    records, _ = S.landed_records(calls, list(P.CODE_TABLE_SERVICES), dedupe=False)
    rec = F.col("record")
    ok = (J.integer(rec, "_key").isNotNull() & J.small_integer(rec, "_level1").isNotNull() & J.text(rec, "kod").isNotNull()
          & (J.field_type(rec, "aktif").isNull() | flag(rec).isNotNull()))
    typed = records.where(ok).select(
        "tenant_id", F.col("service").alias("code_table"), J.integer(rec, "_key").alias("erp_key"),
        J.small_integer(rec, "_level1").alias("company"), J.text(rec, "kod").alias("code"),
        J.text(rec, "ad").alias("name"), flag(rec).alias("active"), "started_at", "position")
    rows = S.winners(typed, ["tenant_id", "code_table", "erp_key", "company"], ["started_at", "position"])
    outputs = {t: rows.where(F.col("code_table") == t) for t in P.CODE_TABLE_SERVICES}
    outputs["results"] = rows.groupBy("code_table").agg(F.count(F.lit(1)).alias("rows"))
    paths = write_outputs(spark, "master_data_sync_run", outputs, shared=[rows])
    out = None
    for t in P.CODE_TABLE_SERVICES:
        df = read_back(spark, paths[t])
        out = df if out is None else out.unionByName(df)
    return out.select("tenant_id", "code_table", "erp_key", "company", "code", "name", "active")


def _conflict_run(spark: SparkSession, folder: str, job: str, strategy: str) -> dict[str, str]:
    """The account merge under a conflict strategy; writes the conflicts, the new accounts snapshot and the review rows."""
    calls, accounts = tables(spark, folder, "connector_calls", "accounts")
    records, _ = S.landed_records(calls, P.ACCOUNT_SERVICE, dedupe=False)
    valid, _ = S.checked_batch(records, "account")
    batch = S.batch_winners(valid).drop("started_at", "page_offset", "position")
    conflicts, snapshot, review = E.apply_conflict_strategy(accounts, batch, strategy, as_of(), S.ACCOUNT_BUSINESS)
    return write_outputs(spark, job, {"conflicts": conflicts, "accounts": snapshot, "review": review}, shared=[batch])


def resolve_conflicts(spark: SparkSession, folder: str, strategy: str = "last_write_wins") -> DataFrame:
    """Stored accounts against the landed batch's winners; by default the last write wins, ties to the batch.  With
    ``skip`` or ``manual_review`` every conflict keeps its stored row."""
    return read_back(spark, _conflict_run(spark, folder, "resolve_conflicts", strategy)["conflicts"])


def account_conflict_review_run(spark: SparkSession, folder: str) -> DataFrame:
    """The account merge that leaves conflicts to people: both versions of each conflicting account, for review."""
    return read_back(spark, _conflict_run(spark, folder, "account_conflict_review_run", "manual_review")["review"])


def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account cards that seem to be the same party."""
    (accounts,) = tables(spark, folder, "accounts")
    return L.duplicate_accounts(accounts)


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Goods received, shipped and on hand by item and day."""
    lines, invoices = tables(spark, folder, "invoice_lines", "invoices")
    return FN.stock_movements(lines, invoices)


def apply_batch(spark: SparkSession, folder: str) -> DataFrame:
    requests, accounts = tables(spark, folder, "api_requests", "accounts")
    outcomes, snapshot = E.apply_batch(requests, accounts, as_of())
    paths = write_outputs(spark, "apply_batch", {"outcomes": outcomes, "accounts": snapshot}, shared=[outcomes])
    return read_back(spark, paths["outcomes"]).select("request_id", "tenant_id", "op", "erp_key", "company",
                                                      "outcome")


def erp_write_outbox(spark: SparkSession, folder: str) -> DataFrame:
    requests, accounts = tables(spark, folder, "api_requests", "accounts")
    outcomes, _ = E.apply_batch(requests, accounts, as_of())
    paths = write_outputs(spark, "erp_write_outbox", {"outbox": E.erp_write_outbox(outcomes)})
    return read_back(spark, paths["outbox"])


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = tables(spark, folder, "invoice_lines")
    return FN.invoice_totals(lines)


def invoice_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    invoices, lines = tables(spark, folder, "invoices", "invoice_lines")
    return FN.invoice_reconciliation(invoices, FN.invoice_totals(lines))


def journal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger journal's debits and credits against its header."""
    journals, lines = tables(spark, folder, "journals", "journal_lines")
    return FN.journal_totals(journals, lines)


def monthly_vat_summary(spark: SparkSession, folder: str) -> DataFrame:
    (invoices,) = tables(spark, folder, "invoices")
    return FN.monthly_vat_summary(invoices)


def account_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    invoices, accounts = tables(spark, folder, "invoices", "accounts")
    return FN.account_revenue_ranking(invoices, accounts, year=2024, k=10)


def einvoice_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One UBL-style XML document per stored invoice."""
    invoices, lines, accounts, tenants = tables(spark, folder, "invoices", "invoice_lines", "accounts", "tenants")
    return FN.einvoice_documents(invoices, lines, accounts, tenants)
