"""Name -> job lookup used by the command line runner and the tests."""

from __future__ import annotations

from ledgerlake.plans import audit, erp, messaging, privacy, telemetry, tenancy

JOBS = {name: getattr(erp, name) for name in (
    "recent_invoices", "active_account_scan", "account_search", "list_query", "account_enrich", "tenant_scope",
    "resolve_foreign_keys", "incremental_extract", "integrity_report", "tenant_purge_run", "sync_status_summary",
    "erp_response_ingest", "company_period_flatten", "validate_erp_records", "sync_run_stats", "sync_completeness",
    "account_sync_run", "invoice_sync_run", "stock_sync_run", "master_data_sync_run", "resolve_conflicts",
    "apply_batch", "erp_write_outbox", "invoice_totals", "invoice_reconciliation", "monthly_vat_summary",
    "account_revenue_ranking", "account_conflict_review_run", "duplicate_accounts", "stock_movements",
    "invoice_line_sync_run", "erp_write_reconciliation", "journal_totals")}
JOBS.update({name: getattr(privacy, name) for name in (
    "consent_intake_run", "signup_consents", "consent_withdrawal_run", "consent_history", "legal_hold_screen",
    "subject_erasure_run", "retention_sweep_run", "breach_report", "user_soft_delete", "privacy_compliance_report",
    "subject_export_run", "processing_inventory")})
JOBS.update({name: getattr(tenancy, name) for name in (
    "tenant_onboarding_run", "update_tenants", "upgrade_plans", "extend_trials", "subscription_report", "usage_rollup", "quota_report", "usage_periods", "attribute_requests", "entitlement_audit", "tenant_billing_statement", "tenant_activity_dashboard", "tenant_clustering_run")})
JOBS.update({name: getattr(messaging, name) for name in (
    "cleanse_contacts", "sms_dispatch_run", "sms_cost", "gateway_outcomes", "gateway_balance", "bulk_send_summary", "delivery_report", "webhook_subscription_check", "webhook_dispatch_run", "quota_admission")})
JOBS.update({name: getattr(telemetry, name) for name in (
    "connector_stats", "erp_error_rates", "credit_consumption", "request_latency", "request_latency_percentiles", "erp_sessions", "retry_backlog", "erp_credit_balance")})
JOBS.update({"einvoice_documents": erp.einvoice_documents, "audit_events": audit.audit_events,
             "change_history": audit.change_history, "data_access_records": audit.data_access_records})
JOBS["page_per_group"] = tenancy.page_per_group
JOBS["consent_renewals_due"] = privacy.consent_renewals_due
JOBS["webhook_delivery_pages"] = messaging.webhook_delivery_pages
