"""Explicit schemas of the stored tables.

Readers always pass these so a file with a drifted schema fails loudly instead of
being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 4)
S, L, I, B, D, TS, DBL = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                          T.DateType(), T.TimestampType(), T.DoubleType())
STRS = T.ArrayType(T.StringType())
DECMAP = T.MapType(T.StringType(), DEC)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_ERP_TAIL = [("source_created_at", TS), ("source_changed_at", TS), ("source_user", S), ("last_sync_at", TS),
             ("sync_status", S), ("sync_error", S), ("created_at", TS), ("updated_at", TS)]

TENANTS = _struct(
    ("tenant_id", S), ("name", S), ("subdomain", S), ("email", S), ("tax_number", S), ("plan", S), ("status", S),
    ("plan_limits", DECMAP), ("current_usage", DECMAP), ("features", STRS), ("timezone", S), ("is_active", B),
    ("is_trial", B), ("trial_ends_at", TS), ("trial_extended_count", I), ("subscription_start", TS),
    ("subscription_end", TS), ("next_billing_date", TS), ("onboarding_completed", B), ("webhook_secret", S),
    ("created_at", TS), ("updated_at", TS))

TENANT_USERS = _struct(
    ("id", S), ("tenant_id", S), ("subject_id", S), ("email", S), ("first_name", S), ("last_name", S), ("phone", S),
    ("role", S), ("permissions", STRS), ("is_active", B), ("legal_basis", S), ("data_category", S),
    ("retention_until", TS), ("created_at", TS), ("updated_at", TS), ("created_by", S), ("updated_by", S),
    ("deleted_at", TS), ("deleted_by", S), ("is_anonymized", B), ("anonymized_at", TS), ("anonymized_by", S))

ACCOUNTS = _struct(
    ("id", S), ("tenant_id", S), ("erp_key", L), ("company", I), ("period", I), ("code", S), ("name", S), ("type", S),
    ("tax_number", S), ("tax_office", S), ("region_key", L), ("rep_key", L), ("active", B), ("email", S), ("phone", S),
    *_ERP_TAIL)

INVOICES = _struct(
    ("id", S), ("tenant_id", S), ("erp_key", L), ("company", I), ("period", I), ("number", S), ("invoice_date", D),
    ("account_key", L), ("total", DEC), ("vat_total", DEC), ("type", S), *_ERP_TAIL)

INVOICE_LINES = _struct(
    ("tenant_id", S), ("erp_key", L), ("invoice_key", L), ("company", I), ("line_no", I), ("item_key", L),
    ("item_code", S), ("quantity", DEC), ("unit_price", DEC), ("vat_rate", DEC), ("vat_code", S),
    ("source_changed_at", TS))

CONNECTOR_CALLS = _struct(
    ("call_id", S), ("attempt", I), ("tenant_id", S), ("connector", S), ("service", S), ("session_id", S),
    ("company", I), ("period", I), ("page_offset", I), ("page_limit", I), ("started_at", TS), ("seconds", DBL),
    ("http_status", I), ("error_kind", S), ("body", S))

CONSENTS = _struct(
    ("id", S), ("tenant_id", S), ("subject_id", S), ("subject_email", S), ("purpose", S), ("legal_basis", S),
    ("data_categories", S), ("consent_text", S), ("consent_version", S), ("is_given", B), ("given_at", TS),
    ("withdrawn_at", TS), ("retention_period", S), ("expires_at", TS), ("ip_address", S), ("user_agent", S),
    ("consent_method", S), ("created_at", TS), ("updated_at", TS))

API_REQUESTS = _struct(
    ("request_id", S), ("tenant_id", S), ("seq", L), ("kind", S), ("actor_id", S), ("actor_permissions", STRS),
    ("received_at", TS), ("body", S))

MESSAGES = _struct(
    ("message_id", S), ("tenant_id", S), ("batch_id", S), ("channel", S), ("phone", S), ("text", S), ("template", S),
    ("sender", S), ("requested_at", TS), ("sent_at", TS), ("reply", S))

PLATFORM_EVENTS = _struct(
    ("event_id", S), ("tenant_id", S), ("event", S), ("ts", TS), ("received_at", TS), ("source", S), ("data", S))

WEBHOOKS = _struct(
    ("webhook_id", S), ("tenant_id", S), ("name", S), ("url", S), ("events", STRS), ("secret", S),
    ("is_active", B), ("retry_count", I), ("timeout", I), ("created_at", TS))

REQUEST_LOG = _struct(
    ("request_id", S), ("ts", TS), ("method", S), ("path", S), ("status_code", I), ("seconds", DBL), ("host", S),
    ("header_tenant", S), ("claim_tenant", S), ("user_id", S), ("feature", S), ("permissions", STRS))

ERP_WRITE_CALLS = _struct(
    ("call_id", S), ("attempt", I), ("request_id", S), ("tenant_id", S), ("service", S), ("started_at", TS),
    ("seconds", DBL), ("http_status", I), ("error_kind", S), ("body", S))

JOURNALS = _struct(
    ("id", S), ("tenant_id", S), ("erp_key", L), ("company", I), ("period", I), ("number", S), ("journal_date", D),
    ("description", S), ("debit_total", DEC), ("credit_total", DEC), ("source_created_at", TS), ("source_user", S))

JOURNAL_LINES = _struct(
    ("tenant_id", S), ("erp_key", L), ("journal_key", L), ("company", I), ("line_no", I), ("account_code", S),
    ("debit", DEC), ("credit", DEC), ("description", S))

TABLES = {
    "tenants": TENANTS,
    "tenant_users": TENANT_USERS,
    "accounts": ACCOUNTS,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
    "connector_calls": CONNECTOR_CALLS,
    "consents": CONSENTS,
    "api_requests": API_REQUESTS,
    "messages": MESSAGES,
    "platform_events": PLATFORM_EVENTS,
    "webhooks": WEBHOOKS,
    "request_log": REQUEST_LOG,
    "erp_write_calls": ERP_WRITE_CALLS,
    "erp_list_calls": CONNECTOR_CALLS,
    "journals": JOURNALS,
    "journal_lines": JOURNAL_LINES,
}
