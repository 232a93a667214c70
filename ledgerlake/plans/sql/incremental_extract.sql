-- Accounts and invoices changed on or after 2024-10-01.
SELECT 'accounts' AS table_name, id, tenant_id, coalesce(source_changed_at, source_created_at) AS changed_at
FROM accounts WHERE coalesce(source_changed_at, source_created_at) >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
UNION ALL
SELECT 'invoices', id, tenant_id, coalesce(source_changed_at, source_created_at)
FROM invoices WHERE coalesce(source_changed_at, source_created_at) >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
