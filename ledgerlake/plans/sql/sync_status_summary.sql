-- Stored, synced, pending and error rows and the latest sync per tenant and ERP table.
WITH rows AS (
  SELECT 'accounts' AS table_name, tenant_id, sync_status, last_sync_at FROM accounts
  UNION ALL SELECT 'invoices', tenant_id, sync_status, last_sync_at FROM invoices
), grid AS (
  SELECT t.tenant_id, n.table_name FROM tenants t, (VALUES ('accounts'), ('invoices')) n(table_name)
)
SELECT g.tenant_id, g.table_name, count(r.tenant_id) AS total,
       count(*) FILTER (WHERE r.sync_status = 'synced') AS synced,
       count(*) FILTER (WHERE r.sync_status = 'pending') AS pending,
       count(*) FILTER (WHERE r.sync_status = 'error') AS error,
       max(r.last_sync_at) AS last_sync
FROM grid g LEFT JOIN rows r ON r.tenant_id = g.tenant_id AND r.table_name = g.table_name
GROUP BY ALL
