-- Rows removed per table for tenants whose status is cancelled.
SELECT table_name, tenant_id, count(*) AS rows_removed FROM (
  SELECT 'accounts' AS table_name, tenant_id FROM accounts
  UNION ALL SELECT 'invoices', tenant_id FROM invoices
  UNION ALL SELECT 'invoice_lines', tenant_id FROM invoice_lines
) WHERE tenant_id IN (SELECT tenant_id FROM tenants WHERE status = 'cancelled')
GROUP BY ALL
