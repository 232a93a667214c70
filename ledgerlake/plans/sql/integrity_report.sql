-- Rows the ERP schema's constraints would refuse or flag, per table, check and tenant.
WITH checks AS (
  SELECT 'accounts' AS table_name, 'missing_required' AS check_name, tenant_id
  FROM accounts WHERE code IS NULL OR name IS NULL OR type IS NULL
  UNION ALL SELECT 'accounts', 'bad_type', tenant_id FROM accounts WHERE type NOT IN ('AL', 'SAT', 'ALSAT')
  UNION ALL SELECT 'accounts', 'bad_sync_status', tenant_id FROM accounts
    WHERE sync_status NOT IN ('pending', 'synced', 'error')
  UNION ALL SELECT 'accounts', 'unknown_tenant', tenant_id FROM accounts
    WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants)
  UNION ALL SELECT 'accounts', 'duplicate_key', tenant_id FROM (
    SELECT tenant_id, count(*) OVER (PARTITION BY tenant_id, erp_key, company) AS n FROM accounts
    WHERE erp_key IS NOT NULL AND company IS NOT NULL) WHERE n > 1
  UNION ALL SELECT 'invoices', 'missing_required', tenant_id FROM invoices
    WHERE number IS NULL OR invoice_date IS NULL OR account_key IS NULL OR total IS NULL OR vat_total IS NULL
       OR type IS NULL
  UNION ALL SELECT 'invoices', 'bad_type', tenant_id FROM invoices WHERE type NOT IN ('ALIS', 'SATIS')
  UNION ALL SELECT 'invoices', 'bad_sync_status', tenant_id FROM invoices
    WHERE sync_status NOT IN ('pending', 'synced', 'error')
  UNION ALL SELECT 'invoices', 'unknown_tenant', tenant_id FROM invoices
    WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants)
  UNION ALL SELECT 'invoices', 'duplicate_key', tenant_id FROM (
    SELECT tenant_id, count(*) OVER (PARTITION BY tenant_id, erp_key, company) AS n FROM invoices
    WHERE erp_key IS NOT NULL AND company IS NOT NULL) WHERE n > 1
  UNION ALL SELECT 'invoices', 'orphan_account', i.tenant_id FROM invoices i
    WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.tenant_id = i.tenant_id AND a.company = i.company
                      AND a.erp_key = i.account_key)
  UNION ALL SELECT 'invoice_lines', 'orphan_invoice', l.tenant_id FROM invoice_lines l
    WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.tenant_id = l.tenant_id AND i.erp_key = l.invoice_key)
  UNION ALL SELECT 'invoice_lines', 'unknown_tenant', tenant_id FROM invoice_lines
    WHERE tenant_id NOT IN (SELECT tenant_id FROM tenants)
  UNION ALL SELECT 'invoice_lines', 'repeated_row', tenant_id FROM (
    SELECT tenant_id, row_number() OVER (PARTITION BY tenant_id, erp_key, invoice_key, company, line_no, item_key,
           item_code, quantity, unit_price, vat_rate, vat_code, source_changed_at) AS k FROM invoice_lines) WHERE k > 1
)
SELECT table_name, check_name, tenant_id, count(*) AS violations FROM checks GROUP BY ALL
