-- All invoices of the tenant with the most invoices (ties: smallest tenant id).
SELECT id, tenant_id, erp_key, company, period, number, invoice_date, account_key, total, vat_total, type, sync_status
FROM invoices
WHERE tenant_id = (SELECT tenant_id FROM invoices GROUP BY tenant_id ORDER BY count(*) DESC, tenant_id LIMIT 1)
