-- Newest 100 invoices since 2024-07-01 per tenant, of company 1's active accounts.
SELECT * FROM (
  SELECT i.tenant_id, i.id AS invoice_id, i.erp_key AS invoice_key, i.number, i.invoice_date, i.total,
         a.code AS account_code, a.name AS account_name,
         row_number() OVER (PARTITION BY i.tenant_id
                            ORDER BY i.invoice_date DESC, i.erp_key DESC NULLS LAST, i.id) AS rank
  FROM invoices i
  JOIN accounts a ON a.tenant_id = i.tenant_id AND a.company = i.company AND a.erp_key = i.account_key
  WHERE a.active AND a.company = 1 AND a.erp_key IS NOT NULL AND i.invoice_date >= DATE '2024-07-01'
) WHERE rank <= 100
