-- Each invoice's account reference resolved to the stored account id.
SELECT i.id AS invoice_id, i.tenant_id, i.account_key,
       CASE WHEN c.n = 1 THEN c.id END AS account_id,
       CASE WHEN c.n IS NULL THEN 'missing' WHEN c.n = 1 THEN 'resolved' ELSE 'ambiguous' END AS status
FROM invoices i
LEFT JOIN (SELECT tenant_id, company, erp_key, count(*) AS n, min(id) AS id FROM accounts
           WHERE erp_key IS NOT NULL GROUP BY ALL) c
  ON c.tenant_id = i.tenant_id AND c.company = i.company AND c.erp_key = i.account_key
