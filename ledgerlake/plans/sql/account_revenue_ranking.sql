-- Top 10 accounts per tenant by 2024 sales invoice totals.
WITH rev AS (
  SELECT tenant_id, company, account_key, count(*) AS invoices, sum(total) AS revenue
  FROM invoices WHERE type = 'SATIS' AND invoice_date >= DATE '2024-01-01' AND invoice_date < DATE '2025-01-01'
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY revenue DESC, account_key, company) AS rank FROM rev
)
SELECT r.tenant_id, r.company, r.account_key,
       (SELECT min(name) FROM accounts a WHERE a.tenant_id = r.tenant_id AND a.company = r.company
        AND a.erp_key = r.account_key) AS account_name,
       r.invoices, r.revenue, r.rank
FROM ranked r WHERE rank <= 10
