-- Goods received, shipped and on hand per item and day, from the lines of purchase and sales invoices.
WITH l AS (SELECT DISTINCT ON (tenant_id, erp_key) * FROM invoice_lines),
i AS (SELECT tenant_id, company, erp_key, arg_min(type, id) AS type, arg_min(invoice_date, id) AS invoice_date
      FROM invoices WHERE erp_key IS NOT NULL GROUP BY ALL),
d AS (
  SELECT l.tenant_id, l.company, item_key, invoice_date,
         sum(CASE WHEN type = 'ALIS' THEN quantity ELSE 0 END) AS received,
         sum(CASE WHEN type = 'SATIS' THEN quantity ELSE 0 END) AS shipped
  FROM l JOIN i ON l.tenant_id = i.tenant_id AND l.company = i.company AND l.invoice_key = i.erp_key
  WHERE item_key IS NOT NULL AND quantity IS NOT NULL AND type IN ('ALIS', 'SATIS') GROUP BY ALL
)
SELECT *, sum(received - shipped) OVER (PARTITION BY tenant_id, company, item_key ORDER BY invoice_date) AS on_hand FROM d
