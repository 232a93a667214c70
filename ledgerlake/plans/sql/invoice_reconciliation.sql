-- Header totals against totals computed from the lines.
WITH l AS (
  SELECT DISTINCT ON (tenant_id, invoice_key, erp_key) * FROM invoice_lines
), t AS (
  SELECT tenant_id, invoice_key, count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL) AS lines,
         round(coalesce(sum(CAST(quantity AS DECIMAL(38,10)) * unit_price * (1 + 0.01 * coalesce(vat_rate,
              CASE vat_code WHEN 'KDV0' THEN 0 WHEN 'KDV1' THEN 1 WHEN 'KDV8' THEN 8 WHEN 'KDV10' THEN 10
              WHEN 'KDV18' THEN 18 WHEN 'KDV20' THEN 20 ELSE 0 END)))
              FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL), 0), 4) AS line_total
  FROM l GROUP BY ALL
)
SELECT i.id AS invoice_id, i.tenant_id, i.erp_key, i.total AS header_total, t.line_total,
       i.total - t.line_total AS difference,
       CASE WHEN t.line_total IS NULL THEN 'no_lines'
            WHEN abs(i.total - t.line_total) <= 0.01 * t.lines THEN 'match' ELSE 'mismatch' END AS status
FROM invoices i LEFT JOIN t ON t.tenant_id = i.tenant_id AND t.invoice_key = i.erp_key
WHERE i.erp_key IS NOT NULL
