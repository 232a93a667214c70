-- Net, VAT and VAT-inclusive total per invoice in the lines; repeats of a line count once.
WITH l AS (
  SELECT DISTINCT ON (tenant_id, invoice_key, erp_key) * FROM invoice_lines
), r AS (
  SELECT *, quantity IS NOT NULL AND unit_price IS NOT NULL AS complete,
         CAST(quantity AS DECIMAL(38,10)) * unit_price AS net,
         CAST(quantity AS DECIMAL(38,10)) * unit_price * coalesce(vat_rate, CASE vat_code
              WHEN 'KDV0' THEN 0 WHEN 'KDV1' THEN 1 WHEN 'KDV8' THEN 8 WHEN 'KDV10' THEN 10
              WHEN 'KDV18' THEN 18 WHEN 'KDV20' THEN 20 ELSE 0 END) AS vat100
  FROM l
)
SELECT tenant_id, invoice_key, count(*) FILTER (WHERE complete) AS lines,
       count(*) FILTER (WHERE NOT complete) AS incomplete_lines,
       round(coalesce(sum(net) FILTER (WHERE complete), 0), 4) AS net,
       round(coalesce(sum(vat100) FILTER (WHERE complete), 0) * 0.01, 4) AS vat,
       round(coalesce(sum(net) FILTER (WHERE complete), 0)
             + coalesce(sum(vat100) FILTER (WHERE complete), 0) * 0.01, 4) AS total
FROM r GROUP BY ALL
