-- Invoice lines: valid landed records, latest per line key, over the stored lines.
WITH c AS (
  SELECT DISTINCT call_id, attempt, tenant_id, started_at, page_offset, body FROM erp_list_calls
  WHERE service = 'scf_faturafisidetay_listele'
), p AS (
  SELECT *, CASE WHEN json_type(b0) = 'OBJECT' THEN b0 END AS b
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b0 FROM c)
), q AS (
  SELECT *, CASE WHEN json_type(b, '$.data') = 'ARRAY' THEN b->'$.data'
                 WHEN json_type(b, '$.data.list') = 'ARRAY' THEN b->'$.data.list' END AS recs
  FROM p WHERE coalesce(json_type(b, '$.code') = 'VARCHAR' AND b->>'$.code' = '200', false)
), r AS (
  SELECT tenant_id, started_at, page_offset, i AS position, json_extract(recs, '$[' || i || ']') AS rec
  FROM q, range(CAST(coalesce(json_array_length(recs), 0) AS BIGINT)) t(i)
), f AS (
  SELECT *, [json_type(rec, '$._key'), json_type(rec, '$._level1'), json_type(rec, '$._key_scf_faturafisi'),
             json_type(rec, '$.sirano')] AS required,
         coalesce(json_type(rec, '$._key_scf_stokkart'), 'NULL') AS t_item,
         [coalesce(json_type(rec, '$.stokkartkodu'), 'NULL'), coalesce(json_type(rec, '$.kdv_kodu'), 'NULL')] AS texts,
         [[coalesce(json_type(rec, '$.miktar'), 'NULL'), rec->>'$.miktar'],
          [coalesce(json_type(rec, '$.birimfiyat'), 'NULL'), rec->>'$.birimfiyat'],
          [coalesce(json_type(rec, '$.kdvorani'), 'NULL'), rec->>'$.kdvorani']] AS amounts
  FROM r
), v AS (
  SELECT * FROM f
  WHERE len(list_filter(required, lambda t: coalesce(t IN ('BIGINT', 'UBIGINT'), false))) = 4
    AND TRY_CAST(rec->>'$._key' AS BIGINT) IS NOT NULL AND TRY_CAST(rec->>'$._level1' AS INTEGER) IS NOT NULL
    AND TRY_CAST(rec->>'$._key_scf_faturafisi' AS BIGINT) IS NOT NULL AND TRY_CAST(rec->>'$.sirano' AS INTEGER) IS NOT NULL
    AND t_item IN ('NULL', 'BIGINT', 'UBIGINT')
    AND len(list_filter(texts, lambda t: t NOT IN ('NULL', 'VARCHAR'))) = 0
    AND len(list_filter(amounts, lambda a: a[1] <> 'NULL' AND NOT coalesce(
          (a[1] IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR (a[1] = 'VARCHAR' AND regexp_full_match(a[2], '-?[0-9]+(\.[0-9]+)?')))
          AND TRY_CAST(a[2] AS DECIMAL(18,4)) = TRY_CAST(a[2] AS DECIMAL(38,18)), false))) = 0
), w AS (
  SELECT tenant_id, CAST(rec->>'$._key' AS BIGINT) AS erp_key, arg_max(rec, (started_at, page_offset, position)) AS rec
  FROM v GROUP BY ALL
)
SELECT tenant_id, erp_key, CAST(rec->>'$._key_scf_faturafisi' AS BIGINT) AS invoice_key,
       CAST(rec->>'$._level1' AS INTEGER) AS company, CAST(rec->>'$.sirano' AS INTEGER) AS line_no,
       CAST(rec->>'$._key_scf_stokkart' AS BIGINT) AS item_key, rec->>'$.stokkartkodu' AS item_code,
       CAST(rec->>'$.miktar' AS DECIMAL(18,4)) AS quantity, CAST(rec->>'$.birimfiyat' AS DECIMAL(18,4)) AS unit_price,
       CAST(rec->>'$.kdvorani' AS DECIMAL(18,4)) AS vat_rate, rec->>'$.kdv_kodu' AS vat_code
FROM w
UNION ALL
SELECT DISTINCT ON (tenant_id, erp_key) tenant_id, erp_key, invoice_key, company, line_no, item_key, item_code, quantity,
       unit_price, vat_rate, vat_code
FROM invoice_lines l WHERE NOT EXISTS (FROM w WHERE w.tenant_id = l.tenant_id AND w.erp_key = l.erp_key)
