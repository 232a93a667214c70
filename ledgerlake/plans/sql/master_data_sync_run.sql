-- Code tables (regions, units, stock groups, sales representatives): latest valid record per key.
WITH c AS (
  SELECT DISTINCT call_id, attempt, tenant_id, service, started_at, body FROM connector_calls
  WHERE service IN ('sis_bolge', 'sis_birim', 'sis_stokgrubu', 'sis_temsilci')
), p AS (
  SELECT *, CASE WHEN json_type(b0) = 'OBJECT' THEN b0 END AS b
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b0 FROM c)
), q AS (
  SELECT *, CASE WHEN json_type(b, '$.data') = 'ARRAY' THEN b->'$.data'
                 WHEN json_type(b, '$.data.list') = 'ARRAY' THEN b->'$.data.list' END AS recs
  FROM p WHERE json_type(b, '$.code') = 'VARCHAR' AND b->>'$.code' = '200'
), r AS (
  SELECT tenant_id, service, started_at, i AS position, json_extract(recs, '$[' || i || ']') AS rec
  FROM q, range(CAST(coalesce(json_array_length(recs), 0) AS BIGINT)) t(i)
), v AS (
  SELECT * FROM r
  WHERE json_type(rec, '$._key') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(rec->>'$._key' AS BIGINT) IS NOT NULL
    AND json_type(rec, '$._level1') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(rec->>'$._level1' AS BIGINT) IS NOT NULL
    AND json_type(rec, '$.kod') = 'VARCHAR'
    AND (json_type(rec, '$.aktif') IS NULL OR json_type(rec, '$.aktif') = 'BOOLEAN'
         OR (json_type(rec, '$.aktif') IN ('BIGINT', 'UBIGINT') AND rec->>'$.aktif' IN ('0', '1')))
), w AS (
  SELECT tenant_id, service AS code_table, CAST(rec->>'$._key' AS BIGINT) AS erp_key,
         CAST(rec->>'$._level1' AS INTEGER) AS company, arg_max(rec, (started_at, position)) AS rec
  FROM v GROUP BY ALL
)
SELECT tenant_id, code_table, erp_key, company, rec->>'$.kod' AS code,
       CASE WHEN json_type(rec, '$.ad') = 'VARCHAR' THEN rec->>'$.ad' END AS name,
       CASE WHEN json_type(rec, '$.aktif') IS NULL THEN true WHEN json_type(rec, '$.aktif') = 'BOOLEAN'
            THEN CAST(rec->>'$.aktif' AS BOOLEAN) ELSE rec->>'$.aktif' = '1' END AS active
FROM w
