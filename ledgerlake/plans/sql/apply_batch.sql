-- Account create/update/delete requests by tenant, ERP key and company.
WITH r AS (
  SELECT request_id, tenant_id, seq, b, coalesce(json_type(b) = 'OBJECT', false) AS obj FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE kind = 'account_op')
), f AS (
  SELECT request_id, tenant_id, seq, obj,
         CASE WHEN json_type(b, '$.op') = 'VARCHAR' THEN b->>'$.op' END AS op,
         CASE WHEN json_type(b, '$.record') = 'OBJECT' THEN b->'$.record' END AS rec
  FROM r
), g AS (
  SELECT *, CASE WHEN json_type(rec, '$._key') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(rec->>'$._key' AS BIGINT) END AS erp_key,
         CASE WHEN json_type(rec, '$._level1') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(rec->>'$._level1' AS INTEGER) END AS company
  FROM f
), h AS (
  SELECT *, NOT obj OR op IS NULL OR op NOT IN ('create', 'update', 'delete') OR erp_key IS NULL OR company IS NULL
            OR tenant_id IS NULL AS bad
  FROM g
), ok AS (
  SELECT h.*, row_number() OVER (PARTITION BY tenant_id, erp_key, company ORDER BY seq) AS nth,
         EXISTS (SELECT 1 FROM accounts a WHERE a.tenant_id = h.tenant_id AND a.erp_key = h.erp_key
                 AND a.company = h.company) AS stored
  FROM h WHERE NOT bad
)
SELECT request_id, tenant_id, op, erp_key, company,
  CASE WHEN nth > 1 THEN 'repeated_key'
       WHEN op IN ('update', 'delete') AND NOT stored THEN 'unknown_key'
       WHEN op = 'create' AND stored THEN 'duplicate_create'
       WHEN op = 'create' AND NOT (json_type(rec, '$.carikartkodu') = 'VARCHAR' AND json_type(rec, '$.unvan') = 'VARCHAR'
            AND json_type(rec, '$.carikarttipi') = 'VARCHAR' AND rec->>'$.carikarttipi' IN ('AL', 'SAT', 'ALSAT'))
            THEN 'invalid_record'
       ELSE 'applied' END AS outcome
FROM ok
UNION ALL
SELECT request_id, tenant_id, op, erp_key, company, 'bad_request' FROM h WHERE bad
