-- Latest credit balance that the ERP reported, credits used by later calls, and what remains.
WITH a AS (
  SELECT DISTINCT ON (call_id, attempt) *, CASE WHEN service = 'sis_kontor_sorgula' AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.code') = 'VARCHAR' AND body->>'$.code' = '200'
      AND json_type(body, '$.result.kontor') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN TRY_CAST(body->>'$.result.kontor' AS DECIMAL(18,4)) END AS kontor
  FROM connector_calls WHERE connector = 'dia'
), r AS (
  SELECT * FROM a WHERE kontor IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY started_at DESC, call_id DESC, attempt DESC) = 1
), u AS (
  SELECT a.tenant_id, count(*) FILTER (WHERE a.http_status IS NOT NULL AND a.service NOT IN ('login', 'logout')
           AND (r.tenant_id IS NULL OR (a.started_at, a.call_id, a.attempt) > (r.started_at, r.call_id, r.attempt))) * 0.0125 AS used
  FROM a LEFT JOIN r ON a.tenant_id = r.tenant_id GROUP BY a.tenant_id
)
SELECT u.tenant_id, r.started_at AS reported_at, r.kontor AS reported, u.used, r.kontor - u.used AS remaining
FROM u LEFT JOIN r ON u.tenant_id = r.tenant_id
