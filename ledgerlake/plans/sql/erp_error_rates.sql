-- ERP result codes per tenant with label and share of the tenant's coded replies.
WITH a AS (
  SELECT DISTINCT call_id, attempt, tenant_id, CASE WHEN json_valid(body) THEN body END AS b
  FROM connector_calls WHERE connector = 'dia'
), c AS (
  SELECT tenant_id, b->>'$.code' AS code FROM a
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.code') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
), g AS (SELECT tenant_id, code, count(*) AS calls FROM c GROUP BY ALL)
SELECT tenant_id, code, coalesce(CASE code WHEN '200' THEN 'SUCCESS' WHEN '400' THEN 'INVALID'
         WHEN '401' THEN 'UNAUTHORIZED' WHEN '402' THEN 'LICENSE_ERROR' WHEN '406' THEN 'CREDIT_ERROR'
         WHEN '419' THEN 'LOGIN_TIMEOUT' WHEN '500' THEN 'FAILURE' WHEN '501' THEN 'ERROR' END, 'UNKNOWN') AS label,
       calls, calls / sum(calls) OVER (PARTITION BY tenant_id) AS share
FROM g
