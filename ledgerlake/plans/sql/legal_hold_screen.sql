-- Whether an earlier unexpired legal hold forbids each erasure request, as of 2025-01-01.
WITH req AS (
  SELECT request_id, tenant_id, seq, body->>'$.data_subject_id' AS subject_id FROM api_requests
  WHERE kind = 'data_anonymize' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data_subject_id') = 'VARCHAR'
), holds AS (
  SELECT tenant_id, seq, body->>'$.data_subject_id' AS subject_id,
         json_type(body, '$.until') IS NOT NULL AND json_type(body, '$.until') <> 'NULL' AS has_until,
         CASE WHEN json_type(body, '$.until') = 'VARCHAR' THEN TRY_CAST(body->>'$.until' AS TIMESTAMPTZ) END AS until
  FROM api_requests
  WHERE kind = 'legal_hold' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data_subject_id') = 'VARCHAR'
), app AS (
  SELECT r.request_id, h.has_until, h.until FROM req r JOIN holds h
    ON h.tenant_id = r.tenant_id AND h.subject_id = r.subject_id AND h.seq < r.seq
  WHERE (NOT h.has_until) OR (h.until IS NOT NULL AND h.until > TIMESTAMPTZ '2025-01-01 00:00:00+00')
)
SELECT r.request_id, r.tenant_id, r.subject_id, count(a.request_id) > 0 AS held,
       CASE WHEN count(a.request_id) > 0 AND count(*) FILTER (WHERE a.request_id IS NOT NULL AND NOT a.has_until) = 0
            THEN max(a.until) END AS hold_until
FROM req r LEFT JOIN app a ON a.request_id = r.request_id
GROUP BY ALL
