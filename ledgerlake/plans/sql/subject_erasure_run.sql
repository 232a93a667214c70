-- Erasure requests in seq order as of 2025-01-01, with the rows each one changes.
WITH r AS (
  SELECT request_id, tenant_id, seq, b, coalesce(json_type(b) = 'OBJECT', false) AS obj FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE kind = 'data_anonymize')
), f AS (
  SELECT request_id, tenant_id, seq, obj,
         CASE WHEN json_type(b, '$.data_subject_id') = 'VARCHAR' THEN b->>'$.data_subject_id' END AS subject_id,
         coalesce(json_type(b, '$.confirm_deletion') = 'BOOLEAN' AND CAST(b->'$.confirm_deletion' AS BOOLEAN), false)
           AS confirmed,
         CASE WHEN json_type(b, '$.tables') = 'ARRAY' THEN from_json(b->'$.tables', '["VARCHAR"]') ELSE [] END AS tabs
  FROM r
), holds AS (
  SELECT tenant_id, seq, b->>'$.data_subject_id' AS subject_id,
         json_type(b, '$.until') IS NOT NULL AND json_type(b, '$.until') <> 'NULL' AS has_until,
         CASE WHEN json_type(b, '$.until') = 'VARCHAR' THEN TRY_CAST(b->>'$.until' AS TIMESTAMPTZ) END AS until
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE kind = 'legal_hold')
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.data_subject_id') = 'VARCHAR'
), o AS (
  SELECT f.*,
    CASE WHEN NOT f.obj OR f.tenant_id IS NULL OR f.subject_id IS NULL THEN 'bad_request'
         WHEN NOT f.confirmed THEN 'not_confirmed'
         WHEN EXISTS (SELECT 1 FROM holds h WHERE h.tenant_id = f.tenant_id AND h.subject_id = f.subject_id
                      AND h.seq < f.seq AND (NOT h.has_until OR h.until > TIMESTAMPTZ '2025-01-01 00:00:00+00'))
              THEN 'legal_hold'
         ELSE 'anonymized' END AS outcome,
    len(f.tabs) = 0 OR list_contains(f.tabs, 'tenant_users') AS covers_users
  FROM f
), a AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, subject_id ORDER BY seq) = 1 AS first_any,
         covers_users AND row_number() OVER (PARTITION BY tenant_id, subject_id, covers_users ORDER BY seq) = 1
           AS first_users
  FROM o WHERE outcome = 'anonymized'
)
SELECT a.request_id, a.tenant_id, a.subject_id, a.outcome,
       CASE WHEN first_users THEN (SELECT count(*) FROM tenant_users u WHERE u.tenant_id = a.tenant_id
                                   AND u.subject_id = a.subject_id AND NOT u.is_anonymized) ELSE 0 END AS users_changed,
       CASE WHEN first_any THEN (SELECT count(*) FROM consents c WHERE c.tenant_id = a.tenant_id
                                 AND c.subject_id = a.subject_id
                                 AND NOT (c.subject_email IS NOT DISTINCT FROM 'anonymized@example.com'
                                          AND c.ip_address IS NOT DISTINCT FROM '0.0.0.0'
                                          AND c.user_agent IS NOT DISTINCT FROM 'anonymized')) ELSE 0 END
         AS consents_changed
FROM a
UNION ALL
SELECT request_id, tenant_id, subject_id, outcome, 0, 0 FROM o WHERE outcome <> 'anonymized'
