-- Consent requests from registration opt-in flags.
WITH r AS (
  SELECT request_id, tenant_id, received_at, body FROM api_requests
  WHERE kind = 'user_register' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.user_id') = 'VARCHAR'
)
SELECT request_id, 'marketing' AS purpose, tenant_id, body->>'$.user_id' AS subject_id,
       'explicit_consent' AS legal_basis, CAST(NULL AS TIMESTAMPTZ) AS expires_at
FROM r WHERE json_type(body, '$.marketing_consent') = 'BOOLEAN' AND CAST(body->'$.marketing_consent' AS BOOLEAN)
UNION ALL
SELECT request_id, 'analytics', tenant_id, body->>'$.user_id', 'explicit_consent', received_at + INTERVAL 730 DAY
FROM r WHERE json_type(body, '$.analytics_consent') = 'BOOLEAN' AND CAST(body->'$.analytics_consent' AS BOOLEAN)
