-- User deletion requests applied in seq order as of 2025-01-01.
WITH r AS (
  SELECT request_id, tenant_id, seq, actor_id,
         json_valid(body) AND json_type(body) = 'OBJECT' AS obj,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.user_id') = 'VARCHAR'
              THEN body->>'$.user_id' END AS user_id
  FROM api_requests WHERE kind = 'user_delete'
), j AS (
  SELECT r.*, u.id IS NOT NULL AS found, u.deleted_at, u.retention_until,
         CASE WHEN NOT r.obj OR r.tenant_id IS NULL OR r.user_id IS NULL THEN 'bad_request'
              WHEN r.user_id = r.actor_id THEN 'self_delete'
              WHEN u.id IS NULL THEN 'not_found'
              WHEN u.deleted_at IS NOT NULL THEN 'already_deleted' END AS pre
  FROM r LEFT JOIN tenant_users u ON u.tenant_id = r.tenant_id AND u.id = r.user_id
)
SELECT request_id, tenant_id, user_id,
       coalesce(pre, CASE WHEN row_number() OVER (PARTITION BY tenant_id, user_id, pre IS NULL ORDER BY seq) > 1
                          THEN 'already_deleted' ELSE 'deleted' END) AS outcome,
       CASE WHEN found THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' > retention_until END AS is_expired
FROM j
