-- Each subject's consents newest first with parsed categories, active flag and counts at 2025-01-01.
WITH c AS (
  SELECT *, coalesce(is_given AND withdrawn_at IS NULL
                     AND (expires_at IS NULL OR TIMESTAMPTZ '2025-01-01 00:00:00+00' <= expires_at), false) AS act
  FROM consents
)
SELECT id, tenant_id, subject_id, purpose,
       CASE WHEN json_valid(data_categories) AND json_type(data_categories) = 'ARRAY'
            THEN from_json(data_categories, '["VARCHAR"]') END AS categories,
       act AS is_active,
       row_number() OVER (PARTITION BY tenant_id, subject_id ORDER BY given_at DESC, id) AS rank,
       count(*) OVER (PARTITION BY tenant_id, subject_id) AS total,
       count(*) FILTER (WHERE act) OVER (PARTITION BY tenant_id, subject_id) AS active_count
FROM c
