-- Subjects and retention per tenant, purpose, legal basis and data category of the active consents.
WITH a AS (
  SELECT *, CASE WHEN json_valid(data_categories) AND json_type(data_categories) = 'ARRAY'
                  AND list_bool_and(list_transform(CAST(data_categories AS JSON[]), lambda x: json_type(x) = 'VARCHAR'))
             THEN list_distinct(CAST(data_categories AS VARCHAR[])) END AS cats
  FROM consents WHERE is_given AND withdrawn_at IS NULL
    AND (expires_at IS NULL OR expires_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
), l AS (
  SELECT *, unnest(CASE WHEN coalesce(len(cats), 0) = 0 THEN [CAST(NULL AS VARCHAR)] ELSE cats END) AS category FROM a
)
SELECT tenant_id, purpose, legal_basis, category, count(DISTINCT subject_id) AS subjects, min(given_at) AS first_given,
       CASE WHEN bool_and(expires_at IS NOT NULL) THEN max(expires_at) END AS kept_until
FROM l GROUP BY ALL
