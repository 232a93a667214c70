-- Per tenant data-protection health at 2025-01-01.
WITH c AS (
  SELECT tenant_id,
         count(*) FILTER (WHERE is_given AND withdrawn_at IS NULL
                          AND (expires_at IS NULL OR TIMESTAMPTZ '2025-01-01 00:00:00+00' <= expires_at)) AS a,
         count(*) FILTER (WHERE is_given AND withdrawn_at IS NULL
                          AND expires_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS e,
         count(*) FILTER (WHERE NOT is_given) AS w
  FROM consents GROUP BY tenant_id
), d AS (
  SELECT tenant_id, count(*) AS dp FROM (
    SELECT tenant_id, subject_id, purpose FROM consents
    WHERE is_given AND withdrawn_at IS NULL
      AND (expires_at IS NULL OR TIMESTAMPTZ '2025-01-01 00:00:00+00' <= expires_at)
    GROUP BY ALL HAVING count(*) >= 2) GROUP BY tenant_id
), u AS (
  SELECT tenant_id, count(*) FILTER (WHERE retention_until <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
                                     AND NOT is_anonymized) AS ud
  FROM tenant_users GROUP BY tenant_id
), t AS (SELECT tenant_id FROM consents UNION SELECT tenant_id FROM tenant_users)
SELECT t.tenant_id, coalesce(a, 0) AS consents_active, coalesce(e, 0) AS consents_expired,
       coalesce(w, 0) AS consents_withdrawn, coalesce(dp, 0) AS duplicate_pairs, coalesce(ud, 0) AS users_due
FROM t LEFT JOIN c USING (tenant_id) LEFT JOIN d USING (tenant_id) LEFT JOIN u USING (tenant_id)
