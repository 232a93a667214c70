-- Trial extensions in seq order per tenant, at most two in all, from 2025-01-01.
WITH r AS (
  SELECT request_id, tenant_id, seq, b, coalesce(json_type(b) = 'OBJECT', false) AS obj FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE kind = 'trial_extend')
), f AS (
  SELECT r.request_id, r.tenant_id, r.seq, r.obj, t.tenant_id IS NOT NULL AS known, t.is_trial,
         t.trial_ends_at, coalesce(t.trial_extended_count, 0) AS used,
         json_type(b, '$.days') IS NOT NULL AND json_type(b, '$.days') <> 'NULL' AS days_given,
         CASE WHEN json_type(b, '$.days') IN ('BIGINT', 'UBIGINT') THEN CAST(b->>'$.days' AS BIGINT) END AS d
  FROM r LEFT JOIN tenants t USING (tenant_id)
), c AS (
  SELECT *, CASE WHEN days_given THEN d ELSE 14 END AS days,
    CASE WHEN NOT obj OR (days_given AND NOT coalesce(d > 0, false)) THEN 'bad_request'
         WHEN NOT known THEN 'unknown_tenant' WHEN NOT is_trial THEN 'not_trial' END AS chk
  FROM f
), g AS (
  SELECT *, coalesce(chk, CASE WHEN used + row_number() OVER (PARTITION BY tenant_id, chk IS NULL ORDER BY seq) - 1 < 2
                               THEN 'extended' ELSE 'limit_reached' END) AS outcome
  FROM c
)
SELECT request_id, tenant_id, outcome,
  CASE WHEN outcome = 'extended' THEN coalesce(trial_ends_at, TIMESTAMPTZ '2025-01-01 00:00:00+00')
       + to_days(CAST(sum(CASE WHEN outcome = 'extended' THEN days END) OVER (PARTITION BY tenant_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER)) END AS trial_ends_at
FROM g
