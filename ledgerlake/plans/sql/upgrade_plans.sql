-- Strictly upward plan upgrades in seq order per tenant, at 2025-01-01.
WITH r AS (
  SELECT request_id, tenant_id, seq, b, coalesce(json_type(b) = 'OBJECT', false) AS obj FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE kind = 'plan_upgrade')
), f AS (
  SELECT r.request_id, r.tenant_id, r.seq, r.obj, t.tenant_id IS NOT NULL AS known, t.plan AS stored,
    coalesce(CASE t.plan WHEN 'trial' THEN 0 WHEN 'starter' THEN 1 WHEN 'professional' THEN 2
             WHEN 'enterprise' THEN 3 END, 0) AS srank,
    CASE WHEN json_type(b, '$.new_plan') = 'VARCHAR' THEN b->>'$.new_plan' END AS to_plan
  FROM r LEFT JOIN tenants t USING (tenant_id)
), c AS (
  SELECT *, CASE WHEN NOT obj OR to_plan IS NULL THEN 'bad_request' WHEN NOT known THEN 'unknown_tenant'
                 WHEN to_plan NOT IN ('trial', 'starter', 'professional', 'enterprise') THEN 'unknown_plan' END AS chk,
         CASE to_plan WHEN 'trial' THEN 0 WHEN 'starter' THEN 1 WHEN 'professional' THEN 2
                      WHEN 'enterprise' THEN 3 END AS trank
  FROM f
), p AS (
  SELECT *, max(CASE WHEN chk IS NULL THEN trank END) OVER (PARTITION BY tenant_id ORDER BY seq
                                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM c
)
SELECT request_id, tenant_id,
  CASE WHEN coalesce(prior, -1) > srank THEN ['trial', 'starter', 'professional', 'enterprise'][prior + 1]
       ELSE stored END AS from_plan,
  to_plan,
  coalesce(chk, CASE WHEN trank <= greatest(srank, coalesce(prior, -1)) THEN 'not_upward' ELSE 'upgraded' END)
    AS outcome,
  CASE WHEN chk IS NULL AND trank > greatest(srank, coalesce(prior, -1)) THEN TIMESTAMPTZ '2025-01-31 00:00:00+00'
  END AS subscription_end
FROM p
