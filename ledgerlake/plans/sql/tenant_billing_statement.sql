-- December 2024 statement: plan fee for paying active subscriptions plus SMS parts at 0.05.
WITH p AS (
  SELECT tenant_id, sum(CASE WHEN length(text) <= 160 THEN 1 ELSE CAST(ceil(length(text) / 153) AS BIGINT) END) AS parts
  FROM messages
  WHERE channel = 'sms' AND text IS NOT NULL AND sent_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
    AND sent_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY tenant_id
), t AS (
  SELECT t.tenant_id, t.plan,
         CASE WHEN status = 'active' AND NOT is_trial THEN coalesce(CASE plan WHEN 'trial' THEN 0 WHEN 'starter' THEN 99
              WHEN 'professional' THEN 299 WHEN 'enterprise' THEN 999 END, 0) ELSE 0 END AS fee,
         coalesce(p.parts, 0) AS parts
  FROM tenants t LEFT JOIN p USING (tenant_id)
)
SELECT tenant_id, plan, fee AS plan_fee, parts AS sms_parts, CAST(parts * 0.05 AS DECIMAL(18,4)) AS sms_cost, CAST(fee + parts * 0.05 AS DECIMAL(18,4)) AS amount
FROM t
