-- Sends today and this month and API calls today, in each tenant's zone, at 2024-12-31 12:00 UTC.
WITH t AS (
  SELECT tenant_id, timezone,
         CAST(timezone(timezone, TIMESTAMPTZ '2024-12-31 12:00:00+00') AS DATE) AS today,
         date_trunc('month', timezone(timezone, TIMESTAMPTZ '2024-12-31 12:00:00+00')) AS mon
  FROM tenants
), m AS (
  SELECT t.tenant_id, m.channel, CAST(timezone(t.timezone, m.sent_at) AS DATE) AS d,
         date_trunc('month', timezone(t.timezone, m.sent_at)) AS mo, t.today, t.mon
  FROM messages m JOIN t USING (tenant_id)
  WHERE m.sent_at IS NOT NULL AND m.sent_at <= TIMESTAMPTZ '2024-12-31 12:00:00+00'
), r AS (
  SELECT t.tenant_id, count(*) FILTER (WHERE CAST(timezone(t.timezone, r.ts) AS DATE) = t.today) AS api_today
  FROM request_log r JOIN t ON t.tenant_id = r.claim_tenant
  WHERE starts_with(r.path, '/api/') AND r.ts <= TIMESTAMPTZ '2024-12-31 12:00:00+00'
  GROUP BY t.tenant_id
), ms AS (
  SELECT tenant_id,
         count(*) FILTER (WHERE channel = 'sms' AND d = today) AS sms_today,
         count(*) FILTER (WHERE channel = 'sms' AND mo = mon) AS sms_month,
         count(*) FILTER (WHERE channel = 'whatsapp' AND d = today) AS whatsapp_today,
         count(*) FILTER (WHERE channel = 'whatsapp' AND mo = mon) AS whatsapp_month
  FROM m GROUP BY tenant_id
)
SELECT t.tenant_id, coalesce(sms_today, 0) AS sms_today, coalesce(sms_month, 0) AS sms_month,
       coalesce(whatsapp_today, 0) AS whatsapp_today, coalesce(whatsapp_month, 0) AS whatsapp_month,
       coalesce(api_today, 0) AS api_today
FROM t LEFT JOIN ms USING (tenant_id) LEFT JOIN r USING (tenant_id)
