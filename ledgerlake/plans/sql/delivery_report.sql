-- June 2024 SMS delivery status from the latest receipt; pending without one.
WITH r AS (
  SELECT DISTINCT event_id, ts, received_at, b->>'$.message_id' AS message_id, b->>'$.status' AS status FROM (
    SELECT *, CASE WHEN json_valid(data) THEN data END AS b FROM platform_events WHERE event = 'delivery.receipt')
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.message_id') = 'VARCHAR'
), l AS (
  SELECT message_id, arg_max(status, (ts, received_at, event_id)) AS status, max(ts) AS status_at
  FROM r GROUP BY message_id
)
SELECT m.message_id, m.tenant_id, coalesce(l.status, 'pending') AS status, l.status_at
FROM messages m LEFT JOIN l USING (message_id)
WHERE m.channel = 'sms' AND m.sent_at IS NOT NULL
  AND m.requested_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND m.requested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
