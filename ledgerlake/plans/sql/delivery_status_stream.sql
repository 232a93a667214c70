-- Earliest 'delivered' receipt per sent message within 2,880 minutes of sending.
WITH r AS (
  SELECT DISTINCT event_id, ts, b->>'$.message_id' AS message_id FROM (
    SELECT *, CASE WHEN json_valid(data) THEN data END AS b FROM platform_events WHERE event = 'delivery.receipt')
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.message_id') = 'VARCHAR' AND json_type(b, '$.status') = 'VARCHAR'
    AND b->>'$.status' = 'delivered'
)
SELECT m.message_id, m.tenant_id,
       CASE WHEN m.channel = 'whatsapp' THEN 'whatsapp.delivered' ELSE 'sms.delivered' END AS event,
       min(r.ts) AS delivered_at
FROM messages m JOIN r ON r.message_id = m.message_id
WHERE m.sent_at IS NOT NULL AND r.ts >= m.sent_at AND r.ts <= m.sent_at + INTERVAL 2880 MINUTE
GROUP BY ALL
