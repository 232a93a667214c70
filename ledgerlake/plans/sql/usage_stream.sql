-- Daily metered usage per tenant and resource, each message or request counted once.
SELECT tenant_id, resource, day, count(*) AS used FROM (
  SELECT DISTINCT tenant_id, channel AS resource, message_id AS id, CAST(timezone('UTC', sent_at) AS DATE) AS day
  FROM messages WHERE sent_at IS NOT NULL
  UNION ALL
  SELECT DISTINCT claim_tenant, 'api_calls', request_id, CAST(timezone('UTC', ts) AS DATE)
  FROM request_log WHERE claim_tenant IS NOT NULL AND starts_with(path, '/api/')
) GROUP BY ALL
