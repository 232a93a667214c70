-- Stored usage counters plus this period's metered increments.
WITH inc AS (
  SELECT tenant_id, channel AS resource, count(*) AS n FROM messages
  WHERE (batch_id IS NULL AND sent_at IS NOT NULL) OR (batch_id IS NOT NULL AND starts_with(reply, '00'))
  GROUP BY ALL
  UNION ALL
  SELECT claim_tenant, 'api_calls_this_month', count(*) FROM request_log
  WHERE starts_with(path, '/api/') AND claim_tenant IS NOT NULL GROUP BY ALL
), st AS (
  SELECT tenant_id, unnest(map_keys(current_usage)) AS resource, unnest(map_values(current_usage)) AS v
  FROM tenants WHERE current_usage IS NOT NULL
), keys AS (
  SELECT tenant_id, resource FROM st
  UNION SELECT tenant_id, resource FROM inc WHERE tenant_id IN (SELECT tenant_id FROM tenants)
)
SELECT k.tenant_id, k.resource,
       coalesce((SELECT sum(v) FROM st WHERE st.tenant_id = k.tenant_id AND st.resource = k.resource), 0)
       + coalesce((SELECT sum(n) FROM inc WHERE inc.tenant_id = k.tenant_id AND inc.resource = k.resource), 0) AS used
FROM keys k
