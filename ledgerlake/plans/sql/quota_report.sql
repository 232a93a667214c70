-- Per tenant and limited resource: limit, usage, remaining, share used and exceeded (-1 unlimited).
WITH l AS (
  SELECT tenant_id, current_usage, unnest(map_keys(plan_limits)) AS resource,
         unnest(map_values(plan_limits)) AS limit_value
  FROM tenants WHERE plan_limits IS NOT NULL
), u AS (
  SELECT *, coalesce(current_usage[CASE resource WHEN 'api_calls_per_month' THEN 'api_calls_this_month'
                                   WHEN 'workflows' THEN 'active_workflows' WHEN 'integrations' THEN 'active_integrations'
                                   WHEN 'users' THEN 'active_users' WHEN 'storage_gb' THEN 'storage_used_gb'
                                   ELSE resource END], 0) AS used
  FROM l
)
SELECT tenant_id, resource, limit_value, used,
       CASE WHEN limit_value <> -1 THEN greatest(0, limit_value - used) END AS remaining,
       CASE WHEN limit_value <> -1 THEN CAST(used AS DOUBLE) / greatest(CAST(limit_value AS DOUBLE), 1) * 100 END
         AS percent,
       CASE WHEN limit_value = -1 THEN false ELSE used >= limit_value END AS exceeded
FROM u
