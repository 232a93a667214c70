-- Tenant of each request by header, then host subdomain, then token claim; no fall-through on failure.
WITH r AS (
  SELECT request_id, header_tenant, claim_tenant, host,
    starts_with(path, '/health') OR starts_with(path, '/metrics') OR starts_with(path, '/docs')
    OR starts_with(path, '/openapi.json') OR starts_with(path, '/redoc') OR starts_with(path, '/favicon.ico')
    OR starts_with(path, '/api/v1/auth/register-tenant') OR starts_with(path, '/api/v1/system') AS exempt,
    split_part(host, '.', 1) AS label
  FROM request_log
), m AS (
  SELECT *, CASE WHEN exempt THEN NULL
                 WHEN header_tenant IS NOT NULL AND header_tenant <> '' THEN 'header'
                 WHEN contains(host, '.') AND label NOT IN ('www', 'api', 'admin') THEN 'subdomain'
                 WHEN claim_tenant IS NOT NULL THEN 'token' END AS method
  FROM r
), k AS (
  SELECT m.*, CASE method
      WHEN 'header' THEN (SELECT t.tenant_id FROM tenants t
                          WHERE regexp_full_match(m.header_tenant,
                                '([0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})')
                            AND replace(lower(t.tenant_id), '-', '') = replace(lower(m.header_tenant), '-', ''))
      WHEN 'subdomain' THEN (SELECT t.tenant_id FROM tenants t WHERE t.subdomain = m.label)
      WHEN 'token' THEN (SELECT t.tenant_id FROM tenants t WHERE t.tenant_id = m.claim_tenant) END AS tid
  FROM m
)
SELECT k.request_id, k.method, k.tid AS tenant_id,
       CASE WHEN k.exempt THEN 'exempt' WHEN k.tid IS NULL THEN 'tenant_required'
            WHEN NOT t.is_active THEN 'tenant_inactive' ELSE 'ok' END AS outcome
FROM k LEFT JOIN tenants t ON t.tenant_id = k.tid
