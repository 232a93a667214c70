-- Accesses by tenant, user, day, category of data and operation.
WITH a AS (
  SELECT *, split_part(path, '?', 1) AS p, CASE
      WHEN path LIKE '/health%' OR path LIKE '/metrics%' OR path LIKE '/docs%' OR path LIKE '/openapi.json%'
        OR path LIKE '/redoc%' OR path LIKE '/favicon.ico%' OR path LIKE '/api/v1/auth/register-tenant%'
        OR path LIKE '/api/v1/system%' THEN NULL
      WHEN header_tenant <> '' THEN 'header'
      WHEN contains(host, '.') AND split_part(host, '.', 1) NOT IN ('www', 'api', 'admin') THEN 'subdomain'
      WHEN claim_tenant IS NOT NULL THEN 'token' END AS how
  FROM request_log WHERE status_code BETWEEN 200 AND 299
), k AS (
  SELECT a.*, t.tenant_id FROM a JOIN tenants t ON t.is_active AND CASE how
    WHEN 'header' THEN regexp_full_match(header_tenant,
        '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
      AND lower(replace(header_tenant, '-', '')) = lower(replace(t.tenant_id, '-', ''))
    WHEN 'subdomain' THEN split_part(host, '.', 1) = t.subdomain
    WHEN 'token' THEN claim_tenant = t.tenant_id ELSE false END
), g AS (
  SELECT *, CASE WHEN p = '/api/v1/dia/sync-status' OR p LIKE '/api/v1/dia/sync-status/%' THEN 'none'
                 WHEN p = '/api/v1/dia' OR p LIKE '/api/v1/dia/%' THEN 'business_erp'
                 WHEN p = '/api/v1/tenants/users' OR p LIKE '/api/v1/tenants/users/%'
                   OR p = '/api/v1/tenants/kvkk' OR p LIKE '/api/v1/tenants/kvkk/%' THEN 'personal' END AS category
  FROM k
)
SELECT tenant_id, user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS access_date, category,
       CASE WHEN method = 'GET' THEN 'read' ELSE 'write' END AS operation,
       count(*) AS accesses, min(ts) AS first_at, max(ts) AS last_at
FROM g WHERE category <> 'none' GROUP BY ALL
