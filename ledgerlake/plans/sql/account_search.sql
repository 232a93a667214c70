-- First page (100) of synced active accounts whose name or code contains 'plastik', ignoring case.
SELECT tenant_id, id, erp_key, code, name, position FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY code, erp_key NULLS LAST, id) AS position
  FROM accounts
  WHERE sync_status = 'synced' AND active AND (lower(name) LIKE '%plastik%' OR lower(code) LIKE '%plastik%')
) WHERE position <= 100
