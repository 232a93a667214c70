-- Filters ANDed, sorted by name then erp_key descending (nulls last) then id; rows 11-60 per tenant.
SELECT tenant_id, erp_key, code, name, type, position - 10 AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id
                               ORDER BY name NULLS LAST, erp_key DESC NULLS LAST, id) AS position
  FROM accounts
  WHERE type IN ('AL', 'ALSAT') AND company = 1
    AND source_changed_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND sync_status <> 'error'
) WHERE position > 10 AND position <= 60
