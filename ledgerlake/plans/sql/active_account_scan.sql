-- Company 1 active accounts with their position by code within the tenant.
SELECT tenant_id, erp_key, code, name, type, tax_number,
       row_number() OVER (PARTITION BY tenant_id ORDER BY code COLLATE "binary", erp_key NULLS LAST, id) AS ordinal
FROM accounts WHERE company = 1 AND active
