-- First page of 20 users per tenant, newest first, with the tenant's listed total.
SELECT tenant_id, id, email, position, total FROM (
  SELECT tenant_id, id, email,
         row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC, id) AS position,
         count(*) OVER (PARTITION BY tenant_id) AS total
  FROM tenant_users WHERE deleted_at IS NULL
) WHERE position <= 20
