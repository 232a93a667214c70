-- Tenant sign-ups in seq order: validation, cleaning, taken subdomains, 14-day trials from 2025-01-01.
WITH r AS (
  SELECT request_id, seq, b, coalesce(json_type(b) = 'OBJECT', false) AS obj FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE kind = 'tenant_create')
), f AS (
  SELECT request_id, seq, obj,
    CASE WHEN json_type(b, '$.subdomain') = 'VARCHAR' THEN lower(b->>'$.subdomain') END AS subdomain,
    json_type(b, '$.tax_number') IS NOT NULL AND json_type(b, '$.tax_number') <> 'NULL' AS tax_given,
    CASE WHEN json_type(b, '$.tax_number') = 'VARCHAR' THEN regexp_replace(b->>'$.tax_number', '[ \-]', '', 'g') END
      AS tax_number,
    json_type(b, '$.name') = 'VARCHAR' AND json_type(b, '$.email') = 'VARCHAR' AS texts
  FROM r
), c AS (
  SELECT f.*,
    CASE WHEN NOT obj OR NOT coalesce(texts, false) OR subdomain IS NULL THEN 'bad_request'
         WHEN NOT regexp_full_match(subdomain, '[a-z0-9çğıöşü][a-z0-9çğıöşü-]{1,61}[a-z0-9çğıöşü]') THEN 'bad_subdomain'
         WHEN tax_given AND NOT coalesce(regexp_full_match(tax_number, '[0-9]{10,11}'), false) THEN 'bad_tax_number'
         WHEN subdomain IN (SELECT lower(subdomain) FROM tenants) THEN 'subdomain_taken' END AS chk
  FROM f
)
SELECT request_id, subdomain, tax_number,
  coalesce(chk, CASE WHEN row_number() OVER (PARTITION BY subdomain, chk IS NULL ORDER BY seq) > 1
                     THEN 'subdomain_taken' ELSE 'created' END) AS outcome,
  CASE WHEN chk IS NULL AND row_number() OVER (PARTITION BY subdomain, chk IS NULL ORDER BY seq) = 1
       THEN TIMESTAMPTZ '2025-01-15 00:00:00+00' END AS trial_ends_at
FROM c
