-- Export requests: requester check, then the subject's user rows in the date range plus all consents.
WITH r AS (
  SELECT request_id, tenant_id, actor_id, actor_permissions, b, coalesce(json_type(b) = 'OBJECT', false) AS obj FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE kind = 'data_export')
), f AS (
  SELECT request_id, tenant_id, actor_id, actor_permissions, obj,
         CASE WHEN json_type(b, '$.data_subject_id') = 'VARCHAR' THEN b->>'$.data_subject_id' END AS subject_id,
         CASE WHEN json_type(b, '$.format') IS NULL THEN 'json'
              WHEN json_type(b, '$.format') = 'VARCHAR' THEN b->>'$.format' END AS format,
         json_type(b, '$.date_from') IS NOT NULL AND json_type(b, '$.date_from') <> 'NULL' AS has_from,
         json_type(b, '$.date_to') IS NOT NULL AND json_type(b, '$.date_to') <> 'NULL' AS has_to,
         CASE WHEN json_type(b, '$.date_from') = 'VARCHAR' THEN TRY_CAST(b->>'$.date_from' AS TIMESTAMPTZ) END AS dfrom,
         CASE WHEN json_type(b, '$.date_to') = 'VARCHAR' THEN TRY_CAST(b->>'$.date_to' AS TIMESTAMPTZ) END AS dto
  FROM r
), o AS (
  SELECT *,
    CASE WHEN NOT obj OR tenant_id IS NULL OR subject_id IS NULL OR format IS NULL
              OR format NOT IN ('json', 'csv', 'xml') OR (has_from AND dfrom IS NULL) OR (has_to AND dto IS NULL)
              THEN 'bad_request'
         WHEN actor_id IS DISTINCT FROM subject_id AND NOT coalesce(list_contains(actor_permissions, 'kvkk:export_all'), false)
              THEN 'forbidden'
         ELSE 'exported' END AS outcome
  FROM f
), n AS (
  SELECT o.request_id,
    (SELECT count(*) FROM tenant_users u WHERE u.tenant_id = o.tenant_id AND u.subject_id = o.subject_id
       AND (o.dfrom IS NULL OR u.created_at >= o.dfrom) AND (o.dto IS NULL OR u.created_at <= o.dto)) AS nu,
    (SELECT count(*) FROM consents c WHERE c.tenant_id = o.tenant_id AND c.subject_id = o.subject_id) AS nc
  FROM o WHERE outcome = 'exported'
)
SELECT o.request_id, o.tenant_id, o.subject_id, o.format, o.outcome,
       coalesce(n.nu + n.nc, 0) AS records,
       CASE WHEN n.request_id IS NULL THEN []
            ELSE list_sort(list_filter(['consents', 'tenant_users'],
                           lambda x: (x = 'consents' AND n.nc > 0) OR (x = 'tenant_users' AND n.nu > 0))) END AS tables
FROM o LEFT JOIN n USING (request_id)
