-- Applied account requests against the attempts to send them and the later account lists.
WITH o AS (
  SELECT r.request_id, r.tenant_id, CASE WHEN json_valid(r.body) THEN r.body END AS b, r.seq
  FROM api_requests r WHERE kind = 'account_op'
), ops AS (
  SELECT *, b->>'$.op' AS op, b->'$.record' AS rec, CAST(b->>'$.record._key' AS BIGINT) AS erp_key,
         CAST(b->>'$.record._level1' AS INTEGER) AS company
  FROM o WHERE json_type(b) = 'OBJECT' AND tenant_id IS NOT NULL AND json_type(b, '$.op') = 'VARCHAR'
    AND b->>'$.op' IN ('create', 'update', 'delete') AND json_type(b, '$.record') = 'OBJECT'
    AND json_type(b, '$.record._key') IN ('BIGINT', 'UBIGINT') AND json_type(b, '$.record._level1') IN ('BIGINT', 'UBIGINT')
), firsts AS (
  SELECT * FROM ops QUALIFY row_number() OVER (PARTITION BY tenant_id, erp_key, company ORDER BY seq) = 1
), writes AS (
  SELECT f.* FROM firsts f
  WHERE CASE op WHEN 'create' THEN NOT EXISTS (FROM accounts a WHERE a.tenant_id = f.tenant_id AND a.erp_key = f.erp_key AND a.company = f.company)
                  AND json_type(rec, '$.carikartkodu') = 'VARCHAR' AND json_type(rec, '$.unvan') = 'VARCHAR'
                  AND coalesce(rec->>'$.carikarttipi' IN ('AL', 'SAT', 'ALSAT'), false)
        ELSE EXISTS (FROM accounts a WHERE a.tenant_id = f.tenant_id AND a.erp_key = f.erp_key AND a.company = f.company) END
), sent AS (
  SELECT request_id, min(started_at) AS sent_at,
         bool_or(coalesce(json_type(b) = 'OBJECT' AND json_type(b, '$.code') = 'VARCHAR' AND b->>'$.code' = '200', false)) AS accepted
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM erp_write_calls) GROUP BY ALL
), pages AS (
  SELECT tenant_id, company, started_at, CASE WHEN json_type(b, '$.data') = 'ARRAY' THEN b->'$.data'
         WHEN json_type(b, '$.data.list') = 'ARRAY' THEN b->'$.data.list' END AS recs
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM erp_list_calls WHERE service = 'scf_carikart_listele')
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.code') = 'VARCHAR' AND b->>'$.code' = '200'
), listed AS (
  SELECT tenant_id, company, started_at, json_extract(recs, '$[' || i || ']') AS got
  FROM pages, range(CAST(coalesce(json_array_length(recs), 0) AS BIGINT)) t(i)
), found AS (
  SELECT w.request_id, min(l.started_at) AS reflected_at
  FROM writes w JOIN sent s USING (request_id)
  JOIN listed l ON l.tenant_id = w.tenant_id AND l.company = w.company AND l.started_at > s.sent_at
    AND json_type(got, '$._key') IN ('BIGINT', 'UBIGINT') AND got->>'$._key' = CAST(w.erp_key AS VARCHAR)
    AND json_type(got, '$._level1') IN ('BIGINT', 'UBIGINT') AND got->>'$._level1' = CAST(w.company AS VARCHAR)
  WHERE CASE op WHEN 'delete' THEN coalesce((json_type(got, '$.aktif') IN ('BIGINT', 'UBIGINT') AND got->>'$.aktif' = '0')
                                            OR (json_type(got, '$.aktif') = 'BOOLEAN' AND got->>'$.aktif' = 'false'), false)
        ELSE (rec->>'$.carikartkodu' IS NULL OR coalesce(rec->>'$.carikartkodu' = got->>'$.carikartkodu', false))
         AND (rec->>'$.unvan' IS NULL OR coalesce(rec->>'$.unvan' = got->>'$.unvan', false))
         AND (rec->>'$.carikarttipi' IS NULL OR coalesce(rec->>'$.carikarttipi' = got->>'$.carikarttipi', false)) END
  GROUP BY ALL
)
SELECT w.request_id, w.tenant_id, CASE op WHEN 'create' THEN 'scf_carikart_ekle' WHEN 'update' THEN 'scf_carikart_guncelle'
         ELSE 'scf_carikart_sil' END AS service, erp_key, w.company, sent_at, coalesce(accepted, false) AS accepted, reflected_at,
       CASE WHEN sent_at IS NULL THEN 'unsent' WHEN reflected_at IS NOT NULL THEN 'reflected'
            WHEN EXISTS (FROM pages p WHERE p.tenant_id = w.tenant_id AND p.company = w.company AND p.started_at > sent_at)
            THEN 'missing' ELSE 'unread' END AS outcome
FROM writes w LEFT JOIN sent USING (request_id) LEFT JOIN found USING (request_id)
