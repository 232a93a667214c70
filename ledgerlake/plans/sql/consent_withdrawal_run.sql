-- Withdrawal requests applied in seq order; the first request per key takes every open consent.
WITH r AS (
  SELECT request_id, tenant_id, seq,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data_subject_id') = 'VARCHAR'
              THEN body->>'$.data_subject_id' END AS subject_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.purpose') = 'VARCHAR'
              THEN body->>'$.purpose' END AS purpose
  FROM api_requests WHERE kind = 'consent_withdraw'
), open AS (
  SELECT tenant_id, subject_id, purpose, count(*) AS n FROM consents
  WHERE is_given AND withdrawn_at IS NULL GROUP BY ALL
), ok AS (
  SELECT r.*, CASE WHEN row_number() OVER (PARTITION BY r.tenant_id, r.subject_id, r.purpose ORDER BY seq) = 1
                   THEN coalesce(o.n, 0) ELSE 0 END AS rows_changed
  FROM r LEFT JOIN open o USING (tenant_id, subject_id, purpose)
  WHERE r.tenant_id IS NOT NULL AND r.subject_id IS NOT NULL AND r.purpose IS NOT NULL
)
SELECT request_id, tenant_id, subject_id, purpose,
       CASE WHEN rows_changed > 0 THEN 'withdrawn' ELSE 'not_found' END AS outcome, rows_changed FROM ok
UNION ALL
SELECT request_id, tenant_id, subject_id, purpose, 'bad_request', 0 FROM r
WHERE tenant_id IS NULL OR subject_id IS NULL OR purpose IS NULL
