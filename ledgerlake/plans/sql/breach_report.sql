-- Breach notices: 72-hour deadline, notice duty, affected subjects and their consent categories.
WITH r AS (
  SELECT request_id, tenant_id, b FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM api_requests WHERE kind = 'breach_report')
  WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.incident_id') = 'VARCHAR'
    AND json_type(b, '$.risk_level') = 'VARCHAR' AND json_type(b, '$.discovered_at') = 'VARCHAR'
    AND TRY_CAST(b->>'$.discovered_at' AS TIMESTAMPTZ) IS NOT NULL AND json_type(b, '$.affected_subjects') = 'ARRAY'
), s AS (
  SELECT DISTINCT request_id, tenant_id, unnest(from_json(b->'$.affected_subjects', '["VARCHAR"]')) AS subject_id
  FROM r
), cat AS (
  SELECT DISTINCT tenant_id, subject_id, unnest(from_json(data_categories, '["VARCHAR"]')) AS category
  FROM consents WHERE json_valid(data_categories) AND json_type(data_categories) = 'ARRAY'
), agg AS (
  SELECT s.request_id, count(DISTINCT s.subject_id) AS subjects,
         list_sort(list_distinct(list(c.category) FILTER (WHERE c.category IS NOT NULL))) AS categories
  FROM s LEFT JOIN cat c ON c.tenant_id = s.tenant_id AND c.subject_id = s.subject_id GROUP BY s.request_id
)
SELECT r.request_id, r.tenant_id, r.b->>'$.incident_id' AS incident_id, r.b->>'$.risk_level' AS risk_level,
       CAST(r.b->>'$.discovered_at' AS TIMESTAMPTZ) AS discovered_at,
       CAST(r.b->>'$.discovered_at' AS TIMESTAMPTZ) + INTERVAL 72 HOUR AS deadline,
       r.b->>'$.risk_level' IN ('high', 'critical') AS notify,
       coalesce(a.subjects, 0) AS subjects, coalesce(a.categories, []) AS categories
FROM r LEFT JOIN agg a USING (request_id)
