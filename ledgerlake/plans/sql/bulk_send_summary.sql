-- Per bulk batch: total, successful, failed and charged sends.
SELECT batch_id, min(tenant_id) AS tenant_id, count(*) AS total,
       count(*) FILTER (WHERE starts_with(reply, '00')) AS successful,
       count(*) - count(*) FILTER (WHERE starts_with(reply, '00')) AS failed,
       count(*) FILTER (WHERE starts_with(reply, '00')) AS charged
FROM messages WHERE batch_id IS NOT NULL GROUP BY batch_id
