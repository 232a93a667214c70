-- Each call's state from its last attempt at 2024-07-01 (3 retries, 1 second linear back-off).
WITH a AS (SELECT DISTINCT call_id, attempt, tenant_id, service, started_at, seconds, http_status
           FROM connector_calls WHERE started_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
l AS (SELECT call_id, max(attempt) AS attempts, arg_max(tenant_id, attempt) AS tenant_id,
             arg_max(service, attempt) AS service, arg_max(started_at, attempt) AS started_at,
             arg_max(seconds, attempt) AS seconds, arg_max(http_status, attempt) AS st,
             bool_or(attempt = 0) AS z
      FROM a GROUP BY call_id),
c AS (SELECT *, make_timestamptz(epoch_us(started_at) + CAST((seconds + attempts * 1.0) * 1000000 AS BIGINT)) AS nx,
             coalesce(st BETWEEN 200 AND 299, false) AS done,
             (st IS NOT NULL AND NOT coalesce(st BETWEEN 200 AND 299, false)) OR (st IS NULL AND attempts >= 4) AS dead
      FROM l)
SELECT call_id, tenant_id, service, CAST(attempts AS INTEGER) AS attempts,
       CASE WHEN done THEN 'done' WHEN dead THEN 'dead'
            WHEN nx <= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'due' ELSE 'waiting' END AS state,
       CASE WHEN NOT done AND NOT dead THEN nx END AS next_attempt_at
FROM c
