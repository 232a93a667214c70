-- ERP login calls split into sessions that expire after an hour without a call.
WITH a AS (SELECT DISTINCT call_id, attempt, tenant_id, session_id, started_at FROM connector_calls
           WHERE connector = 'dia' AND session_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(started_at) OVER w IS NULL
                       OR epoch_us(started_at) - epoch_us(lag(started_at) OVER w) >= 3600000000 THEN 1 ELSE 0 END AS nw
      FROM a WINDOW w AS (PARTITION BY tenant_id, session_id ORDER BY started_at, call_id, attempt)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY tenant_id, session_id ORDER BY started_at, call_id, attempt
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM f)
SELECT tenant_id, session_id, CAST(session_no AS INTEGER) AS session_no, count(*) AS calls,
       min(started_at) AS started_at, max(started_at) AS last_call_at,
       (epoch_us(max(started_at)) - epoch_us(min(started_at))) / 1e6 AS lifetime_seconds
FROM s GROUP BY ALL
