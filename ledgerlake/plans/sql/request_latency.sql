-- Cumulative latency histogram per method, path (no query string) and status.
WITH g AS (SELECT method, split_part(path, '?', 1) AS path, status_code, seconds FROM request_log),
b(le) AS (VALUES (0.005), (0.01), (0.025), (0.05), (0.1), (0.25), (0.5), (1.0), (2.5), (5.0), (10.0),
                 ('Infinity'::DOUBLE))
SELECT method, path, status_code, CAST(b.le AS DOUBLE) AS le,
       count(*) FILTER (WHERE seconds <= b.le) AS count_le,
       count(*) AS count, avg(seconds) AS mean_seconds
FROM g, b GROUP BY ALL
