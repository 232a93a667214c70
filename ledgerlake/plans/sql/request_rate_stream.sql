-- Requests, server errors and mean duration per path (no query string) and UTC minute.
SELECT split_part(path, '?', 1) AS path, date_trunc('minute', ts) AS minute, count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 500) AS server_errors, avg(seconds) AS mean_seconds
FROM request_log GROUP BY ALL
