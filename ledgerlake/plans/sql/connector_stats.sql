-- Attempts, failures and success rate per connector; exact copies count once.
WITH a AS (SELECT DISTINCT call_id, attempt, connector, http_status FROM connector_calls)
SELECT connector, count(*) AS requests,
       count(*) FILTER (WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299) AS errors,
       (count(*) - count(*) FILTER (WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299))
         / greatest(count(*), 1) * 100.0 AS success_rate
FROM a GROUP BY connector
