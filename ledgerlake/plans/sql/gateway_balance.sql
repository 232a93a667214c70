-- Balance replies parsed into success and balance, or a code and its meaning.
WITH b AS (SELECT DISTINCT call_id, attempt, tenant_id, body FROM connector_calls
           WHERE connector = 'netgsm' AND service = 'balance' AND body IS NOT NULL)
SELECT call_id, attempt, tenant_id, starts_with(body, '00') AS success,
       CASE WHEN starts_with(body, '00') THEN coalesce(CASE WHEN regexp_full_match(
                 string_split_regex(trim(body), '\s+')[2], '-?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(string_split_regex(trim(body), '\s+')[2] AS DECIMAL(18,4)) END, 0) END AS balance,
       CASE WHEN NOT starts_with(body, '00') THEN body END AS code,
       CASE WHEN NOT starts_with(body, '00') THEN CASE body WHEN '30' THEN 'bad_credentials'
            WHEN '40' THEN 'system_error' ELSE 'unknown' END END AS meaning
FROM b
