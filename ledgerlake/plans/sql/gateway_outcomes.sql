-- Raw gateway replies parsed into success and message id, or an error code and its meaning.
SELECT message_id, tenant_id, starts_with(reply, '00') AS success,
       CASE WHEN starts_with(reply, '00') THEN nullif(string_split_regex(trim(reply), '\s+')[2], '') END AS gateway_id,
       CASE WHEN NOT starts_with(reply, '00') THEN reply END AS code,
       CASE WHEN NOT starts_with(reply, '00') THEN coalesce(CASE reply WHEN '01' THEN 'bad_body'
            WHEN '02' THEN 'bad_header' WHEN '03' THEN 'bad_credentials' WHEN '04' THEN 'header_not_allowed'
            WHEN '05' THEN 'send_failure' WHEN '06' THEN 'low_balance' WHEN '07' THEN 'timeout'
            WHEN '08' THEN 'system_error' WHEN '09' THEN 'operator_error' END, 'unknown') END AS meaning
FROM messages WHERE reply IS NOT NULL
