-- Send log validated per channel; the first failing check is the outcome.
WITH d AS (
  SELECT m.*, regexp_replace(phone, '[^0-9]', '', 'g') AS dg,
         (SELECT count(*) FROM messages b WHERE b.batch_id = m.batch_id) AS bsize
  FROM messages m
), r AS (
  SELECT *, CASE WHEN starts_with(dg, '90') THEN substr(dg, 3) WHEN starts_with(dg, '0') THEN substr(dg, 2)
                 ELSE dg END AS rest FROM d
), o AS (
  SELECT *, CASE
    WHEN NOT regexp_full_match(rest, '5[0-9]{9}') THEN 'bad_phone'
    WHEN channel = 'sms' AND (text IS NULL OR NOT regexp_matches(text, '[^ \t\n\r\f\x0B]')) THEN 'blank_text'
    WHEN channel = 'sms' AND length(text) > 1520 THEN 'text_too_long'
    WHEN channel = 'whatsapp' AND (text IS NULL OR NOT regexp_matches(text, '[^ \t\n\r\f\x0B]')) AND template IS NULL
      THEN 'no_content'
    WHEN channel = 'whatsapp' AND length(text) > 4096 THEN 'text_too_long'
    WHEN sender IS NOT NULL AND length(sender) > 11 THEN 'bad_sender'
    WHEN bsize > 1000 THEN 'batch_too_large'
    ELSE 'accepted' END AS outcome
  FROM r
)
SELECT message_id, tenant_id, channel, outcome,
       CASE WHEN regexp_full_match(rest, '5[0-9]{9}') THEN '90' || rest END AS phone,
       CASE WHEN outcome = 'accepted' AND channel = 'sms'
            THEN CASE WHEN length(text) <= 160 THEN 1 ELSE CAST(ceil(length(text) / 153) AS INTEGER) END END AS parts
FROM o
