-- Raw phone numbers normalised to Turkish mobile forms.
WITH d AS (SELECT message_id, tenant_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS dg FROM messages),
r AS (SELECT *, CASE WHEN starts_with(dg, '90') THEN substr(dg, 3) WHEN starts_with(dg, '0') THEN substr(dg, 2)
                     ELSE dg END AS rest FROM d)
SELECT message_id, tenant_id, phone,
       CASE WHEN regexp_full_match(rest, '5[0-9]{9}') THEN '90' || rest END AS normalized,
       CASE WHEN regexp_full_match(rest, '5[0-9]{9}') THEN '+90' || rest END AS display,
       regexp_full_match(rest, '5[0-9]{9}') AS valid
FROM r
