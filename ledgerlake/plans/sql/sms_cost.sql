-- Sent SMS parts and cost per tenant at 0.05 per part.
SELECT tenant_id, count(*) AS messages,
       sum(CASE WHEN length(text) <= 160 THEN 1 ELSE CAST(ceil(length(text) / 153) AS BIGINT) END) AS parts,
       CAST(sum(CASE WHEN length(text) <= 160 THEN 1 ELSE CAST(ceil(length(text) / 153) AS BIGINT) END) * 0.05
            AS DECIMAL(18,4)) AS cost
FROM messages WHERE channel = 'sms' AND sent_at IS NOT NULL AND text IS NOT NULL GROUP BY tenant_id
