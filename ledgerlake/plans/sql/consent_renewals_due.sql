-- Active consents expiring within 30 days after 2025-01-01, per tenant and purpose.
SELECT tenant_id, purpose, count(*) AS consents, count(DISTINCT subject_id) AS subjects, min(expires_at) AS first_expiry
FROM consents
WHERE is_given AND withdrawn_at IS NULL AND expires_at IS NOT NULL
  AND TIMESTAMPTZ '2025-01-01 00:00:00+00' <= expires_at
  AND expires_at <= TIMESTAMPTZ '2025-01-31 00:00:00+00'
GROUP BY ALL
