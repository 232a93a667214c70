-- Users whose retention date has passed at 2025-01-01 and who are not yet anonymised.
SELECT id, tenant_id, retention_until, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS anonymized_at
FROM tenant_users
WHERE retention_until IS NOT NULL AND retention_until <= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND NOT is_anonymized
