-- Webhook subscription validation errors.
SELECT webhook_id, tenant_id, len(errs) = 0 AS valid, errs AS errors FROM (
  SELECT webhook_id, tenant_id, list_sort(list_filter([
    CASE WHEN NOT length(name) BETWEEN 2 AND 100 THEN 'name_length' END,
    CASE WHEN NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')) THEN 'bad_url' END,
    CASE WHEN len(events) = 0 THEN 'no_events' END,
    CASE WHEN len(list_filter(events, lambda e: NOT list_contains(['user.created', 'user.updated', 'user.deleted',
      'tenant.updated', 'subscription.upgraded', 'integration.configured', 'sms.sent', 'sms.delivered',
      'whatsapp.sent', 'whatsapp.delivered', 'kvkk.consent_given', 'kvkk.consent_withdrawn', 'kvkk.data_exported',
      'kvkk.data_anonymized', 'dia.cari.created', 'dia.cari.updated', 'dia.stok.created', 'dia.fatura.created',
      'dia.sync.completed', 'dia.sync.failed', 'dia.session.expired'], e))) > 0 THEN 'unknown_event' END,
    CASE WHEN len(list_distinct(events)) < len(events) THEN 'repeated_event' END,
    CASE WHEN secret IS NOT NULL AND NOT length(secret) BETWEEN 32 AND 128 THEN 'secret_length' END,
    CASE WHEN retry_count IS NOT NULL AND NOT retry_count BETWEEN 0 AND 10 THEN 'retry_count' END,
    CASE WHEN timeout IS NOT NULL AND NOT timeout BETWEEN 5 AND 60 THEN 'timeout' END], lambda x: x IS NOT NULL)) AS errs
  FROM webhooks)
