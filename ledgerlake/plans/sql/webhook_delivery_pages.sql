-- The 50 newest deliveries per webhook (valid, active subscriptions listing the event), with totals.
WITH hooks AS (
  SELECT * FROM webhooks
  WHERE length(name) BETWEEN 2 AND 100 AND (starts_with(url, 'http://') OR starts_with(url, 'https://'))
    AND len(events) > 0 AND len(list_distinct(events)) = len(events)
    AND len(list_filter(events, lambda e: NOT list_contains(['user.created', 'user.updated', 'user.deleted',
      'tenant.updated', 'subscription.upgraded', 'integration.configured', 'sms.sent', 'sms.delivered',
      'whatsapp.sent', 'whatsapp.delivered', 'kvkk.consent_given', 'kvkk.consent_withdrawn', 'kvkk.data_exported',
      'kvkk.data_anonymized', 'dia.cari.created', 'dia.cari.updated', 'dia.stok.created', 'dia.fatura.created',
      'dia.sync.completed', 'dia.sync.failed', 'dia.session.expired'], e))) = 0
    AND (secret IS NULL OR length(secret) BETWEEN 32 AND 128)
    AND (retry_count IS NULL OR retry_count BETWEEN 0 AND 10) AND (timeout IS NULL OR timeout BETWEEN 5 AND 60)
    AND coalesce(is_active, true)
), ev AS (SELECT DISTINCT event_id, tenant_id, event, ts FROM platform_events),
d AS (
  SELECT h.webhook_id, e.tenant_id, e.event_id, e.event, e.ts,
         row_number() OVER (PARTITION BY h.webhook_id ORDER BY e.ts DESC, e.event_id) AS position,
         count(*) OVER (PARTITION BY h.webhook_id) AS total
  FROM ev e JOIN hooks h ON h.tenant_id = e.tenant_id AND list_contains(h.events, e.event)
)
SELECT * FROM d WHERE position <= 50
