-- One row per tenant summarising ERP data, 2024 invoicing, sends, API traffic and sync errors.
SELECT t.tenant_id,
  (SELECT count(*) FROM accounts a WHERE a.tenant_id = t.tenant_id) AS accounts,
  (SELECT count(*) FROM invoices i WHERE i.tenant_id = t.tenant_id AND year(i.invoice_date) = 2024) AS invoices_2024,
  (SELECT count(*) FROM invoice_lines l WHERE l.tenant_id = t.tenant_id) AS lines,
  (SELECT count(*) FROM messages m WHERE m.tenant_id = t.tenant_id AND m.sent_at IS NOT NULL) AS messages_sent,
  (SELECT count(*) FROM request_log r WHERE r.claim_tenant = t.tenant_id) AS api_requests,
  (SELECT count(*) FROM accounts a WHERE a.tenant_id = t.tenant_id AND a.sync_status = 'error')
  + (SELECT count(*) FROM invoices i WHERE i.tenant_id = t.tenant_id AND i.sync_status = 'error') AS sync_errors,
  (SELECT max(x) FROM (SELECT max(ts) AS x FROM request_log r WHERE r.claim_tenant = t.tenant_id
                       UNION ALL SELECT max(requested_at) FROM messages m WHERE m.tenant_id = t.tenant_id))
    AS last_activity
FROM tenants t
