-- Trial expiry, active flag, whole days left, price text and plan features at 2025-01-01.
WITH t AS (
  SELECT *, coalesce(is_trial AND TIMESTAMPTZ '2025-01-01 00:00:00+00' > trial_ends_at, false) AS te,
         CASE WHEN is_trial THEN trial_ends_at ELSE subscription_end END AS e,
         CASE plan WHEN 'trial' THEN 0 WHEN 'starter' THEN 99 WHEN 'professional' THEN 299
                   WHEN 'enterprise' THEN 999 END AS price,
         CASE plan WHEN 'trial' THEN 0 WHEN 'starter' THEN 1 WHEN 'professional' THEN 2
                   WHEN 'enterprise' THEN 3 END AS r
  FROM tenants
)
SELECT tenant_id, plan, te AS trial_expired,
       coalesce(status = 'active' AND CASE WHEN is_trial THEN NOT te
                ELSE subscription_end IS NULL OR TIMESTAMPTZ '2025-01-01 00:00:00+00' < subscription_end END, false)
         AS active,
       CASE WHEN e IS NOT NULL THEN CAST(greatest(floor((epoch_us(e) - epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00'))
                                                   / 86400000000), 0) AS BIGINT) END AS days_left,
       CASE WHEN subscription_end IS NOT NULL AND next_billing_date IS NOT NULL AND price IS NOT NULL
            THEN format('{:,.2f}', CAST(price AS DOUBLE)) || ' ₺' END AS price_text,
       CASE WHEN r IS NOT NULL THEN list_slice(['basic_integrations', 'webhook_notifications', 'basic_workflows',
            'api_access', 'email_support', 'advanced_workflows', 'custom_integrations', 'priority_support',
            'analytics', 'white_label', 'dedicated_support', 'sla', 'custom_development'], 1,
            [3, 5, 9, 13][r + 1]) END AS plan_features
FROM t
