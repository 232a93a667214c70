-- Per logged action of a known tenant: plan feature, tenant feature, plan rank, user state, missing permissions.
WITH f(feature, frank) AS (VALUES ('basic_integrations', 0), ('webhook_notifications', 0), ('basic_workflows', 0),
  ('api_access', 1), ('email_support', 1), ('advanced_workflows', 2), ('custom_integrations', 2),
  ('priority_support', 2), ('analytics', 2), ('white_label', 3), ('dedicated_support', 3), ('sla', 3),
  ('custom_development', 3)),
j AS (
  SELECT r.request_id, t.tenant_id, r.user_id, r.feature, r.permissions, t.features,
         coalesce(CASE t.plan WHEN 'trial' THEN 0 WHEN 'starter' THEN 1 WHEN 'professional' THEN 2
                  WHEN 'enterprise' THEN 3 END, -1) AS prank,
         f.frank, u.id IS NOT NULL AS has_user, u.is_active AND u.deleted_at IS NULL AS uact, u.permissions AS uperms
  FROM request_log r JOIN tenants t ON t.tenant_id = r.claim_tenant
  LEFT JOIN f ON f.feature = r.feature
  LEFT JOIN tenant_users u ON u.tenant_id = t.tenant_id AND u.id = r.user_id
)
SELECT request_id, tenant_id, user_id,
  CASE WHEN feature IS NULL THEN true ELSE coalesce(frank IS NOT NULL AND prank >= frank, false) END AS feature_in_plan,
  CASE WHEN feature IS NULL THEN true ELSE coalesce(list_contains(features, feature), false) END AS feature_enabled,
  CASE WHEN feature IS NULL THEN true ELSE coalesce(greatest(prank, 0) >= frank, false) END AS plan_rank_ok,
  coalesce(uact, false) AS user_active,
  list_sort(list_distinct(list_filter(permissions, lambda p: NOT coalesce(list_contains(uperms, p), false))))
    AS missing_permissions
FROM j
