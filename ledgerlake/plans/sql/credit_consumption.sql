-- ERP credits per call and each tenant's running balance from 1000.
WITH a AS (SELECT DISTINCT call_id, attempt, tenant_id, service, started_at FROM connector_calls
           WHERE connector = 'dia' AND http_status IS NOT NULL)
SELECT call_id, attempt, tenant_id, service,
       CAST(CASE WHEN service IN ('login', 'logout') THEN 0 ELSE 0.0125 END AS DECIMAL(18,4)) AS credits,
       CAST(1000 - sum(CASE WHEN service IN ('login', 'logout') THEN 0 ELSE 0.0125 END)
            OVER (PARTITION BY tenant_id ORDER BY started_at, call_id, attempt
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,4)) AS balance
FROM a
