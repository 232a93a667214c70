-- Invoice count, totals and VAT per tenant, month and invoice type.
SELECT tenant_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, type, count(*) AS invoices,
       sum(total) AS total, sum(vat_total) AS vat_total
FROM invoices GROUP BY ALL
