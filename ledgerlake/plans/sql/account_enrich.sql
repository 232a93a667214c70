-- Active accounts with the VD: prefix removed, the name upper-cased and the type spelled out.
SELECT id, tenant_id, code, name, upper(name) AS name_upper,
       CASE WHEN starts_with(tax_number, 'VD:') THEN substr(tax_number, 4) ELSE tax_number END AS tax_number_clean,
       CASE type WHEN 'AL' THEN 'ALICI' WHEN 'SAT' THEN 'SATICI' ELSE 'ALICI_SATICI' END AS type_label,
       email, phone
FROM accounts WHERE active
