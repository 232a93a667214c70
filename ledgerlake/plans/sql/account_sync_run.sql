-- Account sync: valid landed records, latest per key, merged into the stored accounts at 2025-01-01.
WITH c AS (
  SELECT DISTINCT call_id, attempt, tenant_id, service, started_at, page_offset, body FROM connector_calls
  WHERE service = 'scf_carikart_listele'
), p AS (
  SELECT *, CASE WHEN json_type(b0) = 'OBJECT' THEN b0 END AS b
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS b0 FROM c)
), q AS (
  SELECT *, CASE WHEN json_type(b, '$.data') = 'ARRAY' THEN b->'$.data'
                 WHEN json_type(b, '$.data.list') = 'ARRAY' THEN b->'$.data.list' END AS recs
  FROM p WHERE coalesce(json_type(b, '$.code') = 'VARCHAR' AND b->>'$.code' = '200', false)
), r AS (
  SELECT call_id, attempt, tenant_id, started_at, page_offset, CAST(i AS INTEGER) AS position,
         CASE service WHEN 'scf_carikart_listele' THEN 'account' WHEN 'scf_stokkart_listele' THEN 'stock'
                      ELSE 'invoice' END AS entity,
         json_extract(recs, '$[' || i || ']') AS rec
  FROM q, range(CAST(coalesce(json_array_length(recs), 0) AS BIGINT)) t(i)
), f AS (
  SELECT r.*,
    json_type(rec, '$._key') AS t_key, json_type(rec, '$._level1') AS t_l1, json_type(rec, '$._key_scf_carikart') AS t_ca,
    json_type(rec, '$.carikartkodu') AS t_cc, json_type(rec, '$.unvan') AS t_un, json_type(rec, '$.carikarttipi') AS t_ct,
    json_type(rec, '$.verginumarasi') AS t_vn, json_type(rec, '$.stokkartkodu') AS t_sc,
    json_type(rec, '$.stokkartadi') AS t_sa, json_type(rec, '$.stokkarttipi') AS t_st,
    json_type(rec, '$.faturafisnumarasi') AS t_fn, json_type(rec, '$.faturafistarihi') AS t_fd,
    json_type(rec, '$.toplamtutar') AS t_tt, json_type(rec, '$.kdvtoplami') AS t_kt, json_type(rec, '$.faturatipi') AS t_ft,
    json_type(rec, '$.aktif') AS t_ak, json_type(rec, '$.kdvorani') AS t_ko, json_type(rec, '$.satisfiyati') AS t_sf
  FROM r
), e AS (
  SELECT call_id, attempt, position, tenant_id, entity, rec, started_at, page_offset,
    list_sort(list_distinct(list_filter([
      CASE WHEN t_key IS NULL OR t_key = 'NULL' THEN 'missing:_key'
           WHEN t_key NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(rec->>'$._key' AS BIGINT) IS NULL THEN 'type:_key' END,
      CASE WHEN t_l1 IS NULL OR t_l1 = 'NULL' THEN 'missing:_level1'
           WHEN t_l1 NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(rec->>'$._level1' AS BIGINT) IS NULL THEN 'type:_level1' END,
      CASE WHEN entity = 'invoice' THEN CASE WHEN t_ca IS NULL OR t_ca = 'NULL' THEN 'missing:_key_scf_carikart'
           WHEN t_ca NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(rec->>'$._key_scf_carikart' AS BIGINT) IS NULL
           THEN 'type:_key_scf_carikart' END END,
      CASE WHEN entity = 'account' THEN CASE WHEN t_cc IS NULL OR t_cc = 'NULL' THEN 'missing:carikartkodu'
           WHEN t_cc <> 'VARCHAR' THEN 'type:carikartkodu' WHEN length(rec->>'$.carikartkodu') > 50
           THEN 'length:carikartkodu' END END,
      CASE WHEN entity = 'account' THEN CASE WHEN t_un IS NULL OR t_un = 'NULL' THEN 'missing:unvan'
           WHEN t_un <> 'VARCHAR' THEN 'type:unvan' WHEN length(rec->>'$.unvan') > 250 THEN 'length:unvan' END END,
      CASE WHEN entity = 'account' THEN CASE WHEN t_ct IS NULL OR t_ct = 'NULL' THEN 'missing:carikarttipi'
           WHEN t_ct <> 'VARCHAR' THEN 'type:carikarttipi'
           WHEN rec->>'$.carikarttipi' NOT IN ('AL', 'SAT', 'ALSAT') THEN 'enum:carikarttipi' END END,
      CASE WHEN entity = 'account' THEN CASE WHEN t_vn IS NOT NULL AND t_vn <> 'NULL' AND t_vn <> 'VARCHAR'
           THEN 'type:verginumarasi' WHEN t_vn = 'VARCHAR' AND length(rec->>'$.verginumarasi') > 50
           THEN 'length:verginumarasi' END END,
      CASE WHEN entity = 'stock' THEN CASE WHEN t_sc IS NULL OR t_sc = 'NULL' THEN 'missing:stokkartkodu'
           WHEN t_sc <> 'VARCHAR' THEN 'type:stokkartkodu' WHEN length(rec->>'$.stokkartkodu') > 50
           THEN 'length:stokkartkodu' END END,
      CASE WHEN entity = 'stock' THEN CASE WHEN t_sa IS NULL OR t_sa = 'NULL' THEN 'missing:stokkartadi'
           WHEN t_sa <> 'VARCHAR' THEN 'type:stokkartadi' WHEN length(rec->>'$.stokkartadi') > 250
           THEN 'length:stokkartadi' END END,
      CASE WHEN entity = 'stock' THEN CASE WHEN t_st IS NULL OR t_st = 'NULL' THEN 'missing:stokkarttipi'
           WHEN t_st <> 'VARCHAR' THEN 'type:stokkarttipi'
           WHEN rec->>'$.stokkarttipi' NOT IN ('MALZEME', 'HIZMET', 'SABIT_KIYMET') THEN 'enum:stokkarttipi' END END,
      CASE WHEN entity = 'invoice' THEN CASE WHEN t_fn IS NULL OR t_fn = 'NULL' THEN 'missing:faturafisnumarasi'
           WHEN t_fn <> 'VARCHAR' THEN 'type:faturafisnumarasi' WHEN length(rec->>'$.faturafisnumarasi') > 50
           THEN 'length:faturafisnumarasi' END END,
      CASE WHEN entity = 'invoice' THEN CASE WHEN t_ft IS NULL OR t_ft = 'NULL' THEN 'missing:faturatipi'
           WHEN t_ft <> 'VARCHAR' THEN 'type:faturatipi'
           WHEN rec->>'$.faturatipi' NOT IN ('ALIS', 'SATIS') THEN 'enum:faturatipi' END END,
      CASE WHEN entity = 'invoice' THEN CASE WHEN t_fd IS NULL OR t_fd = 'NULL' THEN 'missing:faturafistarihi'
           WHEN t_fd <> 'VARCHAR' OR NOT regexp_full_match(rec->>'$.faturafistarihi', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR TRY_STRPTIME(rec->>'$.faturafistarihi', '%Y-%m-%d') IS NULL THEN 'type:faturafistarihi' END END,
      CASE WHEN entity = 'invoice' THEN CASE WHEN t_tt IS NULL OR t_tt = 'NULL' THEN 'missing:toplamtutar'
           WHEN (t_tt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(rec->>'$.toplamtutar' AS DECIMAL(18,4)) IS NOT NULL)
             OR (t_tt = 'VARCHAR' AND regexp_full_match(rec->>'$.toplamtutar', '-?[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(rec->>'$.toplamtutar' AS DECIMAL(18,4)) IS NOT NULL) THEN NULL
           ELSE 'type:toplamtutar' END END,
      CASE WHEN entity = 'invoice' THEN CASE WHEN t_kt IS NULL OR t_kt = 'NULL' THEN 'missing:kdvtoplami'
           WHEN (t_kt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(rec->>'$.kdvtoplami' AS DECIMAL(18,4)) IS NOT NULL)
             OR (t_kt = 'VARCHAR' AND regexp_full_match(rec->>'$.kdvtoplami', '-?[0-9]+(\.[0-9]+)?')
                 AND TRY_CAST(rec->>'$.kdvtoplami' AS DECIMAL(18,4)) IS NOT NULL) THEN NULL
           ELSE 'type:kdvtoplami' END END,
      CASE WHEN t_ko IS NOT NULL AND t_ko NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:kdvorani' END,
      CASE WHEN t_sf IS NOT NULL AND t_sf NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type:satisfiyati' END,
      CASE WHEN t_ak IS NOT NULL AND NOT (t_ak = 'BOOLEAN' OR (t_ak IN ('BIGINT', 'UBIGINT')
           AND rec->>'$.aktif' IN ('0', '1'))) THEN 'type:aktif' END
    ], lambda x: x IS NOT NULL))) AS errors
  FROM f
), w AS (
  SELECT tenant_id, CAST(rec->>'$._key' AS BIGINT) AS erp_key, CAST(rec->>'$._level1' AS INTEGER) AS company,
         arg_max(rec, (started_at, page_offset, position)) AS rec
  FROM e WHERE len(errors) = 0 GROUP BY ALL
), b AS (
  SELECT tenant_id, erp_key, company,
         CASE WHEN json_type(rec, '$._level2') IN ('BIGINT', 'UBIGINT') THEN CAST(rec->>'$._level2' AS INTEGER) END AS period,
         rec->>'$.carikartkodu' AS code, rec->>'$.unvan' AS name, rec->>'$.carikarttipi' AS type,
         CASE WHEN json_type(rec, '$.verginumarasi') = 'VARCHAR' THEN rec->>'$.verginumarasi' END AS tax_number,
         CASE WHEN json_type(rec, '$.aktif') IS NULL THEN true WHEN json_type(rec, '$.aktif') = 'BOOLEAN'
              THEN CAST(rec->>'$.aktif' AS BOOLEAN) ELSE rec->>'$.aktif' = '1' END AS active
  FROM w
), t AS (SELECT * FROM accounts WHERE erp_key IS NOT NULL)
SELECT coalesce(t.tenant_id, b.tenant_id) AS tenant_id, coalesce(t.erp_key, b.erp_key) AS erp_key,
       coalesce(t.company, b.company) AS company,
       CASE WHEN t.tenant_id IS NULL THEN b.period ELSE t.period END AS period,
       CASE WHEN b.tenant_id IS NULL THEN t.code ELSE b.code END AS code,
       CASE WHEN b.tenant_id IS NULL THEN t.name ELSE b.name END AS name,
       CASE WHEN b.tenant_id IS NULL THEN t.type ELSE b.type END AS type,
       CASE WHEN b.tenant_id IS NULL THEN t.tax_number ELSE b.tax_number END AS tax_number,
       CASE WHEN b.tenant_id IS NULL THEN t.active ELSE b.active END AS active,
       CASE WHEN b.tenant_id IS NULL THEN t.sync_status ELSE 'synced' END AS sync_status,
       CASE WHEN b.tenant_id IS NULL THEN t.last_sync_at ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS last_sync_at
FROM t FULL OUTER JOIN b ON t.tenant_id = b.tenant_id AND t.erp_key = b.erp_key AND t.company = b.company
