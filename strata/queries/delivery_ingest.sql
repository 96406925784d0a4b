SELECT batch_id, file_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       CASE WHEN count(*) FILTER (WHERE reason IS NOT NULL) <= 10 THEN 'loaded' ELSE 'failed' END AS status
FROM (SELECT batch_id, file_name, reason FROM (SELECT *, CASE WHEN n <> 7 THEN 'field_count' WHEN (cst_id IS NOT NULL AND NOT (regexp_full_match(trim(cst_id, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(cst_id, ' ') AS BIGINT) IS NOT NULL)) THEN 'bad_number' WHEN (cst_create_date IS NOT NULL AND NOT (regexp_full_match(cst_create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(cst_create_date AS DATE) IS NOT NULL)) THEN 'bad_date'
            WHEN coalesce(length(cst_id) > 50, false) OR coalesce(length(cst_key) > 50, false) OR coalesce(length(cst_firstname) > 50, false) OR coalesce(length(cst_lastname) > 50, false) OR coalesce(length(cst_marital_status) > 50, false) OR coalesce(length(cst_gndr) > 50, false) OR coalesce(length(cst_create_date) > 50, false) THEN 'too_long' END AS reason FROM (SELECT batch_id, file_name, line_no, line, len(f) AS n,
         CASE WHEN f[1] = '' THEN NULL ELSE f[1] END AS cst_id,
         CASE WHEN f[2] = '' THEN NULL ELSE f[2] END AS cst_key,
         CASE WHEN f[3] = '' THEN NULL ELSE f[3] END AS cst_firstname,
         CASE WHEN f[4] = '' THEN NULL ELSE f[4] END AS cst_lastname,
         CASE WHEN f[5] = '' THEN NULL ELSE f[5] END AS cst_marital_status,
         CASE WHEN f[6] = '' THEN NULL ELSE f[6] END AS cst_gndr,
         CASE WHEN f[7] = '' THEN NULL ELSE f[7] END AS cst_create_date
  FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM extract_lines
        WHERE file_name = 'crm/cust_info.csv' AND line_no > 1) s) p) r0
  UNION ALL
  SELECT batch_id, file_name, reason FROM (SELECT *, CASE WHEN n <> 3 THEN 'field_count' WHEN false THEN 'bad_number' WHEN (bdate IS NOT NULL AND NOT (regexp_full_match(bdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(bdate AS DATE) IS NOT NULL)) THEN 'bad_date'
            WHEN coalesce(length(cid) > 50, false) OR coalesce(length(bdate) > 50, false) OR coalesce(length(gen) > 50, false) THEN 'too_long' END AS reason FROM (SELECT batch_id, file_name, line_no, line, len(f) AS n,
         CASE WHEN f[1] = '' THEN NULL ELSE f[1] END AS cid,
         CASE WHEN f[2] = '' THEN NULL ELSE f[2] END AS bdate,
         CASE WHEN f[3] = '' THEN NULL ELSE f[3] END AS gen
  FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM extract_lines
        WHERE file_name = 'erp/CUST_AZ12.csv' AND line_no > 1) s) p) r1
  UNION ALL
  SELECT batch_id, file_name, reason FROM (SELECT *, CASE WHEN n <> 2 THEN 'field_count' WHEN false THEN 'bad_number' WHEN false THEN 'bad_date'
            WHEN coalesce(length(cid) > 50, false) OR coalesce(length(cntry) > 50, false) THEN 'too_long' END AS reason FROM (SELECT batch_id, file_name, line_no, line, len(f) AS n,
         CASE WHEN f[1] = '' THEN NULL ELSE f[1] END AS cid,
         CASE WHEN f[2] = '' THEN NULL ELSE f[2] END AS cntry
  FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM extract_lines
        WHERE file_name = 'erp/LOC_A101.csv' AND line_no > 1) s) p) r2) a
GROUP BY batch_id, file_name
