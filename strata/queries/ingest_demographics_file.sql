SELECT batch_id, line_no, cid, TRY_CAST(bdate AS DATE) AS bdate, gen
FROM (SELECT *, CASE WHEN n <> 3 THEN 'field_count' WHEN false THEN 'bad_number' WHEN (bdate IS NOT NULL AND NOT (regexp_full_match(bdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(bdate AS DATE) IS NOT NULL)) THEN 'bad_date'
            WHEN coalesce(length(cid) > 50, false) OR coalesce(length(bdate) > 50, false) OR coalesce(length(gen) > 50, false) THEN 'too_long' END AS reason FROM (SELECT batch_id, file_name, line_no, line, len(f) AS n,
         CASE WHEN f[1] = '' THEN NULL ELSE f[1] END AS cid,
         CASE WHEN f[2] = '' THEN NULL ELSE f[2] END AS bdate,
         CASE WHEN f[3] = '' THEN NULL ELSE f[3] END AS gen
  FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM extract_lines
        WHERE file_name = 'erp/CUST_AZ12.csv' AND line_no > 1) s) p) r
WHERE reason IS NULL
