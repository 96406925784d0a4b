SELECT batch_id, line_no, cid, cntry
FROM (SELECT *, CASE WHEN n <> 2 THEN 'field_count' WHEN false THEN 'bad_number' WHEN false THEN 'bad_date'
            WHEN coalesce(length(cid) > 50, false) OR coalesce(length(cntry) > 50, false) THEN 'too_long' END AS reason FROM (SELECT batch_id, file_name, line_no, line, len(f) AS n,
         CASE WHEN f[1] = '' THEN NULL ELSE f[1] END AS cid,
         CASE WHEN f[2] = '' THEN NULL ELSE f[2] END AS cntry
  FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM extract_lines
        WHERE file_name = 'erp/LOC_A101.csv' AND line_no > 1) s) p) r
WHERE reason IS NULL
