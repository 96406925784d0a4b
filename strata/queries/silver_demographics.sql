WITH ca AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
         CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
)
SELECT * FROM ca
