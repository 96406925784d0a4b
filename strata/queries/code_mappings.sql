SELECT 'cst_marital_status' AS column_name, cst_marital_status AS raw_value, count(*) AS rows, CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS mapped FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'cst_gndr' AS column_name, cst_gndr AS raw_value, count(*) AS rows, CASE upper(rtrim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS mapped FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'prd_line' AS column_name, prd_line AS raw_value, count(*) AS rows, CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS mapped FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'gen' AS column_name, gen AS raw_value, count(*) AS rows, CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS mapped FROM erp_cust_az12 GROUP BY gen
