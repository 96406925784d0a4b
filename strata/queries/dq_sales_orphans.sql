WITH ci AS (
  SELECT cst_id, cst_key,
         trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(rtrim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
         CASE upper(rtrim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         cst_create_date
  FROM (SELECT *, row_number() OVER (
                    PARTITION BY cst_id
                    ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                             cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL) latest
  WHERE rn = 1
),
pn AS (
  SELECT prd_id,
         prd_key AS cat_id,
         replace(substr(prd_key, 1, 5), '-', '_') AS cat_id_2,
         substr(prd_key, 7) AS prd_key,
         prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
                                       ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST) AS DATE) - 1 AS prd_end_dt
  FROM crm_prd_info
)
SELECT 'customer' AS kind, sls_cust_id AS value, count(*) AS rows
FROM crm_sales_details WHERE CASE WHEN trim(sls_cust_id, ' ') = '' THEN NULL ELSE TRY_CAST(trim(sls_cust_id, ' ') AS BIGINT) END NOT IN (SELECT cst_id FROM ci) GROUP BY sls_cust_id
UNION ALL
SELECT 'product', sls_prd_key, count(*)
FROM crm_sales_details WHERE upper(rtrim(sls_prd_key, ' ')) NOT IN (SELECT upper(rtrim(prd_key, ' ')) FROM pn) GROUP BY sls_prd_key
