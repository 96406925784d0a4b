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
ca AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
         CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
),
la AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN cntry IS NULL OR upper(trim(cntry, ' ')) = '' THEN 'n/a'
              WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              ELSE trim(cntry, ' ') END AS cntry
  FROM erp_loc_a101
),
cu_rows AS (
  SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number, ci.cst_firstname AS first_name,
         ci.cst_lastname AS last_name, la.cntry AS country, ci.cst_marital_status AS marital_status,
         ca.bdate AS birth_date, ci.cst_create_date AS create_date,
         CASE WHEN ca.gen IS NOT NULL AND ci.cst_gndr <> ca.gen THEN ci.cst_gndr ELSE coalesce(ca.gen, 'n/a') END AS gender
  FROM ci
  LEFT JOIN ca ON upper(rtrim(ci.cst_key, ' ')) = upper(rtrim(ca.cid, ' '))
  LEFT JOIN la ON upper(rtrim(ci.cst_key, ' ')) = upper(rtrim(la.cid, ' '))
),
cu AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                                 last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
                                 birth_date NULLS FIRST, create_date NULLS FIRST, gender NULLS FIRST) AS BIGINT) AS customer_key,
         customer_id, customer_number, first_name, last_name, country, marital_status, birth_date, create_date, gender
  FROM cu_rows
)
SELECT * FROM cu
