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
sd AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN sls_order_dt IS NULL OR sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL ELSE CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN sls_ship_dt IS NULL OR sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL ELSE CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN sls_due_dt IS NULL OR sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL ELSE CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
         CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> abs(sls_price) * sls_quantity THEN abs(sls_price) * sls_quantity ELSE sls_sales END AS INTEGER) AS sls_sales,
         CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN CASE WHEN sls_quantity <> 0 THEN sls_sales // sls_quantity END ELSE sls_price END AS INTEGER) AS sls_quantity,
         CAST(sls_quantity AS INTEGER) AS sls_price
  FROM crm_sales_details
),
cs AS (
  SELECT ci.cst_id AS customer_id, ci.cst_key AS customer_number, sd.sls_ord_num AS order_number,
         sd.sls_order_dt AS order_date, sd.sls_sales AS amount
  FROM sd JOIN ci ON (CASE WHEN trim(sd.sls_cust_id, ' ') = '' THEN NULL
                           ELSE TRY_CAST(trim(sd.sls_cust_id, ' ') AS BIGINT) END) = ci.cst_id
),
mo AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM cs WHERE order_date IS NOT NULL
),
co AS (SELECT customer_id, min(order_month) AS cohort_month FROM mo GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort_month,
       CAST((year(mo.order_month) * 12 + month(mo.order_month)) - (year(co.cohort_month) * 12 + month(co.cohort_month)) AS INTEGER) AS months_since,
       sz.cohort_size, count(*) AS active_customers, count(*) / sz.cohort_size AS retention
FROM mo JOIN co USING (customer_id) JOIN sz USING (cohort_month)
GROUP BY co.cohort_month, months_since, sz.cohort_size
