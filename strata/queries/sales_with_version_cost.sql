WITH pn AS (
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
l AS (
  SELECT row_number() OVER () AS rid, upper(rtrim(sls_prd_key, ' ')) AS k, sls_order_dt AS d, sls_price AS units, sls_sales AS s
  FROM sd WHERE sls_order_dt IS NOT NULL
),
c AS (
  SELECT l.*, pn.prd_key AS number, pn.prd_cost,
         row_number() OVER (PARTITION BY l.rid ORDER BY pn.prd_start_dt DESC NULLS LAST, pn.prd_id DESC NULLS LAST) AS pick
  FROM l LEFT JOIN pn ON upper(rtrim(pn.prd_key, ' ')) = l.k AND pn.prd_start_dt <= l.d
                     AND (pn.prd_end_dt IS NULL OR pn.prd_end_dt >= l.d)
)
SELECT coalesce(number, k) AS product_number, CAST(year(d) AS INTEGER) AS order_year,
       count(*) AS sales_rows, count(number) AS matched_rows,
       CAST(coalesce(sum(s), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(CASE WHEN number IS NOT NULL THEN CAST(prd_cost AS BIGINT) * units END), 0) AS BIGINT) AS cost,
       CAST(coalesce(sum(CASE WHEN number IS NOT NULL THEN s END), 0)
            - coalesce(sum(CASE WHEN number IS NOT NULL THEN CAST(prd_cost AS BIGINT) * units END), 0) AS BIGINT) AS margin
FROM c WHERE pick = 1 GROUP BY 1, 2
