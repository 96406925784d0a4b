SELECT 'sls_order_dt' AS column_name, sls_order_dt AS raw_value, count(*) AS rows, CASE WHEN sls_order_dt IS NULL OR sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL ELSE CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS as_date FROM crm_sales_details GROUP BY sls_order_dt
UNION ALL
SELECT 'sls_ship_dt' AS column_name, sls_ship_dt AS raw_value, count(*) AS rows, CASE WHEN sls_ship_dt IS NULL OR sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL ELSE CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS as_date FROM crm_sales_details GROUP BY sls_ship_dt
UNION ALL
SELECT 'sls_due_dt' AS column_name, sls_due_dt AS raw_value, count(*) AS rows, CASE WHEN sls_due_dt IS NULL OR sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL ELSE CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS as_date FROM crm_sales_details GROUP BY sls_due_dt
