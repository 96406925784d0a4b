SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value, count(*) AS rows FROM crm_sales_details WHERE sls_order_dt IS NOT NULL AND (sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8) GROUP BY sls_order_dt
UNION ALL
SELECT 'sls_ship_dt' AS column_name, sls_ship_dt AS value, count(*) AS rows FROM crm_sales_details WHERE sls_ship_dt IS NOT NULL AND (sls_ship_dt <= 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8) GROUP BY sls_ship_dt
UNION ALL
SELECT 'sls_due_dt' AS column_name, sls_due_dt AS value, count(*) AS rows FROM crm_sales_details WHERE sls_due_dt IS NOT NULL AND (sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8) GROUP BY sls_due_dt
