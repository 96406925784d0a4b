SELECT 'crm_cust_info' AS table_name, CAST(cst_id AS VARCHAR) AS key_value, count(*) AS count_num
FROM crm_cust_info GROUP BY cst_id HAVING cst_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'crm_prd_info', CAST(prd_id AS VARCHAR), count(*)
FROM crm_prd_info GROUP BY prd_id HAVING prd_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'erp_px_cat_g1v2', min(id), count(*)
FROM erp_px_cat_g1v2 GROUP BY upper(rtrim(id, ' ')) HAVING upper(rtrim(id, ' ')) IS NULL OR count(*) > 1
