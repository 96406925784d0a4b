SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value, count(*) AS rows FROM crm_cust_info WHERE rtrim(cst_firstname, ' ') <> trim(cst_firstname, ' ') GROUP BY cst_firstname
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, cst_lastname AS value, count(*) AS rows FROM crm_cust_info WHERE rtrim(cst_lastname, ' ') <> trim(cst_lastname, ' ') GROUP BY cst_lastname
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, prd_key AS value, count(*) AS rows FROM crm_prd_info WHERE rtrim(prd_key, ' ') <> trim(prd_key, ' ') GROUP BY prd_key
