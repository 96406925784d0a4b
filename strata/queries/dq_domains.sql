WITH la AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN cntry IS NULL OR upper(trim(cntry, ' ')) = '' THEN 'n/a'
              WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              ELSE trim(cntry, ' ') END AS cntry
  FROM erp_loc_a101
)
SELECT 'cst_gndr' AS domain, min(cst_gndr) AS value, count(*) AS rows FROM crm_cust_info GROUP BY upper(rtrim(cst_gndr, ' '))
UNION ALL
SELECT 'cst_marital_status' AS domain, min(cst_marital_status) AS value, count(*) AS rows FROM crm_cust_info GROUP BY upper(rtrim(cst_marital_status, ' '))
UNION ALL
SELECT 'prd_line' AS domain, min(prd_line) AS value, count(*) AS rows FROM crm_prd_info GROUP BY upper(rtrim(prd_line, ' '))
UNION ALL
SELECT 'gen' AS domain, min(gen) AS value, count(*) AS rows FROM erp_cust_az12 GROUP BY upper(rtrim(gen, ' '))
UNION ALL
SELECT 'cntry' AS domain, min(cntry) AS value, count(*) AS rows FROM la GROUP BY upper(rtrim(cntry, ' '))
UNION ALL
SELECT 'subcat' AS domain, min(subcat) AS value, count(*) AS rows FROM erp_px_cat_g1v2 GROUP BY upper(rtrim(subcat, ' '))
UNION ALL
SELECT 'maintenance' AS domain, min(maintenance) AS value, count(*) AS rows FROM erp_px_cat_g1v2 GROUP BY upper(rtrim(maintenance, ' '))
