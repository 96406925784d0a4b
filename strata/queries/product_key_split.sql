SELECT prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS category_id, substr(prd_key, 7) AS product_number,
       count(*) AS versions,
       coalesce(upper(rtrim(replace(substr(prd_key, 1, 5), '-', '_'), ' ')) IN (SELECT upper(rtrim(id, ' ')) FROM erp_px_cat_g1v2), false) AS category_found
FROM crm_prd_info GROUP BY prd_key
