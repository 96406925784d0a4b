SELECT cntry AS raw_country, count(*) AS rows,
       CASE WHEN cntry IS NULL OR upper(trim(cntry, ' ')) = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS country
FROM erp_loc_a101 GROUP BY cntry
