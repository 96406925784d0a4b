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
)
SELECT * FROM pn
