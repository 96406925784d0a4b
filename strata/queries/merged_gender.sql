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
ca AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
         CASE upper(trim(gen, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'FEMALE' THEN 'Female' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
)
SELECT crm_gender, erp_gender, matched, rows,
       CASE WHEN erp_gender IS NOT NULL AND crm_gender <> erp_gender THEN crm_gender ELSE coalesce(erp_gender, 'n/a') END AS as_written,
       CASE WHEN crm_gender IS NOT NULL AND crm_gender <> 'n/a' THEN crm_gender
            WHEN erp_gender IS NOT NULL AND erp_gender <> 'n/a' THEN erp_gender ELSE 'n/a' END AS corrected
FROM (SELECT ci.cst_gndr AS crm_gender, m.gen AS erp_gender, coalesce(m.hit, false) AS matched, count(*) AS rows
      FROM ci LEFT JOIN (SELECT cid, gen, true AS hit FROM ca) m ON upper(rtrim(ci.cst_key, ' ')) = upper(rtrim(m.cid, ' '))
      GROUP BY ALL) g
