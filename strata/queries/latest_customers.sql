SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (SELECT *, row_number() OVER (
                  PARTITION BY cst_id
                  ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                           cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
      FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1
