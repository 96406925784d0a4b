WITH b AS (
  SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details WHERE sls_prd_key IS NOT NULL
)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
GROUP BY 1, 2 HAVING count(*) >= 20
