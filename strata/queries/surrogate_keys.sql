SELECT order_number, CAST(row_number() OVER (ORDER BY order_number) AS BIGINT) AS order_key, lines
FROM (SELECT sls_ord_num AS order_number, count(*) AS lines FROM crm_sales_details GROUP BY sls_ord_num) o
