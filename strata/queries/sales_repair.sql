SELECT sales, quantity, price, rows,
       CAST(CASE WHEN price IS NULL OR price <= 0 THEN CASE WHEN quantity <> 0 THEN sales // quantity END ELSE price END AS INTEGER) AS new_price,
       CAST(CASE WHEN sales IS NULL OR sales <= 0 OR sales <> abs(price) * quantity THEN abs(price) * quantity ELSE sales END AS INTEGER) AS new_sales
FROM (SELECT sls_sales AS sales, sls_quantity AS quantity, sls_price AS price, count(*) AS rows
      FROM crm_sales_details GROUP BY ALL) t
