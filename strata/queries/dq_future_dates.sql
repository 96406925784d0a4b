SELECT * FROM erp_cust_az12 WHERE bdate > DATE '2025-01-01'
