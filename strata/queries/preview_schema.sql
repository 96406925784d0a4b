SELECT * FROM crm_sales_details LIMIT 0
