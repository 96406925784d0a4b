WITH pc AS (SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2)
SELECT * FROM pc
