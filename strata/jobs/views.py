"""Gold objects as SQL views over the silver tables.

Each read of a view re-resolves the silver tables, so it always reflects their
current contents. Surrogate keys are computed inside the view without a
single-partition window: rows are cut into order-preserving buckets, a running
sum over the small table of bucket sizes gives each bucket's offset, and
``row_number`` runs per bucket. Customers are cut at quantiles of the customer id, so that
buckets are even whatever the ids are;
products on their start date and the first characters of the product number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.catalog import Catalog, publish_view

# Number of customer-id buckets; each bucket is numbered by one task.
CUSTOMER_BUCKETS = 128

GENDER_AS_WRITTEN = ("CASE WHEN ca.gen IS NOT NULL AND ci.cst_gndr <> ca.gen THEN ci.cst_gndr "
                     "ELSE coalesce(ca.gen, 'n/a') END")
GENDER_CORRECTED = ("CASE WHEN ci.cst_gndr IS NOT NULL AND ci.cst_gndr <> 'n/a' THEN ci.cst_gndr "
                    "WHEN ca.gen IS NOT NULL AND ca.gen <> 'n/a' THEN ca.gen ELSE 'n/a' END")

CUSTOMER_ORDER = ("customer_id, customer_number, first_name, last_name, country, marital_status, birth_date, "
                  "create_date, gender")
PRODUCT_ORDER = ("product_start_date, product_number, product_id, subcategory, category, maintenance, "
                 "product_name, category_id, product_line, product_cost")


def dim_customers_sql(silver: str, mode: str = "as_written", buckets: int = CUSTOMER_BUCKETS) -> str:
    shares = ", ".join(f"{i / buckets}D" for i in range(1, buckets))
    gender = GENDER_CORRECTED if mode == "corrected" else GENDER_AS_WRITTEN
    return f"""
WITH dim_rows AS (
  SELECT CAST(ci.cst_id AS BIGINT) AS customer_id, ci.cst_key AS customer_number,
         ci.cst_firstname AS first_name, ci.cst_lastname AS last_name, la.cntry AS country,
         ci.cst_marital_status AS marital_status, ca.bdate AS birth_date, ci.cst_create_date AS create_date,
         {gender} AS gender
  FROM {silver}.crm_cust_info ci
  LEFT JOIN {silver}.erp_cust_az12 ca ON upper(rtrim(ci.cst_key)) = upper(rtrim(ca.cid))
  LEFT JOIN {silver}.erp_loc_a101 la ON upper(rtrim(ci.cst_key)) = upper(rtrim(la.cid))
),
bounded AS (
  SELECT d.*, coalesce((SELECT percentile_approx(cst_id, array({shares})) FROM {silver}.crm_cust_info), array()) AS _bounds
  FROM dim_rows d
),
bucketed AS (
  SELECT b.*, size(filter(b._bounds, x -> x < b.customer_id)) AS _bucket FROM bounded b
),
sizes AS (SELECT _bucket, count(*) AS _rows FROM bucketed GROUP BY _bucket),
offsets AS (
  SELECT _bucket, sum(_rows) OVER (ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - _rows AS _offset
  FROM sizes
)
SELECT CAST(o._offset + row_number() OVER (PARTITION BY b._bucket ORDER BY {CUSTOMER_ORDER}) AS BIGINT) AS customer_key,
       {CUSTOMER_ORDER}
FROM bucketed b JOIN offsets o ON b._bucket = o._bucket
"""


def dim_products_sql(silver: str) -> str:
    return f"""
WITH dim_rows AS (
  SELECT CAST(pn.prd_id AS BIGINT) AS product_id, pn.prd_key AS product_number, pn.prd_nm AS product_name,
         pn.cat_id_2 AS category_id, pc.cat AS category, pc.subcat AS subcategory, pc.maintenance,
         pn.prd_line AS product_line, pn.prd_cost AS product_cost, pn.prd_start_dt AS product_start_date
  FROM {silver}.crm_prd_info pn
  LEFT JOIN {silver}.erp_px_cat_g1v2 pc ON upper(rtrim(pn.cat_id_2)) = upper(rtrim(pc.id))
  WHERE pn.prd_end_dt IS NULL
),
bucketed AS (
  SELECT *, named_struct('start', product_start_date, 'prefix', substr(product_number, 1, 3)) AS _bucket
  FROM dim_rows
),
sizes AS (SELECT _bucket, count(*) AS _rows FROM bucketed GROUP BY _bucket),
offsets AS (
  SELECT _bucket, sum(_rows) OVER (ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - _rows AS _offset
  FROM sizes
)
SELECT CAST(o._offset + row_number() OVER (PARTITION BY b._bucket ORDER BY {PRODUCT_ORDER}) AS BIGINT) AS product_key,
       product_id, product_number, product_name, category_id, category, subcategory, maintenance,
       product_line, product_cost, product_start_date
FROM bucketed b JOIN offsets o ON b._bucket <=> o._bucket
"""


def fact_sales_sql(silver: str, dim_customers: str, dim_products: str) -> str:
    cust_id = ("CASE WHEN sd.sls_cust_id IS NULL OR trim(sd.sls_cust_id) = '' THEN NULL "
               "WHEN try_cast(trim(sd.sls_cust_id) AS BIGINT) IS NULL "
               "THEN CAST(raise_error(concat('customer id is not an integer: ', sd.sls_cust_id)) AS BIGINT) "
               "ELSE try_cast(trim(sd.sls_cust_id) AS BIGINT) END")
    return f"""
SELECT sd.sls_ord_num AS order_number, pr.product_key, cu.customer_key,
       sd.sls_order_dt AS order_date, sd.sls_ship_dt AS shipping_date, sd.sls_due_dt AS due_date,
       sd.sls_sales AS sales_amount, sd.sls_quantity AS quantity, sd.sls_price AS price
FROM {silver}.crm_sales_details sd
LEFT JOIN {dim_products} pr ON upper(rtrim(sd.sls_prd_key)) = upper(rtrim(pr.product_number))
LEFT JOIN {dim_customers} cu ON {cust_id} = cu.customer_id
"""


VIEW_RESULT = T.StructType([T.StructField("view_name", T.StringType()), T.StructField("row_count", T.LongType())])


def register_gold_views(catalog: Catalog, mode: str = "as_written") -> dict[str, str]:
    """Register dim_customers, dim_products and fact_sales in the gold schema as views over the silver
    tables of ``catalog``; returns object name -> view name. They take the place of stored gold tables."""
    silver = catalog.schema("silver")
    names = {o: catalog.table("gold", o) for o in ("dim_customers", "dim_products", "fact_sales")}
    publish_view(catalog.spark, names["dim_customers"], dim_customers_sql(silver, mode))
    publish_view(catalog.spark, names["dim_products"], dim_products_sql(silver))
    publish_view(catalog.spark, names["fact_sales"],
                 fact_sales_sql(silver, names["dim_customers"], names["dim_products"]))
    return names


def view_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Row count of each view when read (one small job per view)."""
    rows = [(obj, spark.table(view).count()) for obj, view in names.items()]
    return spark.createDataFrame(rows, VIEW_RESULT)
