"""Approximate queries: distinct counts, quantiles and heavy hitters from sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import int_to_date, month_start
from strata.functions.text import fold
from strata.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from strata.queries.warehouse import Warehouse
from strata.sources.tables import read_input


def approx_distinct_customers_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct buying customers per country, with exact fact rows."""
    star = Warehouse(spark, sf_dir).star(customer_columns=("country",), product_columns=(), keys=True)
    return star.groupBy("country").agg(F.count(F.lit(1)).alias("sales_rows"),
                                       approx_distinct("customer_key").alias("est_customers"))


def approx_distinct_orders_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct orders per order month of the raw sales extract."""
    sales = read_input(spark, sf_dir, "crm_sales_details")
    month = month_start(int_to_date("sls_order_dt", on_invalid="null"))
    return sales.groupBy(month.alias("order_month")).agg(
        F.count(F.lit(1)).alias("sales_rows"), approx_distinct("sls_ord_num").alias("est_orders"))


def approx_sales_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of line sales amount per category."""
    star = Warehouse(spark, sf_dir).star(customer_columns=(), product_columns=("category",))
    q = (star.where(F.col("sales_amount").isNotNull()).groupBy("category")
         .agg(F.count(F.lit(1)).alias("n"), approx_quantiles("sales_amount", [0.5, 0.9]).alias("_q")))
    return q.select("category", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def approx_top_products(spark: SparkSession, sf_dir: str, min_share: float = 0.01) -> DataFrame:
    """Product numbers estimated to be on at least ``min_share`` of all order lines."""
    sales = read_input(spark, sf_dir, "crm_sales_details")
    hits = heavy_hitters(sales, fold("sls_prd_key"), min_share)
    return hits.select(F.col("key").alias("product"), "est_share")
