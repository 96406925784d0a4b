"""Report queries over the gold star schema and over cleaned sales and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.dates import as_of_literal
from strata.jobs.changes import merge_sales_changes, read_order_lines
from strata.jobs.ingest import loaded_rows
from strata.jobs.net_sales import apply_changes, load_sales, read_net_sales
from strata.plans import customers as cust
from strata.plans import products as prod
from strata.plans import reports
from strata.plans import silver
from strata.plans.recommend import recommend_products
from strata.queries.warehouse import AS_OF, Warehouse
from strata.session import scratch_dir
from strata.sources.tables import read_input


def _star(spark: SparkSession, sf_dir: str, customer_columns=("country", "birth_date"),
          product_columns=("category",), keys: bool = False) -> DataFrame:
    return Warehouse(spark, sf_dir).star(customer_columns=customer_columns, product_columns=product_columns,
                                         keys=keys)


def monthly_sales_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly orders, order lines and sales amount per product category."""
    return reports.monthly_sales_by_category(_star(spark, sf_dir, customer_columns=()))


def top_products_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best-selling current products by sales amount within each category."""
    wh = Warehouse(spark, sf_dir)
    return reports.top_products_by_category(wh.fact_sales, wh.dim_products)


def revenue_by_country_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales amount, order lines and customers per customer country and order year."""
    return reports.revenue_by_country_year(_star(spark, sf_dir, customer_columns=("country",), product_columns=(),
                                                 keys=True))


def sales_by_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales amount by customer age band at the time of the order."""
    return reports.sales_by_age_band(_star(spark, sf_dir, customer_columns=("birth_date",), product_columns=(),
                                           keys=True))


def shipping_lead_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shipping lead time and late shipments per product category and order year."""
    return reports.shipping_lead_times(_star(spark, sf_dir, customer_columns=()))


def category_share_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each product category's share of every country's sales amount."""
    return reports.category_share_by_country(_star(spark, sf_dir, customer_columns=("country",)))


def rolling_category_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly sales per category with a rolling three-month total."""
    return reports.rolling_category_sales(_star(spark, sf_dir, customer_columns=()))


def yoy_category_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Year-over-year growth of sales amount per product category."""
    return reports.yoy_category_growth(_star(spark, sf_dir, customer_columns=()))


def _customer_sales(spark: SparkSession, sf_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    sales = silver.clean_sales(read_input(spark, sf_dir, "crm_sales_details"))
    customers = silver.clean_customers(read_input(spark, sf_dir, "crm_cust_info"))
    return cust.customer_sales(sales, customers, keep)


def customer_sales_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One summary row per customer with orders, order lines, amount and first and last order dates."""
    return cust.sales_summary(_customer_sales(spark, sf_dir))


def customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every customer who bought."""
    return cust.rfm_scores(cust.rfm_values(_customer_sales(spark, sf_dir), as_of_literal(AS_OF)))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly retention of customer cohorts by the month of each customer's first order."""
    return cust.cohort_retention(_customer_sales(spark, sf_dir))


def order_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typical and longest gap in days between a customer's consecutive order dates."""
    return cust.order_gaps(_customer_sales(spark, sf_dir))


def dormant_customers(spark: SparkSession, sf_dir: str, window_days: int = 365) -> DataFrame:
    """Customers who bought before but placed no order in the year before the as-of date."""
    return cust.dormant_customers(_customer_sales(spark, sf_dir), as_of_literal(AS_OF), window_days)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four customer segments by standardised recency, frequency and monetary value (k-means)."""
    values = cust.rfm_values(_customer_sales(spark, sf_dir), as_of_literal(AS_OF))
    points = cust.standardize(values, ["recency_days", "frequency", "monetary"])
    return cust.kmeans_segments(points, k=4)


def product_pairs(spark: SparkSession, sf_dir: str, min_orders: int = 20) -> DataFrame:
    """Pairs of products bought together in the same order, with how many orders contain both."""
    return prod.product_pairs(read_input(spark, sf_dir, "crm_sales_details"), min_orders)


def sales_with_version_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue, cost and margin per product and year, costed at the version valid on the order date."""
    sales = silver.clean_sales(read_input(spark, sf_dir, "crm_sales_details"))
    products = silver.clean_products(read_input(spark, sf_dir, "crm_prd_info"))
    return prod.sales_with_version_cost(sales, products)


def product_line_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn product lines from product names and predict the line of every current product."""
    return prod.product_line_inference(Warehouse(spark, sf_dir).dim_products)


def sales_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the next six months of sales amount per product category."""
    return prod.sales_forecast(_star(spark, sf_dir, customer_columns=()))


def sales_changes_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order lines that remain after merging the change feed into an empty table."""
    path = f"{scratch_dir(spark, 'order-lines')}/lines"
    merge_sales_changes(read_input(spark, sf_dir, "crm_sales_changes"), path)
    return read_order_lines(spark, path)


def sales_returns_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Returned order lines, units and amount per product category and month."""
    sales = silver.clean_sales(read_input(spark, sf_dir, "crm_sales_details"))
    later = sales_changes_merge(spark, sf_dir)
    columns = ["sls_prd_key", "sls_order_dt", "sls_sales", "sls_price"]
    return prod.sales_returns(sales.select(*columns).unionByName(later.select(*columns)),
                              Warehouse(spark, sf_dir).dim_products)


def sales_net_of_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales per category and month less their returns, from totals that the change feed brought up to date."""
    path = scratch_dir(spark, "net-sales")
    load_sales(silver.clean_sales(read_input(spark, sf_dir, "crm_sales_details")), path)
    apply_changes(read_input(spark, sf_dir, "crm_sales_changes"), path)
    return read_net_sales(spark, path, Warehouse(spark, sf_dir).dim_products)


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of the customers' details, from the extract and the delivered customer file."""
    extract = read_input(spark, sf_dir, "crm_cust_info")
    delivered = loaded_rows(read_input(spark, sf_dir, "extract_lines"), "crm/cust_info.csv")
    return cust.customer_history(extract.unionByName(delivered.select(*extract.columns)))


def repurchase_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every past buyer is to order again in the next half year."""
    return cust.repurchase_prediction(_customer_sales(spark, sf_dir))


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten products for every past buyer that they haven't bought yet."""
    return recommend_products(_customer_sales(spark, sf_dir, keep=("sls_prd_key",)))
