"""Data-quality queries over the source tables and the published star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import as_of_literal
from strata.functions.ids import strip_prefix, strip_separator
from strata.functions.text import fold
from strata.operators import quality
from strata.operators.joins import missing_from
from strata.plans import findings, silver
from strata.plans.findings import tagged
from strata.queries.warehouse import AS_OF, Warehouse
from strata.sources.tables import read_input, read_inputs


def dq_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL or repeated primary keys of the customer, product and category extracts."""
    return findings.repeated_keys(read_inputs(spark, sf_dir, ("crm_cust_info", "crm_prd_info", "erp_px_cat_g1v2")))


def dq_whitespace(spark: SparkSession, sf_dir: str, trailing: bool = False) -> DataFrame:
    """Names and product keys with unwanted spaces, as the source comparison sees them."""
    return findings.unwanted_spaces(read_inputs(spark, sf_dir, ("crm_cust_info", "crm_prd_info")), trailing)


def dq_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct values of coded columns, raw or standardised, grouped as the sources compare them."""
    cust = read_input(spark, sf_dir, "crm_cust_info")
    cat = read_input(spark, sf_dir, "erp_px_cat_g1v2")
    locations = silver.clean_locations(read_input(spark, sf_dir, "erp_loc_a101"))
    sources = [
        ("cst_gndr", cust, "cst_gndr"),
        ("cst_marital_status", cust, "cst_marital_status"),
        ("prd_line", read_input(spark, sf_dir, "crm_prd_info"), "prd_line"),
        ("gen", read_input(spark, sf_dir, "erp_cust_az12"), "gen"),
        ("cntry", locations, "cntry"),
        ("subcat", cat, "subcat"),
        ("maintenance", cat, "maintenance"),
    ]
    out = None
    for domain, df, column in sources:
        part = tagged(quality.value_domain(df, column), domain=domain)
        out = part if out is None else out.unionByName(part)
    return out


def dq_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product versions whose source end date is before their start date."""
    return findings.inverted_versions(read_inputs(spark, sf_dir, ("crm_prd_info",)))


def dq_int_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Integer sales dates that are not positive or not eight characters long."""
    sales = read_input(spark, sf_dir, "crm_sales_details")
    out = None
    for column in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        part = tagged(quality.invalid_int_dates(sales, column), column_name=column)
        out = part if out is None else out.unionByName(part)
    return out


def dq_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct raw sales, quantity and price triples that break sales = quantity x price."""
    return findings.wrong_amounts(read_inputs(spark, sf_dir, ("crm_sales_details",)))


def dq_future_dates(spark: SparkSession, sf_dir: str, as_of=AS_OF) -> DataFrame:
    """ERP birth dates after the as-of date."""
    return quality.future_dates(read_input(spark, sf_dir, "erp_cust_az12"), "bdate", as_of_literal(as_of))


def dq_sales_orphans(spark: SparkSession, sf_dir: str, null_aware: bool = True) -> DataFrame:
    """Sales whose customer id or product number is unknown to the cleaned CRM tables
    (``NOT IN`` semantics with ``null_aware``)."""
    return findings.orphan_sales(read_input(spark, sf_dir, "crm_sales_details"),
                                 silver.clean_customers(read_input(spark, sf_dir, "crm_cust_info")),
                                 silver.clean_products(read_input(spark, sf_dir, "crm_prd_info")), null_aware)


def dq_erp_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalised ERP customer ids that match no CRM customer key."""
    return findings.orphan_ids(
        silver.clean_customers(read_input(spark, sf_dir, "crm_cust_info")),
        read_input(spark, sf_dir, "erp_cust_az12").select(strip_prefix("cid").alias("cid")),
        read_input(spark, sf_dir, "erp_loc_a101").select(strip_separator("cid").alias("cid")))


def dq_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Natural keys that occur more than once in the gold dimensions."""
    wh = Warehouse(spark, sf_dir)
    return findings.fanout({"dim_customers": wh.dim_customers, "dim_products": wh.dim_products})


def dq_orphan_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows that miss their customer or product dimension row."""
    wh = Warehouse(spark, sf_dir)
    return findings.orphan_facts({"fact_sales": wh.fact_sales, "dim_customers": wh.dim_customers,
                                  "dim_products": wh.dim_products})


def dq_repeated_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines delivered more than once, identical in every column."""
    return quality.repeated_rows(read_input(spark, sf_dir, "crm_sales_details"))


def dq_customer_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """CRM customers that neither ERP extract knows, counted per year in which they were created."""
    customers = silver.clean_customers(read_input(spark, sf_dir, "crm_cust_info"))
    known = (silver.clean_demographics(read_input(spark, sf_dir, "erp_cust_az12"), AS_OF).select("cid")
             .unionByName(silver.clean_locations(read_input(spark, sf_dir, "erp_loc_a101")).select("cid")))
    missing = missing_from(customers, known, fold("cst_key"), fold("cid"), null_aware=False)
    return missing.groupBy(F.year("cst_create_date").alias("create_year")).agg(F.count(F.lit(1)).alias("customers"))


def sales_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and amounts of sales per order year in bronze, silver and gold, with what changed between them.

    Cleaning keeps every line, so bronze and silver are compared line by line in one pass.
    """
    wh = Warehouse(spark, sf_dir)
    lines = silver.clean_sales(wh.bronze["crm_sales_details"].withColumn("_raw", F.col("sls_sales")), keep=("_raw",))

    def amount(c: str):
        return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).cast("bigint")

    stored = lines.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("silver_rows"), amount("_raw").alias("bronze_amount"),
        amount("sls_sales").alias("silver_amount"),
        F.count(F.when(~F.col("_raw").eqNullSafe(F.col("sls_sales")), F.lit(1))).alias("repaired_rows"))
    gold = wh.fact_sales.groupBy(F.year("order_date").alias("_year")).agg(
        F.count(F.lit(1)).alias("gold_rows"), amount("sales_amount").alias("gold_amount"),
        F.count(F.when(F.col("product_key").isNull() | F.col("customer_key").isNull(),
                       F.lit(1))).alias("unmatched_rows"))
    joined = stored.join(gold, F.col("order_year").eqNullSafe(F.col("_year")))
    return joined.select("order_year", F.col("silver_rows").alias("bronze_rows"), "silver_rows", "gold_rows",
                         "bronze_amount",
                         "silver_amount", "gold_amount", "repaired_rows",
                         (F.col("gold_rows") - F.col("silver_rows")).alias("fanout_rows"), "unmatched_rows")
