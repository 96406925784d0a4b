"""Exploration and mapping queries: how raw values turn into clean ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.amounts import repair_price, repair_sales
from strata.functions.codes import (map_codes, merge_gender_as_written, merge_gender_corrected,
                                    standardize_country)
from strata.functions.dates import int_to_date
from strata.functions.ids import category_of_key, number_of_key, strip_prefix, strip_separator
from strata.functions.text import fold
from strata.operators.cleaning import preview
from strata.operators.joins import lookup_join
from strata.operators.keys import add_gap_free_key
from strata.operators.windows import keep_latest, number_versions
from strata.plans import silver
from strata.queries.warehouse import AS_OF
from strata.schemas import GENDER, MARITAL_STATUS, PRODUCT_LINE
from strata.sources.tables import read_input


def _count_by(df: DataFrame, *cols) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


def customer_lookup(spark: SparkSession, sf_dir: str, customer_id: int | None = 11000) -> DataFrame:
    """Every raw CRM row of one customer id (a NULL id matches nothing)."""
    cust = read_input(spark, sf_dir, "crm_cust_info")
    return cust.where(F.col("cst_id") == F.lit(customer_id).cast("bigint"))


def preview_rows(spark: SparkSession, sf_dir: str, n: int = 1000) -> DataFrame:
    """Any ``n`` rows of the sales extract, with no order (a quick look, not a sample)."""
    return preview(read_input(spark, sf_dir, "crm_sales_details"), n)


def preview_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sales extract's columns and types, with no rows."""
    return preview(read_input(spark, sf_dir, "crm_sales_details"), 0)


def code_mappings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every raw code of the four coded columns maps to its descriptive value."""
    cust = read_input(spark, sf_dir, "crm_cust_info")
    sources = [
        ("cst_marital_status", cust, MARITAL_STATUS, False),
        ("cst_gndr", cust, GENDER, False),
        ("prd_line", read_input(spark, sf_dir, "crm_prd_info"), PRODUCT_LINE, True),
        ("gen", read_input(spark, sf_dir, "erp_cust_az12"), GENDER, True),
    ]
    out = None
    for column, df, mapping, trim in sources:
        part = (_count_by(df, F.col(column).alias("raw_value"))
                .select(F.lit(column).alias("column_name"), "raw_value", "rows",
                        map_codes("raw_value", mapping, trim=trim).alias("mapped")))
        out = part if out is None else out.unionByName(part)
    return out


def country_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw country spelling with its row count and standard country name."""
    loc = read_input(spark, sf_dir, "erp_loc_a101")
    return (_count_by(loc, F.col("cntry").alias("raw_country"))
            .select("raw_country", "rows", standardize_country("raw_country").alias("country")))


def erp_id_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ERP customer ids normalised to CRM business keys, and whether each matches a customer."""
    keys = (silver.clean_customers(read_input(spark, sf_dir, "crm_cust_info"))
            .select(fold("cst_key").alias("_key")).where(F.col("_key").isNotNull()).distinct()
            .withColumn("_found", F.lit(True)))
    sources = [
        ("demographics", read_input(spark, sf_dir, "erp_cust_az12"), strip_prefix),
        ("locations", read_input(spark, sf_dir, "erp_loc_a101"), strip_separator),
    ]
    out = None
    for source, df, normalise in sources:
        ids = (_count_by(df, F.col("cid").alias("raw_cid"))
               .select(F.lit(source).alias("source"), "raw_cid", normalise("raw_cid").alias("clean_cid"), "rows"))
        part = (lookup_join(ids, keys, fold("clean_cid"), F.col("_key"))
                .select("source", "raw_cid", "clean_cid", "rows",
                        F.coalesce(F.col("_found"), F.lit(False)).alias("matched")))
        out = part if out is None else out.unionByName(part)
    return out


def product_key_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each raw product key split into category id and product number, flagging
    categories missing from the lookup."""
    keys = (_count_by(read_input(spark, sf_dir, "crm_prd_info"), F.col("prd_key"))
            .withColumnRenamed("rows", "versions"))
    ids = (read_input(spark, sf_dir, "erp_px_cat_g1v2").select(fold("id").alias("_id"))
           .distinct().withColumn("_found", F.lit(True)))
    split = keys.select("prd_key", category_of_key("prd_key").alias("category_id"),
                        number_of_key("prd_key").alias("product_number"), "versions")
    return (lookup_join(split, ids, fold("category_id"), F.col("_id"))
            .select("prd_key", "category_id", "product_number", "versions",
                    F.coalesce(F.col("_found"), F.lit(False)).alias("category_found")))


def merged_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How CRM and ERP genders combine into the dimension gender, both rules side by side."""
    customers = silver.clean_customers(read_input(spark, sf_dir, "crm_cust_info")).select("cst_key", "cst_gndr")
    demo = (silver.clean_demographics(read_input(spark, sf_dir, "erp_cust_az12"), AS_OF, mode="corrected")
            .select(F.col("cid").alias("_cid"), F.col("gen").alias("_gen"), F.lit(True).alias("_matched")))
    joined = lookup_join(customers, demo, fold("cst_key"), fold("_cid"))
    combos = (joined.groupBy(F.col("cst_gndr").alias("crm_gender"), F.col("_gen").alias("erp_gender"),
                             F.coalesce(F.col("_matched"), F.lit(False)).alias("matched"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return combos.select("crm_gender", "erp_gender", "matched", "rows",
                         merge_gender_as_written("crm_gender", "erp_gender").alias("as_written"),
                         merge_gender_corrected("crm_gender", "erp_gender").alias("corrected"))


def sales_dates(spark: SparkSession, sf_dir: str, on_invalid: str = "error") -> DataFrame:
    """Each distinct raw integer date per column with its row count and converted date."""
    sales = read_input(spark, sf_dir, "crm_sales_details")
    out = None
    for column in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        part = (_count_by(sales, F.col(column).alias("raw_value"))
                .select(F.lit(column).alias("column_name"), "raw_value", "rows",
                        int_to_date("raw_value", on_invalid).alias("as_date")))
        out = part if out is None else out.unionByName(part)
    return out


def sales_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct raw sales, quantity and price triple with its repaired price and sales."""
    sales = read_input(spark, sf_dir, "crm_sales_details")
    triples = _count_by(sales, F.col("sls_sales").alias("sales"), F.col("sls_quantity").alias("quantity"),
                        F.col("sls_price").alias("price"))
    return triples.select("sales", "quantity", "price", "rows",
                          repair_price("sales", "quantity", "price").cast("int").alias("new_price"),
                          repair_sales("sales", "quantity", "price").cast("int").alias("new_sales"))


def latest_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest raw row per CRM customer id, rows without an id dropped."""
    return keep_latest(read_input(spark, sf_dir, "crm_cust_info"), "cst_id", "cst_create_date")


def product_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product version history: each version valid until the day before the next one starts."""
    return version_history(read_input(spark, sf_dir, "crm_prd_info"))


def version_history(products: DataFrame) -> DataFrame:
    """Version rows of raw product versions (keys compared ignoring trailing spaces and case)."""
    numbered = number_versions(products, fold("prd_key"), "prd_start_dt", ["prd_id"])
    return numbered.select("prd_id", "prd_key", F.col("version_no").cast("int").alias("version_no"),
                           F.col("prd_start_dt").cast("date").alias("valid_from"), "valid_to", "is_current")


def surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A gap-free key for every distinct order number, in order-number order."""
    orders = (read_input(spark, sf_dir, "crm_sales_details")
              .groupBy(F.col("sls_ord_num").alias("order_number")).agg(F.count(F.lit(1)).alias("lines")))
    return add_gap_free_key(orders, "order_key", ["order_number"]).select("order_number", "order_key", "lines")
