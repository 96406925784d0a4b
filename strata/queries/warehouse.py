"""Queries over the warehouse layers: silver tables, gold dimensions and fact, the star.

Silver queries run the real load step: they clean the bronze table and write it
into a fresh silver table by full refresh, then read it back by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.schemas import SILVER_SCHEMAS
from strata.session import run_suffix, scratch_dir
from strata.sources.catalog import Catalog, create_table, full_refresh
from strata.sources.tables import read_input, read_inputs

AS_OF = dt.datetime(2025, 1, 1)


def scratch_catalog(spark: SparkSession, label: str = "warehouse") -> Catalog:
    """A new warehouse with unique schema names in a fresh folder of the shared checkpoint area."""
    catalog = Catalog(spark, scratch_dir(spark, label), prefix=f"{label}_{run_suffix()}_")
    catalog.create_schemas()
    return catalog


def _load_silver_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    catalog = scratch_catalog(spark, "silver")
    qualified = create_table(catalog, "silver", name, SILVER_SCHEMAS[name])
    full_refresh(df, qualified)
    return spark.table(qualified)


def silver_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean CRM customers (newest row per id, trimmed names, codes as words)."""
    return _load_silver_table(spark, "crm_cust_info",
                              silver.clean_customers(read_input(spark, sf_dir, "crm_cust_info")))


def silver_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean CRM product versions (split keys, lines as words, rebuilt end dates)."""
    return _load_silver_table(spark, "crm_prd_info",
                              silver.clean_products(read_input(spark, sf_dir, "crm_prd_info")))


def silver_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean CRM order lines as the published warehouse stores them (price and quantity swapped)."""
    return _load_silver_table(spark, "crm_sales_details",
                              silver.clean_sales(read_input(spark, sf_dir, "crm_sales_details")))


def silver_sales_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean CRM order lines with price and quantity in their own columns and zero prices repaired."""
    return _load_silver_table(spark, "crm_sales_details",
                              silver.clean_sales(read_input(spark, sf_dir, "crm_sales_details"), mode="corrected"))


def silver_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean ERP demographics (NAS prefix removed, future birth dates blanked, genders mapped)."""
    return _load_silver_table(spark, "erp_cust_az12",
                              silver.clean_demographics(read_input(spark, sf_dir, "erp_cust_az12"), AS_OF))


def silver_demographics_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean ERP demographics, also mapping spelled-out genders."""
    return _load_silver_table(spark, "erp_cust_az12",
                              silver.clean_demographics(read_input(spark, sf_dir, "erp_cust_az12"), AS_OF,
                                                        mode="corrected"))


def silver_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean ERP locations (dashes removed from ids, countries standardised)."""
    return _load_silver_table(spark, "erp_loc_a101",
                              silver.clean_locations(read_input(spark, sf_dir, "erp_loc_a101")))


def silver_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the ERP category lookup into silver with the load stamp."""
    return _load_silver_table(spark, "erp_px_cat_g1v2",
                              silver.clean_categories(read_input(spark, sf_dir, "erp_px_cat_g1v2")))


class Warehouse:
    """Silver and gold DataFrames of one source folder, built once and reused.

    Gold dimensions are materialised (checkpointed) when their keys are
    assigned, so every query over this object sees one consistent set of keys.
    """

    def __init__(self, spark: SparkSession, sf_dir: str, mode: str = "as_written", as_of=AS_OF):
        self.spark, self.sf_dir, self.mode, self.as_of = spark, sf_dir, mode, as_of
        self.bronze = read_inputs(spark, sf_dir)
        self.silver = silver.build_silver(self.bronze, as_of=as_of, mode=mode)
        self._dim_customers = self._dim_products = self._fact = None

    @property
    def dim_customers(self) -> DataFrame:
        if self._dim_customers is None:
            s = self.silver
            self._dim_customers = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"],
                                                     s["erp_loc_a101"], mode=self.mode)
        return self._dim_customers

    @property
    def dim_products(self) -> DataFrame:
        if self._dim_products is None:
            s = self.silver
            self._dim_products = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
        return self._dim_products

    @property
    def fact_sales(self) -> DataFrame:
        if self._fact is None:
            self._fact = gold.fact_sales(self.silver["crm_sales_details"], self.dim_products,
                                         self.dim_customers, mode=self.mode)
        return self._fact

    def star(self, customer_columns=("country", "birth_date"),
             product_columns=("category", "category_id", "subcategory", "product_number",
                              "product_name"), keys: bool = False) -> DataFrame:
        """Fact rows with the requested dimension attributes, and surrogate keys if asked for."""
        s = self.silver
        customers = self.dim_customers if keys else gold.customer_rows(
            s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], mode=self.mode)
        products = self.dim_products if keys else gold.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"])
        return gold.star(s["crm_sales_details"], customers, products, mode=self.mode,
                         customer_columns=customer_columns, product_columns=product_columns)


def gold_dim_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer dimension as published (as_written mode)."""
    return Warehouse(spark, sf_dir).dim_customers


def gold_dim_customers_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer dimension in corrected mode (ERP gender fills gaps)."""
    return Warehouse(spark, sf_dir, mode="corrected").dim_customers


def gold_dim_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product dimension: current product versions with categories."""
    return Warehouse(spark, sf_dir).dim_products


def gold_fact_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales fact as published (as_written mode)."""
    return Warehouse(spark, sf_dir).fact_sales


def gold_fact_sales_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales fact in corrected mode."""
    return Warehouse(spark, sf_dir, mode="corrected").fact_sales


def sales_by_country_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagship report: fact rows and sales amount per customer country and product category."""
    rows = Warehouse(spark, sf_dir).star(customer_columns=("country",), product_columns=("category",))
    return rows.groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum(F.col("sales_amount").cast("bigint")).alias("sales_amount"))
