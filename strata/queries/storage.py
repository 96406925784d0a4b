"""Storage and job queries: layer tables, appends and refreshes, the layer loads
with their audit, gold publication and views, the whole refresh, and the
partitioned sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.jobs import daily, deliveries, erasure, gate, incremental, loads, refresh, views
from strata.jobs.audit import Audit
from strata.plans import silver
from strata.queries.warehouse import AS_OF, scratch_catalog
from strata.schemas import DELIVERY_FILES, INPUT_TABLES, SILVER_SCHEMAS
from strata.session import reliable_checkpoint, scratch_dir
from strata.sources.catalog import append, create_layers as make_layers, create_table, layer_columns
from strata.sources.tables import read_input, read_inputs

CUSTOMER_COLUMNS = [f for f in SILVER_SCHEMAS["crm_cust_info"] if f.name != "dwh_create_date"]


def create_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the three layer schemas and the twelve typed, empty tables (twice, to
    show that rerunning drops and recreates them), then list their columns."""
    catalog = scratch_catalog(spark, "layers")
    bronze = {name: _nullable(read_input(spark, sf_dir, name).schema) for name in INPUT_TABLES}
    make_layers(catalog, bronze=bronze)
    make_layers(catalog, bronze=bronze)
    return layer_columns(catalog)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])


def append_load(spark: SparkSession, sf_dir: str, runs: int = 2) -> DataFrame:
    """Append the silver customers ``runs`` times to an empty table by position."""
    catalog = scratch_catalog(spark, "append")
    table = create_table(catalog, "silver", "customers_copy", T.StructType(CUSTOMER_COLUMNS))
    rows = silver.clean_customers(read_input(spark, sf_dir, "crm_cust_info")).drop("dwh_create_date")
    rows = reliable_checkpoint(rows)
    for _ in range(runs):
        append(rows, table)
    return spark.table(table)


def _bronze_catalog(spark: SparkSession, sf_dir: str, label: str):
    catalog = scratch_catalog(spark, label)
    loads.load_bronze_frames(catalog, read_inputs(spark, sf_dir))
    return catalog


def silver_load(spark: SparkSession, sf_dir: str, mode: str = "as_written") -> DataFrame:
    """Rebuild the six silver tables from bronze; rows written per table."""
    catalog = _bronze_catalog(spark, sf_dir, "silverload")
    return loads.load_silver(catalog, as_of=AS_OF, mode=mode)


def load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit rows of one silver load: one per table and one for the batch."""
    catalog = _bronze_catalog(spark, sf_dir, "audit")
    audit = Audit(catalog)
    loads.load_silver(catalog, as_of=AS_OF, audit=audit)
    return audit.rows()


def gold_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the gold star schema as stored tables; row count per object."""
    catalog = _bronze_catalog(spark, sf_dir, "gold")
    loads.load_silver(catalog, as_of=AS_OF)
    return loads.publish_gold(catalog)


def quality_gate(spark: SparkSession, sf_dir: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Check the silver tables and a new star, and publish it only if all findings stay within ``limits``."""
    catalog = _bronze_catalog(spark, sf_dir, "gate")
    loads.load_silver(catalog, as_of=AS_OF)
    return gate.publish_if_good(catalog, limits, as_of=AS_OF)


def gold_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the gold objects as views over silver; row count per view when read."""
    catalog = _bronze_catalog(spark, sf_dir, "views")
    loads.load_silver(catalog, as_of=AS_OF)
    names = views.register_gold_views(catalog)
    return views.view_counts(spark, names)


def delivery_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The customer dimension after a delivery of customer files; customers known before keep their keys."""
    catalog = scratch_catalog(spark, "deliver")
    loads.load_bronze_frames(catalog, read_inputs(spark, sf_dir, DELIVERY_FILES.values()))
    loads.load_silver(catalog, as_of=AS_OF, tables=DELIVERY_FILES.values())
    deliveries.publish_customers(catalog)
    return deliveries.deliver_customers(catalog, read_input(spark, sf_dir, "extract_lines"), as_of=AS_OF)


def daily_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sales fact after a day's customer files and order-line changes were carried into the published star."""
    catalog = _bronze_catalog(spark, sf_dir, "daily")
    loads.load_silver(catalog, as_of=AS_OF)
    daily.publish_star(catalog)
    return daily.update_star(catalog, read_input(spark, sf_dir, "extract_lines"),
                             read_input(spark, sf_dir, "crm_sales_changes"), as_of=AS_OF)["fact_sales"]


def customer_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The customer dimension after names and birth dates of long-inactive customers were erased in all layers."""
    catalog = scratch_catalog(spark, "erase")
    tables = [*DELIVERY_FILES.values(), "crm_sales_details"]
    loads.load_bronze_frames(catalog, read_inputs(spark, sf_dir, tables))
    loads.load_silver(catalog, as_of=AS_OF, tables=tables)
    loads.publish_gold_object(catalog, "dim_customers")
    return erasure.erase_inactive_customers(catalog)


def warehouse_refresh(spark: SparkSession, sf_dir: str, mode: str = "as_written") -> DataFrame:
    """Run the whole refresh, bronze to silver to gold with the audit."""
    catalog = scratch_catalog(spark, "refresh")
    return refresh.refresh_warehouse(catalog, read_inputs(spark, sf_dir), as_of=AS_OF, mode=mode)


def partitioned_sales_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write cleaned sales partitioned by order year; rows per partition."""
    sales = silver.clean_sales(read_input(spark, sf_dir, "crm_sales_details"))
    stored = incremental.write_sales_by_year(sales, f"{scratch_dir(spark, 'sales-by-year')}/sales")
    return stored.groupBy("order_year").agg(F.count(F.lit(1)).alias("rows"))

