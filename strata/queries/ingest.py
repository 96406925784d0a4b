"""Delivery ingest queries: parsed files, rejects, per-file status and the customer merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import ingest
from strata.plans.silver import clean_customers
from strata.queries.warehouse import scratch_catalog
from strata.schemas import SILVER_SCHEMAS
from strata.sources.catalog import create_table, full_refresh
from strata.sources.tables import read_input


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "extract_lines")


def ingest_customer_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed customer rows parsed by field position from the delivered customer file."""
    return ingest.loaded_rows(_lines(spark, sf_dir), "crm/cust_info.csv")


def ingest_demographics_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed demographics rows parsed from the delivered ERP demographics file."""
    return ingest.loaded_rows(_lines(spark, sf_dir), "erp/CUST_AZ12.csv")


def ingest_location_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed location rows parsed from the delivered ERP location file (Windows line ends)."""
    return ingest.loaded_rows(_lines(spark, sf_dir), "erp/LOC_A101.csv")


def ingest_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected delivery lines with the first check each fails, read back from quarantine."""
    catalog = scratch_catalog(spark, "ingest")
    ingest.ingest_delivery(_lines(spark, sf_dir), catalog)
    return catalog.read("bronze", "quarantine")


def delivery_ingest(spark: SparkSession, sf_dir: str, max_errors: int = ingest.MAX_ERRORS) -> DataFrame:
    """Ingest a delivery into staging and quarantine tables; one summary row per file."""
    catalog = scratch_catalog(spark, "ingest")
    return ingest.ingest_delivery(_lines(spark, sf_dir), catalog, max_errors)


def delivery_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected lines and failed files of every archived delivery, and whether a source system got worse."""
    return ingest.delivery_history(read_input(spark, sf_dir, "delivery_lines"))


def customer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver customers after merging the delivered customer file into them."""
    catalog = scratch_catalog(spark, "upsert")
    silver_table = create_table(catalog, "silver", "crm_cust_info", SILVER_SCHEMAS["crm_cust_info"])
    full_refresh(clean_customers(read_input(spark, sf_dir, "crm_cust_info")), silver_table)
    lines = _lines(spark, sf_dir)
    ingest.ingest_delivery(lines, catalog)
    delivered = ingest.loaded_rows(lines, "crm/cust_info.csv").drop("batch_id", "line_no")
    return ingest.upsert_customers(catalog, delivered)
