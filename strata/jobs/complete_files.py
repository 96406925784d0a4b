"""Customer files that count as a whole: none of their lines is merged before all have arrived.

Lines may arrive in any number of pieces, so they are held in ``bronze.held_lines``. A file is complete when none of its
lines has arrived for a while. Then its rejected lines decide whether it is loaded or failed, which is recorded once
in ``bronze.file_status``. Loading follows from that record and can be repeated at any time, so a job that stops
anywhere goes on with the next call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.jobs.ingest import KEYS, MAX_ERRORS, file_status, loaded_rows, parse_delivery_file, quarantine_lines
from strata.jobs.loads import ensure_table, refresh_silver_table
from strata.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from strata.session import reliable_checkpoint
from strata.sources.catalog import APPENDED, Catalog, append_batch, complete_rows, full_refresh

CUSTOMER_FILE, CUSTOMERS = "crm/cust_info.csv", "crm_cust_info"

HELD_TABLE, STATUS_TABLE = "held_lines", "file_status"
HELD_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])
STATUS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("data_lines", T.LongType()), T.StructField("loaded", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("last_arrival", T.TimestampType()),
])


def hold_lines(catalog: Catalog, lines: DataFrame, source: str, number: int) -> None:
    """Keep the customer lines of an arriving batch (see :func:`~strata.sources.catalog.append_batch`)."""
    held = ensure_table(catalog, "bronze", HELD_TABLE, HELD_SCHEMA)
    customer_lines = lines.where(F.col("file_name") == CUSTOMER_FILE)
    append_batch(customer_lines.select(*KEYS, "line", F.current_timestamp()), held, source, number)
    # Micro-batches run in a session of their own; this lets the catalog's session see the new files.
    catalog.spark.catalog.refreshTable(held)


def _held(catalog: Catalog) -> DataFrame:
    return complete_rows(catalog.spark, ensure_table(catalog, "bronze", HELD_TABLE, HELD_SCHEMA))[0]


def _lines_of(catalog: Catalog, files: DataFrame) -> DataFrame:
    """The held lines of ``files`` (batch_id, last_arrival) up to their last arrival, each line once."""
    up_to = files.select("batch_id", "last_arrival")
    return (_held(catalog).join(up_to, "batch_id").where(F.col("arrived_at") <= F.col("last_arrival"))
            .dropDuplicates(["batch_id", "line_no"]).select(*KEYS, "line"))


def late_lines(catalog: Catalog) -> DataFrame:
    """Lines that arrived after their file's status was decided: they are held, and never merged."""
    decided = catalog.read("bronze", STATUS_TABLE).select("batch_id", "last_arrival")
    return _held(catalog).join(decided, "batch_id").where(F.col("arrived_at") > F.col("last_arrival")).select(
        *KEYS, "line", "arrived_at")


def decide_files(catalog: Catalog, quiet: dt.timedelta, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Record the status of every file of which no line has arrived for ``quiet``, and quarantine its rejected lines.

    Returns ``bronze.file_status``: 'loaded' with at most ``max_errors`` rejected lines, else 'failed'.
    """
    table = ensure_table(catalog, "bronze", STATUS_TABLE, STATUS_SCHEMA)
    decided = catalog.spark.table(table)
    arrivals = _held(catalog).groupBy("batch_id").agg(F.max("arrived_at").alias("last_arrival"))
    due = reliable_checkpoint(arrivals.where(F.col("last_arrival") <= F.current_timestamp() - F.lit(quiet))
                              .join(decided, "batch_id", "left_anti"))
    if not due.isEmpty():
        lines = reliable_checkpoint(_lines_of(catalog, due))
        checked = reliable_checkpoint(parse_delivery_file(lines, CUSTOMER_FILE).select(
            *KEYS, "line", F.col("_reason").alias("reason")))
        quarantine_lines(catalog, checked, due.select("batch_id", F.lit(CUSTOMER_FILE).alias("file_name")))
        status = file_status(lines, checked, max_errors).join(due, "batch_id").select(*STATUS_SCHEMA.names)
        full_refresh(decided.unionByName(status), table)
    return catalog.spark.table(table)


def load_complete_files(catalog: Catalog, quiet: dt.timedelta, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Merge the good lines of all complete files that are not 'failed' into bronze and silver customers.

    Returns the status of all files decided so far (see :func:`decide_files`). Only one run at a time may do this.
    """
    spark = catalog.spark
    status = decide_files(catalog, quiet, max_errors)
    bronze, silver = (ensure_table(catalog, layer, CUSTOMERS, schemas[CUSTOMERS])
                      for layer, schemas in (("bronze", BRONZE_SCHEMAS), ("silver", SILVER_SCHEMAS)))
    merged = complete_rows(spark, bronze)[1]
    for (batch,) in status.where("status = 'loaded'").select("batch_id").collect():
        if f"{APPENDED}delivery-{batch}" not in merged:
            lines = _lines_of(catalog, status.where(F.col("batch_id") == batch))
            rows = loaded_rows(lines, CUSTOMER_FILE).drop("batch_id", "line_no")
            append_batch(rows, bronze, f"delivery-{batch}", 0)
    if complete_rows(spark, bronze)[1] != complete_rows(spark, silver)[1]:
        refresh_silver_table(catalog, CUSTOMERS)
    return status
