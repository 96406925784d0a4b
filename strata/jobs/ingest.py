"""Delivery ingest: raw lines of a customer delivery into typed staging rows,
rejected lines into quarantine, and the customer file merged into silver.

A delivery is a set of files (customers, demographics, locations), each stored
as numbered text lines. Line 1 of each file is its header. A file whose rejects
exceed ``max_errors`` fails as a whole: its lines stay in quarantine only and its
staging rows are not written. The customer merge has no such limit and takes every good line.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import lookup_join
from strata.plans.silver import clean_customers
from strata.schemas import BRONZE_SCHEMAS, DELIVERY_FILES
from strata.session import reliable_checkpoint
from strata.sources.catalog import Catalog, create_table, full_refresh
from strata.sources.delimited import fields_of, parse_lines

MAX_ERRORS = 10

KEYS = ("batch_id", "file_name", "line_no")


def parse_delivery_file(lines: DataFrame, file_name: str) -> DataFrame:
    """Data lines of one delivery file, parsed: batch_id, file_name, line_no, line,
    the typed fields of the file's table and ``_reason``."""
    fields = fields_of(BRONZE_SCHEMAS[DELIVERY_FILES[file_name]])
    data = lines.where((F.col("file_name") == F.lit(file_name)) & (F.col("line_no") > F.lit(1)))
    return parse_lines(data, fields, keep=(*KEYS, "line"))


def loaded_rows(lines: DataFrame, file_name: str) -> DataFrame:
    """Good lines of one file as typed rows: batch_id, line_no and the table's columns."""
    columns = [f.name for f in BRONZE_SCHEMAS[DELIVERY_FILES[file_name]]]
    parsed = parse_delivery_file(lines, file_name)
    return parsed.where(F.col("_reason").isNull()).select("batch_id", "line_no", *columns)


def check_lines(lines: DataFrame) -> DataFrame:
    """Every data line of every delivery file: batch_id, file_name, line_no, line and reason (null if good)."""
    parts = [parse_delivery_file(lines, file_name).select(*KEYS, "line", F.col("_reason").alias("reason"))
             for file_name in DELIVERY_FILES]
    return reduce(DataFrame.unionByName, parts)


def file_status(lines: DataFrame, checked: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """One row per (batch_id, file_name), also for a file with only a header: data_lines, loaded, rejected
    and status."""
    files = lines.where(F.col("file_name").isin(*DELIVERY_FILES)).select(
        "batch_id", "file_name", F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("reason")).distinct()
    data = F.col("line_no").isNotNull()
    both = files.unionByName(checked.select("batch_id", "file_name", "line_no", "reason"))
    out = both.groupBy("batch_id", "file_name").agg(
        F.count(F.when(data, F.lit(1))).alias("data_lines"),
        F.count(F.when(data & F.col("reason").isNull(), F.lit(1))).alias("loaded"),
        F.count("reason").alias("rejected"))
    status = F.when(F.col("rejected") <= F.lit(max_errors), F.lit("loaded")).otherwise(F.lit("failed"))
    return out.withColumn("status", status)


def delivery_history(lines: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """How each delivery's files fared per source system, next to all earlier deliveries of that system.

    ``lines`` also has delivered_on. One row per batch_id and source ('crm' or 'erp'): delivered_on, files,
    failed_files, data_lines, rejected_lines, rejected_share, earlier_share and worse, whether more of this delivery was
    rejected than of the earlier ones. Shares without data lines are NULL.
    """
    source = F.substring_index("file_name", "/", 1).alias("source")
    days = (lines.where(F.col("file_name").isin(*DELIVERY_FILES)).groupBy("batch_id", source)
            .agg(F.min("delivered_on").alias("delivered_on")))
    status = file_status(lines, check_lines(lines), max_errors)
    files = status.groupBy(F.col("batch_id").alias("_batch"), source.alias("_source")).agg(
        F.count("*").alias("files"), F.count_if(F.col("status") == "failed").alias("failed_files"),
        F.sum("data_lines").alias("data_lines"), F.sum("rejected").alias("rejected_lines"))
    same = F.col("batch_id").eqNullSafe(F.col("_batch")) & (F.col("source") == F.col("_source"))
    # One row per delivery and system: a single task can order all deliveries of a system.
    earlier = (Window.partitionBy("source").orderBy("delivered_on", "batch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    share = F.try_divide("rejected_lines", "data_lines")
    before = F.try_divide(F.sum("rejected_lines").over(earlier), F.sum("data_lines").over(earlier))
    return days.join(files, same).select(
        "batch_id", "source", "delivered_on", "files", "failed_files", "data_lines", "rejected_lines",
        share.alias("rejected_share"), before.alias("earlier_share"), (share > before).alias("worse"))


def staged_rows(lines: DataFrame, file_name: str, status: DataFrame) -> DataFrame:
    """Good lines of ``file_name`` from files whose status is 'loaded'."""
    ok = (status.where((F.col("file_name") == F.lit(file_name)) & (F.col("status") == F.lit("loaded")))
          .select(F.col("batch_id").alias("_ok_batch"), F.lit(True).alias("_ok")))
    rows = loaded_rows(lines, file_name)
    return (lookup_join(rows, ok, F.col("batch_id"), F.col("_ok_batch"))
            .where(F.col("_ok").isNotNull()).drop("_ok_batch", "_ok"))


def ingest_delivery(lines: DataFrame, catalog: Catalog, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Write the staging tables (one per file kind) and the quarantine table of a
    delivery, and return the per-file summary.

    Staging tables are ``bronze.stage_<table>`` with batch_id and line_no in
    front of the table's columns; the quarantine table is ``bronze.quarantine``.
    Rows of earlier batches stay; a batch that comes again replaces itself.
    """
    catalog.create_schemas()
    checked = reliable_checkpoint(check_lines(lines))
    status = reliable_checkpoint(file_status(lines, checked, max_errors))
    batches = status.select("batch_id").distinct()
    for file_name, table in DELIVERY_FILES.items():
        schema = BRONZE_SCHEMAS[table]
        staged = staged_rows(lines, file_name, status)
        qualified = f"stage_{table}"
        if not catalog.exists("bronze", qualified):
            stage_schema = T.StructType([T.StructField("batch_id", T.LongType()),
                                         T.StructField("line_no", T.LongType()), *schema.fields])
            create_table(catalog, "bronze", qualified, stage_schema)
        _replace_batches(catalog, qualified, staged, batches)
    quarantine_lines(catalog, checked, batches)
    return status


def quarantine_lines(catalog: Catalog, checked: DataFrame, batches: DataFrame) -> None:
    """Keep the rejected ones of ``checked`` lines (see :func:`check_lines`) in ``bronze.quarantine``.

    They replace what is there of the same ``batches``, or of single files if ``batches`` has a file_name too.
    """
    if not catalog.exists("bronze", "quarantine"):
        create_table(catalog, "bronze", "quarantine", T.StructType([
            T.StructField("batch_id", T.LongType()), T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
            T.StructField("reason", T.StringType())]))
    _replace_batches(catalog, "quarantine", checked.where(F.col("reason").isNotNull()), batches)


def _replace_batches(catalog: Catalog, name: str, rows: DataFrame, batches: DataFrame) -> None:
    """Replace the given batches of a bronze table by ``rows`` and keep all others."""
    others = catalog.read("bronze", name).join(batches, batches.columns, "left_anti")
    full_refresh(others.select(*rows.columns).unionByName(rows), catalog.table("bronze", name))


def merge_customers(current: DataFrame, delivered: DataFrame, merged_at: dt.datetime | None = None) -> DataFrame:
    """Silver customers after merging delivered raw customer rows.

    Equal to cleaning the union of the original bronze rows and the delivered
    rows: per id the row with the latest create date wins (NULL dates lose; on a
    tie the current row is kept, so replaying a delivery changes nothing).
    Inserted and replaced rows carry ``merged_at`` as their load stamp; all
    other rows keep theirs. Only ids present in the delivery are compared, and
    the comparison is a join on the id, so the cost follows the delivery size
    plus one pass over the current table.
    """
    merged_at = merged_at or dt.datetime.now()
    incoming = reliable_checkpoint(clean_customers(delivered, merged_at))
    ids = incoming.select(F.col("cst_id").alias("_id"))
    dates = current.select(F.col("cst_id").alias("_c_cst_id"), F.col("cst_create_date").alias("_c_cst_create_date"))
    # The current table meets only the delivery's ids, and so stays in place unless the delivery is large too.
    known = lookup_join(dates, ids, F.col("_c_cst_id"), F.col("_id")).where(F.col("_id").isNotNull())
    paired = lookup_join(incoming, known, F.col("cst_id"), F.col("_c_cst_id"))
    newer = (F.col("_id").isNull()
             | (F.col("cst_create_date").isNotNull()
                & (F.col("_c_cst_create_date").isNull() | (F.col("cst_create_date") > F.col("_c_cst_create_date")))))
    winners = reliable_checkpoint(paired.where(newer).select(*current.columns))
    replaced = winners.select(F.col("cst_id").alias("_w")).distinct()
    keep = lookup_join(current, replaced, F.col("cst_id"), F.col("_w")).where(F.col("_w").isNull())
    return keep.select(*current.columns).unionByName(winners)


def upsert_customers(catalog: Catalog, delivered: DataFrame, merged_at: dt.datetime | None = None) -> DataFrame:
    """Merge delivered raw customer rows into ``silver.crm_cust_info`` (replaced atomically)."""
    qualified = catalog.table("silver", "crm_cust_info")
    current = catalog.spark.table(qualified)
    # The merge reads the current version folder while full_refresh writes a new
    # one, so the table can be rebuilt from itself.
    full_refresh(merge_customers(current, delivered, merged_at), qualified)
    return catalog.spark.table(qualified)

