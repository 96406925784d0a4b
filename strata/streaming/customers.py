"""Streaming customer deliveries: parse delivered customer lines as they arrive,
quarantine rejected lines and keep the silver customers current.

Each micro-batch is merged with ``jobs.ingest.merge_customers`` (newest create
date wins, ties keep the current row), which makes the result independent of
arrival order and makes a replayed micro-batch a no-op. Rejected lines are
appended to the quarantine folder with their batch, file and line number, the
natural key to deduplicate on when a micro-batch is replayed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.jobs.complete_files import CUSTOMER_FILE, hold_lines, load_complete_files
from strata.jobs.ingest import MAX_ERRORS, merge_customers, parse_delivery_file
from strata.schemas import BRONZE_SCHEMAS
from strata.sources.catalog import Catalog, full_refresh
from strata.streaming.sales import source_id

LINES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
])


def _apply(catalog: Catalog, quarantine_dir: str):
    columns = [f.name for f in BRONZE_SCHEMAS["crm_cust_info"]]
    qualified = catalog.table("silver", "crm_cust_info")

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_delivery_file(batch, CUSTOMER_FILE).cache()
        rejected = parsed.where(F.col("_reason").isNotNull()).select(
            "batch_id", "file_name", "line_no", "line", F.col("_reason").alias("reason"))
        rejected.write.mode("append").parquet(quarantine_dir)
        delivered = parsed.where(F.col("_reason").isNull()).select(*columns)
        current = catalog.spark.table(qualified)
        full_refresh(merge_customers(current, delivered, dt.datetime.now()), qualified)
        parsed.unpersist()
    return apply


def stream_customer_upsert(spark: SparkSession, catalog: Catalog, lines_dir: str, quarantine_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Merge each arriving batch of delivery lines into ``silver.crm_cust_info``.

    The silver table must exist (for example built by the silver load from the
    bronze customers); it is replaced atomically after every micro-batch.
    """
    return _start(spark, lines_dir, _apply(catalog, quarantine_dir), checkpoint_dir, files_per_batch, available_now)


def stream_complete_customer_files(catalog: Catalog, lines_dir: str, checkpoint_dir: str,
                                   quiet: dt.timedelta = dt.timedelta(hours=1), max_errors: int = MAX_ERRORS,
                                   files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Hold arriving customer lines back, and merge a file once none of its lines has arrived for ``quiet``.

    Files with more than ``max_errors`` rejected lines are not merged at all. Files are looked at whenever new lines
    arrive; call :func:`~strata.jobs.complete_files.load_complete_files` when none do, for example at the end of a day.
    """
    def apply(lines: DataFrame, number: int) -> None:
        hold_lines(catalog, lines, source_id(lines.sparkSession, checkpoint_dir), number)
        load_complete_files(catalog, quiet, max_errors)

    return _start(catalog.spark, lines_dir, apply, checkpoint_dir, files_per_batch, available_now)


def _start(spark: SparkSession, lines_dir: str, apply: Callable[[DataFrame, int], None], checkpoint_dir: str,
           files_per_batch: int | None, available_now: bool) -> StreamingQuery:
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(lines_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rejected lines, once each even if a micro-batch was replayed."""
    return spark.read.parquet(quarantine_dir).dropDuplicates(["batch_id", "file_name", "line_no"])
