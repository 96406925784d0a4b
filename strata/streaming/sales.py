"""Streaming sales: clean order lines as extract files arrive, drop repeated lines,
and keep per-order and per-day-and-category totals current.

Sources are folders of Parquet extract files read with ``readStream``; progress
lives in the checkpoint folder, so a stopped job resumes where it stopped. Cleaned lines go to the
warehouse tables under their micro-batch's number; deduplicated ones use the file sink, which commits each once.
Aggregates run in update mode and each micro-batch's changed rows are written
to a changelog under the batch id; the current totals are the latest change per
key, so a replayed micro-batch adds identical rows and never double counts.

State has no watermark: late lines of any age must still update their totals, and copies may come at any time, so it
holds one row per key. It is kept in RocksDB, on the executors' disks instead of in their memory, unless the session
names another ``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.text import fold
from strata.jobs.changes import CHANGES_SCHEMA, merge_sales_changes
from strata.jobs.loads import ensure_table
from strata.plans.silver import clean_sales
from strata.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from strata.session import scratch_dir
from strata.sources.catalog import Catalog, append_batch


def read_sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sales lines from the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(BRONZE_SCHEMAS["crm_sales_details"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the stored keys would look every key up once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run_with_state(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a query that keeps a row per key. It takes over the session's settings, which stay as they were."""
    added = [k for k in STATE_SETTINGS if spark.conf.get(k, None) is None]
    for k in added:
        spark.conf.set(k, STATE_SETTINGS[k])
    try:
        return _run(writer, available_now)
    finally:
        for k in added:
            spark.conf.unset(k)


def source_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id of the query that keeps its progress in ``checkpoint_dir``.

    It is new with a new checkpoint folder, where batches are numbered from 0 again.
    """
    return json.loads(spark.read.text(f"{checkpoint_dir}/metadata", wholetext=True).first().value)["id"]


def stream_silver_sales(catalog: Catalog, source_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append arriving order lines to ``bronze.crm_sales_details`` and, cleaned with the silver rules (as written), to
    ``silver.crm_sales_details``.

    Both tables are shared with the batch loads: rows that are there stay, and a later silver load from
    bronze keeps the streamed lines. Each micro-batch counts once, also if it is repeated after a stop.
    """
    bronze, silver = (ensure_table(catalog, layer, "crm_sales_details", schemas["crm_sales_details"])
                      for layer, schemas in (("bronze", BRONZE_SCHEMAS), ("silver", SILVER_SCHEMAS)))

    def append(lines: DataFrame, number: int) -> None:
        source = source_id(lines.sparkSession, checkpoint_dir)
        append_batch(lines, bronze, source, number)
        append_batch(clean_sales(lines), silver, source, number)
        # Micro-batches run in a session of their own; this lets the catalog's session see the new files.
        for table in (bronze, silver):
            catalog.spark.catalog.refreshTable(table)

    lines = read_sales_stream(catalog.spark, source_dir, files_per_batch)
    return _run(lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append), available_now)


def stream_sales_changes(spark: SparkSession, source_dir: str, path: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Apply arriving order-line changes to the silver lines at ``path`` (see ``jobs.changes``).

    Refreshes of the extract's lines may run before, between and during the micro-batches. A micro-batch that is
    repeated after a stop changes nothing, and readers see each one as a whole.
    """
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_dir)
    return _run(writer.foreachBatch(lambda changes, _: merge_sales_changes(changes, path)), available_now)


def stream_dedup_sales(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append the first copy of every distinct raw order line (all nine columns,
    NULL equal to NULL); the seen lines are kept in the checkpointed state."""
    lines = read_sales_stream(spark, source_dir, files_per_batch)
    writer = (lines.dropDuplicates(lines.columns).writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run_with_state(spark, writer, available_now)


def _changelog_writer(changes_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("errorifexists").parquet(f"{changes_dir}/b-{batch_id}-{uuid.uuid4().hex[:8]}"))
    return write


def read_latest(spark: SparkSession, changes_dir: str, keys: list[str]) -> DataFrame:
    """Current rows of a changelog: the change of the highest batch id per key."""
    changes = spark.read.parquet(f"{changes_dir}/*")
    # Aggregated, not ranked, so that no change is sorted. A batch that came again has the same rows.
    values = [c for c in changes.columns if c not in (*keys, "_batch_id")]
    latest = changes.groupBy(*keys).agg(*[F.max_by(c, "_batch_id").alias(c) for c in values])
    return latest.select(*[c for c in changes.columns if c != "_batch_id"])


def stream_order_totals(spark: SparkSession, source_dir: str, changes_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running lines, amount and first order date per order number, as a changelog."""
    cleaned = clean_sales(read_sales_stream(spark, source_dir, files_per_batch))
    totals = cleaned.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("sls_sales").cast("bigint")).alias("amount"),
        F.min("sls_order_dt").alias("first_order_date"))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_changelog_writer(changes_dir)))
    return _run_with_state(spark, writer, available_now)


def product_categories(dim_products: DataFrame) -> DataFrame:
    """One category id per folded product number: that of the lowest product key."""
    return (dim_products.groupBy(fold("product_number").alias("_product"))
            .agg(F.min_by("category_id", "product_key").alias("category_id")))


def stream_daily_category_sales(spark: SparkSession, source_dir: str, dim_products: DataFrame, changes_dir: str,
                                checkpoint_dir: str, files_per_batch: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Sales rows and amount per order date and category id, kept current as lines
    arrive (late back-dated lines update their own day)."""
    cleaned = clean_sales(read_sales_stream(spark, source_dir, files_per_batch))
    # Stored, since only a table whose size is known can go to the order lines; they would have to move otherwise.
    path = scratch_dir(spark, "product-categories")
    product_categories(dim_products).write.parquet(path)
    lookup = spark.read.parquet(path)
    joined = cleaned.join(lookup, fold("sls_prd_key") == F.col("_product"), "left")
    daily = joined.groupBy(F.col("sls_order_dt").alias("order_date"), F.col("category_id")).agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0).cast("bigint")).alias("amount"))
    writer = (daily.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_changelog_writer(changes_dir)))
    return _run_with_state(spark, writer, available_now)
