"""Partitioned and incremental writes: sales by order year, sales loaded in
restartable batches, and a product version history maintained by merges.

Incremental stores are immutable folders plus an append-only manifest. Each
write puts its partitions into a fresh folder and then appends one manifest row
per partition; readers take the latest manifest row of every partition. So a
rerun replaces its partitions instead of duplicating them, a stopped write is
invisible (its manifest rows were never appended), and no file is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import fold
from strata.operators.windows import number_versions
from strata.plans.silver import clean_sales
from strata.schemas import LOAD_STAMP, SILVER_SCHEMAS
from strata.sources.catalog import COMPRESSION

MANIFEST_SCHEMA = T.StructType([
    T.StructField("part", T.StringType()), T.StructField("folder", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("write_id", T.StringType()), T.StructField("load_id", T.StringType()),
])


def store_partitions(df: DataFrame, root: str, part: Column | str) -> str:
    """Write ``df`` into a fresh folder, one subfolder per value of ``part``, which no reader sees yet; returns it.

    A text as ``part`` names the one partition of all rows, which are then written as they come, without a sort.
    """
    folder = f"{root}/data/w-{uuid.uuid4().hex[:12]}"
    if isinstance(part, str):
        df.write.mode("errorifexists").parquet(f"{folder}/_dir={part}", compression=COMPRESSION)
    else:
        parts = df.withColumn("_dir", part.cast("string")).write.mode("errorifexists").partitionBy("_dir")
        parts.parquet(folder, compression=COMPRESSION)
    return folder


def write_partitions(df: DataFrame, root: str, part: Column | str, load_id: str | None = None,
                     replace: tuple[str, ...] = (), folder: str | None = None) -> dict[str, int]:
    """Write ``df`` into a fresh folder, one subfolder per value of ``part``, and
    make those subfolders the current contents of their partitions.

    Partitions named in ``replace`` are emptied if ``df`` has no rows for them. The new
    contents and ``load_id`` become visible in one manifest write, so a load is either
    recorded with its data or not at all. Returns rows written per partition. ``folder`` is where
    :func:`store_partitions` has written ``df``, if it has.
    """
    spark = df.sparkSession
    folder = folder or store_partitions(df, root, part)
    write_id = folder.rsplit("/w-", 1)[1]
    schema = T.StructType([*df.schema.fields, T.StructField("_dir", T.StringType())])
    written = spark.read.schema(schema).parquet(folder).groupBy("_dir").count().collect()
    now = dt.datetime.now()
    rows = [(r["_dir"], f"{folder}/_dir={r['_dir']}", r["count"], now, write_id, load_id) for r in written]
    rows += [(p, None, 0, now, write_id, load_id) for p in replace if p not in {r["_dir"] for r in written}]
    if rows:
        spark.createDataFrame(rows, MANIFEST_SCHEMA).write.mode("append").parquet(f"{root}/manifest")
    return {r[0]: r[2] for r in rows}


def current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Latest folder of every partition (one manifest row per partition write)."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    except AnalysisException:
        return {}
    latest = manifest.groupBy("part").agg(F.max_by("folder", F.struct("written_at", "write_id")).alias("folder"))
    return {r["part"]: r["folder"] for r in latest.collect() if r["folder"]}


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None,
                 parts: set[str] | None = None) -> DataFrame:
    """The current contents of an incremental store, or of some of its partitions."""
    folders = sorted(f for part, f in current_folders(spark, root).items() if parts is None or part in parts)
    if not folders:
        if schema is None:
            raise ValueError(f"nothing written under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*folders)


def write_sales_by_year(sales: DataFrame, path: str) -> DataFrame:
    """Write cleaned sales partitioned by ``order_year`` (year of the order date;
    NULL dates form their own partition) into the new folder ``path`` and return
    the stored table, whose year filters prune to their partitions."""
    # Rows are grouped by year before the write, so that not every task opens a file for every
    # year; adaptive execution splits the years that are too large for one task.
    with_year = sales.withColumn("order_year", F.year("sls_order_dt").cast("int")).hint("rebalance", "order_year")
    with_year.write.mode("errorifexists").partitionBy("order_year").parquet(path)
    return sales.sparkSession.read.schema(with_year.schema).parquet(path)


def order_year_batch(c: str = "sls_order_dt") -> Column:
    """Batch key of a raw sales line: the first four digits of an 8-character
    order date, 'other' for every other value."""
    text = F.col(c).cast("string")
    return F.when(F.length(text) == 8, F.substring(text, 1, 4)).otherwise(F.lit("other"))


def load_sales_batch(root: str, batch_id: str, bronze_batch: DataFrame, mode: str = "as_written") -> int:
    """Clean one batch of raw sales lines and make it partition ``batch_id`` of
    the store at ``root``; loading a batch again replaces it. Returns rows written."""
    cleaned = clean_sales(bronze_batch, mode)
    written = write_partitions(cleaned, root, batch_id, replace=(batch_id,))
    return written.get(batch_id, 0)


def finished_batches(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of the batch store: one row per finished batch load."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest").withColumnRenamed("part", "batch_id")


def read_loaded_sales(spark: SparkSession, root: str) -> DataFrame:
    """The silver sales loaded so far, without the load stamp."""
    return read_current(spark, root, SILVER_SCHEMAS["crm_sales_details"]).drop(LOAD_STAMP)


# Number of key buckets the stored version history is split into; a merge
# rewrites only the buckets of the keys it touches.
HISTORY_BUCKETS = 64

HISTORY_SCHEMA = T.StructType([
    T.StructField("prd_id", T.LongType()), T.StructField("prd_key", T.StringType()),
    T.StructField("version_no", T.IntegerType()), T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()), T.StructField("is_current", T.BooleanType()),
    T.StructField("_start", T.TimestampNTZType()), T.StructField("_bucket", T.IntegerType()),
])
HISTORY_COLUMNS = ("prd_id", "prd_key", "version_no", "valid_from", "valid_to", "is_current")


def _bucket(c: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(fold(c)), F.lit(buckets)).cast("int")


def _history_rows(raw: DataFrame, buckets: int) -> DataFrame:
    numbered = number_versions(raw, fold("prd_key"), "prd_start_dt", ["prd_id"])
    return numbered.select(
        "prd_id", "prd_key", F.col("version_no").cast("int").alias("version_no"),
        F.col("prd_start_dt").cast("date").alias("valid_from"), "valid_to", "is_current",
        F.col("prd_start_dt").alias("_start"), _bucket(F.col("prd_key"), buckets).alias("_bucket"))


def build_product_history(root: str, raw_versions: DataFrame, load_id: str,
                          buckets: int = HISTORY_BUCKETS) -> None:
    """Build the stored history from a first load of raw product versions."""
    write_partitions(_history_rows(raw_versions, buckets), f"{root}/history", F.col("_bucket"), load_id)


def merge_product_history(root: str, new_versions: DataFrame, load_id: str,
                          buckets: int = HISTORY_BUCKETS) -> bool:
    """Merge newly arrived raw product versions into the stored history.

    Only the keys of the new versions are renumbered: their stored rows and the
    new rows are numbered again (closing the versions they supersede), and only
    the buckets holding those keys get new contents. A load id that was already
    merged is skipped, so replaying a load changes nothing. Returns whether the
    load was applied.
    """
    spark = new_versions.sparkSession
    if _load_done(spark, root, load_id):
        return False
    history = read_current(spark, f"{root}/history", HISTORY_SCHEMA)
    arriving = new_versions.select("prd_id", "prd_key", "prd_start_dt")
    keys = arriving.select(fold("prd_key").alias("_key")).distinct()
    touched = history.join(keys, fold("prd_key") == F.col("_key"), "left_semi")
    combined = touched.select("prd_id", "prd_key", F.col("_start").alias("prd_start_dt")).unionByName(arriving)
    renumbered = _history_rows(combined, buckets)
    touched_buckets = arriving.select(_bucket(F.col("prd_key"), buckets).alias("_bucket")).distinct()
    kept = (history.join(touched_buckets, "_bucket", "left_semi")
            .join(keys, fold("prd_key") == F.col("_key"), "left_anti"))
    write_partitions(renumbered.unionByName(kept.select(*renumbered.columns)), f"{root}/history", F.col("_bucket"),
                     load_id)
    return True


def read_product_history(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, f"{root}/history", HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def _load_done(spark: SparkSession, root: str, load_id: str) -> bool:
    try:
        loads = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/history/manifest")
        return loads.where(F.col("load_id") == F.lit(load_id)).limit(1).count() > 0
    except AnalysisException:
        return False
