"""Silver order lines kept current from a change feed.

Each line is known by its id, and the change with the highest number decides what it holds. The stored table
keeps one row per line, cancelled ones too, in buckets by line id; a delivery rewrites only the
buckets of the lines it changes, to new folders that count once all are complete. The numbers of all
changes seen stay with the line, so a change that comes again, or comes late, is recognised whenever it does.

The table can hold the lines of the sales extract too, which have no id. They are a part of their own, which a refresh
replaces as a whole, so refreshes and changes never touch each other's rows and may run at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.jobs.incremental import read_current, write_partitions
from strata.plans.silver import clean_sales
from strata.schemas import BRONZE_SCHEMAS, LOAD_STAMP, SILVER_SCHEMAS
from strata.session import reliable_checkpoint

LINE_BUCKETS = 64
EXTRACT_PART = "extract"
VALUES = [f.name for f in BRONZE_SCHEMAS["crm_sales_details"]]

CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("line_id", T.LongType()),
    T.StructField("change_type", T.StringType()), *BRONZE_SCHEMAS["crm_sales_details"]])

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("last_change_id", T.LongType()),
    T.StructField("change_ids", T.ArrayType(T.LongType())), T.StructField("cancelled", T.BooleanType()),
    *[f for f in SILVER_SCHEMAS["crm_sales_details"] if f.name in VALUES], T.StructField("bucket", T.IntegerType()),
])


def read_order_lines(spark: SparkSession, path: str, ids: DataFrame | None = None) -> DataFrame:
    """The lines that remain: line_id, last_change_id, changes (how many there were) and the cleaned values.

    ``ids`` restricts them to some lines (a table of distinct line_id).
    """
    lines = read_current(spark, path, LINES_SCHEMA)
    if ids is not None:
        lines = lines.join(ids, "line_id", "left_semi")
    return lines.where(~F.col("cancelled")).select(
        "line_id", "last_change_id", F.size("change_ids").cast("bigint").alias("changes"), *VALUES)


def refresh_extract_lines(sales: DataFrame, path: str) -> None:
    """Replace the extract's lines in the table at ``path`` by the raw ``sales`` lines, cleaned."""
    unknown = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in LINES_SCHEMA if f.name not in VALUES}
    unknown["cancelled"] = F.lit(False).alias("cancelled")
    lines = clean_sales(sales).select(*[unknown.get(c, c) for c in LINES_SCHEMA.names])
    write_partitions(lines, path, EXTRACT_PART, replace=(EXTRACT_PART,))


def read_sales_lines(spark: SparkSession, path: str) -> DataFrame:
    """All order lines that remain, those of the extract with a null line_id: line_id and the cleaned values."""
    return read_current(spark, path, LINES_SCHEMA).where(~F.col("cancelled")).select("line_id", *VALUES)


def merge_sales_changes(changes: DataFrame, path: str, buckets: int = LINE_BUCKETS) -> None:
    """Apply a delivery of changes to the order lines stored at ``path``, which need not exist yet.

    The order of deliveries does not matter and a replayed one changes nothing. Only
    changes that decide a line are cleaned, so a bad date in an outdated one fails nothing.
    """
    spark = changes.sparkSession
    arriving = changes.groupBy("line_id").agg(
        F.max("change_id").alias("_change"), F.collect_set("change_id").alias("_ids"),
        F.max_by(F.struct("change_type", *VALUES), "change_id").alias("_new"))
    bucket = F.pmod(F.xxhash64("line_id"), F.lit(buckets)).cast("int")
    arriving = reliable_checkpoint(arriving.withColumn("bucket", bucket))
    touched = {str(r["bucket"]) for r in arriving.select("bucket").distinct().collect()}
    joined = read_current(spark, path, LINES_SCHEMA, touched).join(arriving, ["line_id", "bucket"], "full")
    joined = joined.withColumn("change_ids", F.array_sort(F.array_union(
        F.coalesce("change_ids", F.array().cast("array<bigint>")),
        F.coalesce("_ids", F.array().cast("array<bigint>")))))
    decides = F.col("_change").isNotNull() & (F.col("last_change_id").isNull()
                                              | (F.col("_change") > F.col("last_change_id")))

    cancelled = F.coalesce(F.col("_new.change_type") == "D", F.lit(False))
    fresh = joined.where(decides).select(
        "line_id", "bucket", "change_ids", F.col("_change").alias("last_change_id"), cancelled.alias("cancelled"),
        *[F.when(~cancelled, F.col(f"_new.{c}")).alias(c) for c in VALUES])
    kept = ("line_id", "last_change_id", "change_ids", "cancelled", "bucket")
    lines = clean_sales(fresh, keep=kept).drop(LOAD_STAMP).select(*kept, *VALUES)
    lines = lines.unionByName(joined.where(~decides).select(*kept, *VALUES))
    write_partitions(lines.repartition("bucket"), path, F.col("bucket"))
