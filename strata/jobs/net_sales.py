"""Sales with returns subtracted, kept as stored totals that follow a change feed.

A return counts in the month of its original order, so one changed line can move the returns of its whole order. Lines
are therefore stored in buckets by order number, with totals per bucket, month and product. A delivery of changes
counts only the buckets anew from which its lines come and to which they go. Totals are never added to: a
delivery that comes again, or that stopped on its way, gives the same totals as one that came once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import month_start
from strata.functions.text import fold
from strata.jobs.changes import merge_sales_changes, read_order_lines
from strata.jobs.incremental import read_current, store_partitions, write_partitions
from strata.operators.joins import lookup_join
from strata.plans.products import first_categories
from strata.schemas import SILVER_SCHEMAS
from strata.session import reliable_checkpoint

ORDER_BUCKETS = 64

VALUES = ("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_price")
ORDERS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), *[f for f in SILVER_SCHEMAS["crm_sales_details"] if f.name in VALUES],
    T.StructField("bucket", T.IntegerType())])
TOTALS_SCHEMA = T.StructType([
    T.StructField("bucket", T.IntegerType()), T.StructField("order_month", T.DateType()),
    T.StructField("product", T.StringType()), T.StructField("sold", T.LongType()),
    T.StructField("returned", T.LongType())])


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Amounts sold and returned per bucket, order month and product of silver lines as written.

    Their ``sls_price`` holds the raw quantity; a line with a negative one is a return.
    """
    rows = lines.select("bucket", fold("sls_ord_num").alias("order"), fold("sls_prd_key").alias("product"),
                        F.col("sls_order_dt").alias("day"), F.col("sls_sales").cast("bigint").alias("amount"),
                        F.coalesce(F.col("sls_price") < 0, F.lit(False)).alias("is_return"))
    sales = rows.where(~F.col("is_return"))
    sold = sales.select("bucket", month_start("day").alias("order_month"), "product", F.col("amount").alias("sold"),
                        F.lit(0).cast("bigint").alias("returned"))
    # Both sides have few rows per order, however many lines it has.
    returns = rows.where("is_return").groupBy("bucket", "order", "product", month_start("day").alias("own_month")).agg(
        F.sum(F.abs("amount")).alias("returned"))
    first = sales.groupBy(F.col("order").alias("_order")).agg(month_start(F.min("day")).alias("first_month"))
    returned = lookup_join(returns, first, F.col("order"), F.col("_order"), hot=()).select(
        "bucket", F.coalesce("first_month", "own_month").alias("order_month"), "product",
        F.lit(0).cast("bigint").alias("sold"), "returned")
    return sold.unionByName(returned).groupBy("bucket", "order_month", "product").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("sold", "returned")])


def _with_bucket(lines: DataFrame, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64(fold("sls_ord_num")), F.lit(buckets)).cast("int")
    return lines.withColumn("bucket", bucket).select(*ORDERS_SCHEMA.names)


def _replace(rows: DataFrame, path: str, buckets: set[int]) -> None:
    """Make ``rows`` the contents of these buckets.

    Lines are stored once, and the totals are counted from there. Totals are published first: as long as the old lines
    are there, a repeated delivery finds every bucket that it changes.
    """
    parts, bucket = tuple(str(b) for b in sorted(buckets)), F.col("bucket")
    folder = store_partitions(rows.hint("rebalance", "bucket"), f"{path}/orders", bucket)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    write_partitions(monthly_totals(stored).hint("rebalance", "bucket"), f"{path}/totals", bucket, replace=parts)
    write_partitions(stored, f"{path}/orders", bucket, replace=parts, folder=folder)


def load_sales(sales: DataFrame, path: str, buckets: int = ORDER_BUCKETS) -> None:
    """Count the silver lines of an extract, in place of the extract before; lines of the change feed stay.

    ``buckets`` must be the same in every call for one ``path``.
    """
    extract = _with_bucket(sales.withColumn("line_id", F.lit(None).cast("bigint")), buckets)
    changed = read_current(sales.sparkSession, f"{path}/orders", ORDERS_SCHEMA).where(F.col("line_id").isNotNull())
    _replace(extract.unionByName(changed), path, set(range(buckets)))


def apply_changes(changes: DataFrame, path: str, buckets: int = ORDER_BUCKETS) -> None:
    """Bring the totals up to date with a delivery of the change feed.

    Deliveries may come in any order and again. One that stopped must be repeated before the totals are right.
    """
    spark = changes.sparkSession
    merge_sales_changes(changes, f"{path}/lines")
    ids = reliable_checkpoint(changes.select("line_id").distinct())
    new = reliable_checkpoint(_with_bucket(read_order_lines(spark, f"{path}/lines", ids), buckets))
    old = read_current(spark, f"{path}/orders", ORDERS_SCHEMA).join(ids, "line_id", "left_semi")
    touched = {r["bucket"] for r in new.select("bucket").union(old.select("bucket")).distinct().collect()}
    if touched:
        kept = read_current(spark, f"{path}/orders", ORDERS_SCHEMA, {str(b) for b in touched})
        # The extract's lines have no id, so no change is theirs.
        extract, earlier = kept.where(F.col("line_id").isNull()), kept.where(F.col("line_id").isNotNull())
        changed = earlier.join(ids, "line_id", "left_anti").select(*new.columns).unionByName(new)
        _replace(extract.select(*new.columns).unionByName(changed), path, touched)


def read_net_sales(spark: SparkSession, path: str, dim_products: DataFrame) -> DataFrame:
    """Per order month and product category: sold, returned and net (sold minus returned)."""
    totals = read_current(spark, f"{path}/totals", TOTALS_SCHEMA).groupBy("order_month", "product").agg(
        F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
    found = lookup_join(totals, first_categories(dim_products), F.col("product"), F.col("_product"), hot=())
    return found.groupBy("order_month", F.col("_first.category").alias("category")).agg(
        F.sum("sold").alias("sold"), F.sum("returned").alias("returned"),
        (F.sum("sold") - F.sum("returned")).alias("net"))
