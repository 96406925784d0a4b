"""Products to recommend: what customers tend to buy next, held against what sells well anyway."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import fold
from strata.operators.joins import lookup_join
from strata.session import reliable_checkpoint, scratch_dir


def recommend_products(sales: DataFrame, cutoff: dt.date = dt.date(2024, 7, 1), top: int = 10,
                       prior: float = 2000.0) -> DataFrame:
    """The ``top`` products for every customer who bought before ``cutoff``, none of which they have bought.

    ``sales`` has customer_id, order_date and sls_prd_key. A product's score is how often customers took it up right
    after the last product that this customer took up, smoothed by its share of all lines, which weighs as much as
    ``prior`` observations. Lines without a date or product are ignored. Output: customer_id, rank (1 is best) and
    product_number (upper case, without trailing spaces); fewer than ``top`` only if no others were sold.

    All customers whose last product is the same have the same list of products by score, so it is made once, as long as
    the one of them who has bought most can need. Each customer gets the first places on it that they haven't bought.
    """
    spark = sales.sparkSession
    past = sales.where((F.col("order_date") < F.lit(cutoff)) & F.col("sls_prd_key").isNotNull()).select(
        "customer_id", fold("sls_prd_key").alias("product"), F.col("order_date").alias("day"))
    in_order = Window.partitionBy("customer_id").orderBy("day", "product")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    path = scratch_dir(spark, "products-taken-up")
    (past.groupBy("customer_id", "product").agg(F.min("day").alias("day"), F.count("*").alias("lines"))
     .select("customer_id", "product", "lines", F.lag("product").over(in_order).alias("before"),
             F.last("product").over(whole).alias("last"), F.count("*").over(whole).cast("int").alias("bought"))
     .write.parquet(path))
    taken = spark.read.parquet(path)

    lines = taken.groupBy("product").agg(F.sum("lines").alias("lines"))
    # One row per product: a single task can rank them.
    sellers = reliable_checkpoint(lines.select(
        "product", (F.col("lines") / F.sum("lines").over(Window.partitionBy())).alias("share"),
        F.row_number().over(Window.orderBy(F.desc("lines"), "product")).alias("place")))

    customers = taken.where(F.col("product") == F.col("last")).select("customer_id", "last", "bought")
    steps = taken.where(F.col("before").isNotNull())
    totals = steps.groupBy(F.col("before").alias("_before")).agg(F.count("*").alias("total"))
    lasts = reliable_checkpoint(
        customers.groupBy("last").agg((F.max("bought") + top).alias("length"))
        .join(totals, F.col("last") == F.col("_before"), "left")
        .select("last", "length", F.coalesce("total", F.lit(0)).alias("total")))

    counts = steps.groupBy("before", "product").agg(F.count("*").alias("times"))
    counts = lookup_join(counts, lasts, F.col("before"), F.col("last")).where(F.col("last").isNotNull())
    shares = sellers.select(F.col("product").alias("_product"), "share")
    smoothed = (F.col("times") + prior * F.col("share")) / (F.col("total") + prior)
    by_score = Window.partitionBy("last").orderBy(F.desc("score"), "product")
    followers = (lookup_join(counts, shares, F.col("product"), F.col("_product")).withColumn("score", smoothed)
                 .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= F.col("length")))
    places = lasts.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("length"))))
    plain = prior * F.col("share") / (F.col("total") + prior)
    best = lookup_join(places, sellers.withColumnRenamed("place", "_place"), F.col("place"), F.col("_place"))
    best = best.where(F.col("product").isNotNull()).withColumn("score", plain)
    # A product on both lists has its higher score from the followers.
    lists = reliable_checkpoint(
        followers.select("last", "product", "score").unionByName(best.select("last", "product", "score"))
        .groupBy("last", "product").agg(F.max("score").alias("score"))
        .select("last", "product", F.row_number().over(by_score).alias("place")))

    held = taken.join(lists, ["last", "product"]).where(F.col("place") <= F.col("bought") + top)
    known = held.select("customer_id", "last", "place").unionByName(
        customers.select("customer_id", "last", F.lit(None).cast("int").alias("place")))
    known = known.groupBy("customer_id", "last").agg(F.collect_list("place").alias("held"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("held") + top), F.col("held")), 1, top)
    chosen = known.select("customer_id", "last", F.posexplode(free).alias("position", "place"))
    return chosen.join(lists, ["last", "place"]).select(
        "customer_id", (F.col("position") + 1).alias("rank"), F.col("product").alias("product_number"))
