"""Product analytics: baskets, version-costed margins, line inference and a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import month_start
from strata.functions.text import fold
from strata.operators.joins import lookup_join
from strata.plans.reports import filled_months, monthly_amounts


def product_pairs(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Unordered pairs of distinct products bought in the same order, with the number
    of orders containing both, for pairs in at least ``min_orders`` orders.

    Products are folded keys (trailing spaces removed, upper-cased). Baskets are
    first reduced to distinct (order, product) rows, and products in fewer than
    ``min_orders`` orders are dropped before pairing, since no pair containing
    them can qualify. Pairs are formed by a self-join on the order number, so
    each order contributes only the pairs of its own distinct products.
    """
    baskets = (sales.select(F.col("sls_ord_num").alias("order_number"), fold("sls_prd_key").alias("product"))
               .where(F.col("product").isNotNull()).distinct())
    frequent = (baskets.groupBy("product").agg(F.count(F.lit(1)).alias("_orders"))
                .where(F.col("_orders") >= min_orders).select(F.col("product").alias("_p")))
    kept = baskets.join(frequent, F.col("product") == F.col("_p"), "left_semi")
    a = kept.select(F.col("order_number"), F.col("product").alias("product_a"))
    b = kept.select(F.col("order_number").alias("_order"), F.col("product").alias("product_b"))
    pairs = a.join(b, (F.col("order_number") == F.col("_order")) & (F.col("product_a") < F.col("product_b")))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def sales_with_version_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and margin per product number and order year, costing each sale
    at the product version valid on its order date.

    ``sales`` are silver sales (as written, so units are in ``sls_price``) and
    ``products`` silver product versions. Each line meets all versions of its product in one row, so lines are
    neither multiplied nor grouped one by one. A line that several
    versions cover takes the one with the latest start, then highest id.
    """
    lines = sales.where(F.col("sls_order_dt").isNotNull()).select(
        fold("sls_prd_key").alias("_key"), F.col("sls_order_dt").alias("_date"),
        F.col("sls_price").cast("bigint").alias("_units"), F.col("sls_sales").cast("bigint").alias("_sales"))
    versions = products.groupBy(fold("prd_key").alias("_vkey")).agg(F.collect_list(F.struct(
        "prd_start_dt", "prd_id", F.col("prd_key").alias("_number"), "prd_cost", "prd_end_dt")).alias("_versions"))
    found = lookup_join(lines, versions, F.col("_key"), F.col("_vkey"))

    def covers(v):
        return (v["prd_start_dt"] <= F.col("_date")) & (v["prd_end_dt"].isNull() | (v["prd_end_dt"] >= F.col("_date")))

    chosen = found.withColumn("_v", F.array_max(F.filter("_versions", covers)))
    matched = F.col("_v").isNotNull()
    per_line = chosen.select(
        F.when(matched, F.col("_v._number")).otherwise(F.col("_key")).alias("product_number"),
        F.year("_date").alias("order_year"), F.lit(1).cast("bigint").alias("_n"), matched.alias("_matched"),
        F.col("_sales").alias("_revenue"), (F.col("_v.prd_cost").cast("bigint") * F.col("_units")).alias("_cost"),
        F.when(matched, F.col("_sales")).alias("_matched_revenue"))
    zero = F.lit(0).cast("bigint")
    out = per_line.groupBy("product_number", "order_year").agg(
        F.sum("_n").cast("bigint").alias("sales_rows"),
        F.sum(F.when(F.col("_matched"), F.col("_n")).otherwise(zero)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum("_revenue"), zero).alias("revenue"),
        F.coalesce(F.sum("_cost"), zero).alias("cost"),
        F.coalesce(F.sum("_matched_revenue"), zero).alias("_mrev"))
    return out.select("product_number", "order_year", "sales_rows", "matched_rows", "revenue", "cost",
                      (F.col("_mrev") - F.col("cost")).alias("margin"))


KNOWN_LINES = ("Mountain", "Road", "Other Sales", "Touring")


def product_line_inference(dim_products: DataFrame, holdout_modulo: int = 10,
                           holdout_below: int = 2) -> DataFrame:
    """Learn product lines from product names and predict a line for every product
    (multinomial logistic regression, trained and applied as a Spark ML pipeline).

    The features are all words of the product name. In a name such as
    ``Summit Bags - Cobalt - 48`` the leading word names the series, which carries the
    line, so it counts as a feature of its own with more weight. Training uses labelled rows whose
    ``product_id % holdout_modulo`` is at least ``holdout_below``; the rest are held out for measuring accuracy.
    Without labelled rows nothing can be learned, and no line is predicted.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer

    words = F.split(F.lower(F.coalesce(F.col("product_name"), F.lit(""))), "[^\\p{L}\\p{N}]+")
    named = F.filter(words, lambda w: w != F.lit(""))
    series = F.concat(F.lit("series="), F.coalesce(F.try_element_at(named, F.lit(1)), F.lit("")))
    # Counts, not presence: the series word stands for as many as eight others.
    tokens = F.concat(F.array_repeat(series, 8), named)
    rows = dim_products.select("product_key", "product_id", "product_line", tokens.alias("_tokens"))
    known = F.when(F.col("product_line").isin(*KNOWN_LINES), F.col("product_line"))
    rows = rows.withColumn("known_line", known)
    train = rows.where(F.col("known_line").isNotNull()
                       & ((F.col("product_id") % holdout_modulo) >= holdout_below))
    if train.isEmpty():
        return rows.select("product_key", "product_id", "known_line", F.lit(None).cast("string").alias("predicted_line"))
    indexer = StringIndexer(inputCol="known_line", outputCol="_label").fit(train)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=1 << 18),
        indexer,
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                           family="multinomial", regParam=0.01, maxIter=200),
    ])
    model = pipeline.fit(train)
    to_line = IndexToString(inputCol="_pred", outputCol="predicted_line", labels=indexer.labels)
    scored = to_line.transform(model.transform(rows))
    return scored.select("product_key", "product_id", "known_line", "predicted_line")


def sales_forecast(star: DataFrame, horizon: int = 6) -> DataFrame:
    """Next ``horizon`` months of sales amount per category from a least-squares
    linear trend over the monthly totals since the category's first month
    (months without facts count 0; forecasts never go below 0).

    Fitting uses the built-in ``regr_slope``/``regr_intercept`` aggregates, one
    group per category, over the small monthly table.
    """
    idx = (F.year("order_month") * 12 + F.month("order_month") - 1).alias("_t")
    last = F.max("order_month").over(Window.partitionBy("category"))
    filled = filled_months(monthly_amounts(star)).select(
        "category", last.alias("_last"), "order_month", F.col("amount").cast("double").alias("amount"))
    fit = filled.select("category", "_last", idx, "amount").groupBy("category", "_last").agg(
        F.regr_slope("amount", "_t").alias("_slope"), F.regr_intercept("amount", "_t").alias("_icpt"),
        F.avg("amount").alias("_mean"))
    ahead = fit.select("category", "_last", "_slope", "_icpt", "_mean",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    month = F.add_months("_last", F.col("months_ahead"))
    t = F.year(month) * 12 + F.month(month) - 1
    trend = F.coalesce(F.col("_icpt") + F.col("_slope") * t, F.col("_mean"))
    return ahead.select("category", month.alias("forecast_month"), F.col("months_ahead").cast("int"),
                        F.greatest(trend, F.lit(0.0)).alias("forecast_amount"))



def first_categories(dim_products: DataFrame) -> DataFrame:
    """Each folded product number (``_product``) with the category, in ``_first``, of its lowest product key."""
    return dim_products.groupBy(fold("product_number").alias("_product")).agg(
        F.min_by(F.struct("category"), "product_key").alias("_first"))


def sales_returns(sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Returned order lines, units and amount per month and category.

    ``sales`` are silver sales as written, so ``sls_price`` holds the raw quantity; a line
    with a negative one is a return.
    """
    returns = sales.where(F.col("sls_price") < 0).groupBy(
        month_start("sls_order_dt").alias("return_month"), fold("sls_prd_key").alias("_key")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(-F.col("sls_price").cast("bigint")).alias("_units"),
        F.coalesce(F.sum(F.abs(F.col("sls_sales").cast("bigint"))), F.lit(0)).alias("_amount"))
    found = returns.join(first_categories(dim_products), F.col("_key") == F.col("_product"), "left")
    return found.groupBy("return_month", F.col("_first.category").alias("category")).agg(
        F.sum("_lines").alias("return_lines"), F.sum("_units").alias("units"), F.sum("_amount").alias("amount"))
