"""Customer analytics over cleaned sales: summaries, RFM scores, cohorts, gaps, dormancy,
and RFM segments.

Sales are first attached to customers (the sales customer id text converted to
an integer and matched to the silver customer id) and then reduced per customer
or per customer and day before any window runs, so a reseller placing a large
share of all orders is combined map-side and each window partition holds at
most one row per order day of one customer.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import month_start
from strata.functions.ids import customer_id_from_text
from strata.operators.joins import lookup_join
from strata.operators.keys import value_ranks
from strata.plans.silver import describe_customers
from strata.session import reliable_checkpoint


def customer_sales(sales: DataFrame, customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver sales rows that belong to a silver customer: customer_id,
    customer_number, order_number, order_date, amount (repaired sales) and the columns of ``sales`` named in ``keep``."""
    cu = customers.select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"))
    rows = sales.select(customer_id_from_text("sls_cust_id", strict=False).alias("_cid"),
                        F.col("sls_ord_num").alias("order_number"), F.col("sls_order_dt").alias("order_date"),
                        F.col("sls_sales").alias("amount"), *keep)
    matched = lookup_join(rows.where(F.col("_cid").isNotNull()), cu, F.col("_cid"), F.col("customer_id"))
    return matched.where(F.col("customer_id").isNotNull()).drop("_cid")


def sales_summary(cs: DataFrame) -> DataFrame:
    """One row per customer with a sale: distinct orders, rows, amount and first/last order dates."""
    return cs.groupBy("customer_id", "customer_number").agg(
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("sales_rows"),
        F.sum(F.col("amount").cast("bigint")).alias("amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def rfm_values(cs: DataFrame, as_of: Column) -> DataFrame:
    """Recency (days since the last order), frequency (distinct orders) and monetary
    (amount, 0 if none) per customer with dated sales."""
    dated = cs.where(F.col("order_date").isNotNull())
    return dated.groupBy("customer_id").agg(
        F.datediff(as_of.cast("date"), F.max("order_date")).cast("int").alias("recency_days"),
        F.countDistinct("order_number").alias("frequency"),
        F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0).cast("bigint")).alias("monetary"))


def _score(values: DataFrame, n: int, measure: str, descending: bool = False) -> Column:
    """The score of ``measure`` as an expression on its value.

    Scores rise with the rank, so the first value of each of the five scores tells them all.
    """
    ranks = value_ranks(values, measure, "_rank", descending)
    score = (F.lit(1) + F.floor(F.lit(5) * (F.col("_rank") - F.lit(1)) / F.lit(n))).cast("int")
    first = F.max("_value") if descending else F.min("_value")
    out = F.lit(1)
    for r in sorted(ranks.groupBy(score.alias("score")).agg(first.alias("first")).collect(),
                    key=lambda r: r["score"]):
        reached = F.col(measure) <= r["first"] if descending else F.col(measure) >= r["first"]
        out = F.when(reached, F.lit(r["score"])).otherwise(out)
    return out.cast("int")


def rfm_scores(values: DataFrame) -> DataFrame:
    """Scores 1..5: rank with ties sharing the lowest rank, score = 1 + floor(5 (r - 1) / N).

    Recency ranks descending (recent customers score high), frequency and
    monetary ascending.
    """
    values = reliable_checkpoint(values)
    n = values.count()
    return values.select("customer_id", "recency_days", "frequency", "monetary",
                         _score(values, n, "recency_days", descending=True).alias("r_score"),
                         _score(values, n, "frequency").alias("f_score"),
                         _score(values, n, "monetary").alias("m_score"))


def cohort_retention(cs: DataFrame) -> DataFrame:
    """Active customers per cohort month (month of the first order) and months since."""
    months = (cs.where(F.col("order_date").isNotNull())
              .select("customer_id", month_start("order_date").alias("order_month")).distinct())
    cohorts = months.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    # A customer has one row a month here, so none is hot.
    active = lookup_join(months, cohorts.withColumnRenamed("customer_id", "_cid"),
                         F.col("customer_id"), F.col("_cid"), hot=())
    since = F.months_between("order_month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy(F.col("cohort_month").alias("_cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    out = counts.join(sizes, F.col("cohort_month") == F.col("_cohort"), "left")
    return out.select("cohort_month", "months_since", "cohort_size", "active_customers",
                      (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


def order_gaps(cs: DataFrame) -> DataFrame:
    """Mean and longest gap in days between consecutive distinct order dates, for
    customers with at least two."""
    days = cs.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_dates"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    # The consecutive gaps telescope: their sum is last minus first.
    avg = (F.datediff("_last", "_first") / (F.col("order_dates") - 1)).cast("double")
    return (per.where(F.col("order_dates") >= 2)
            .select("customer_id", "order_dates", avg.alias("avg_gap_days"), "max_gap_days"))


def dormant_customers(cs: DataFrame, as_of: Column, window_days: int = 365) -> DataFrame:
    """Customers whose last dated order is more than ``window_days`` before ``as_of``."""
    dated = cs.where(F.col("order_date").isNotNull())
    per = dated.groupBy("customer_id", "customer_number").agg(
        F.max("order_date").alias("last_order_date"),
        F.sum(F.col("amount").cast("bigint")).alias("lifetime_amount"))
    days = F.datediff(as_of.cast("date"), F.col("last_order_date"))
    return (per.where(days > F.lit(window_days))
            .select("customer_id", "customer_number", "last_order_date", days.cast("int").alias("days_since"),
                    "lifetime_amount"))


def standardize(values: DataFrame, columns: list[str]) -> DataFrame:
    """Each column minus its mean, divided by its population standard deviation (0 if that is 0)."""
    values = reliable_checkpoint(values.select("customer_id", *columns))
    stats = values.agg(*[F.avg(c).alias(f"{c}_mean") for c in columns],
                       *[F.stddev_pop(c).alias(f"{c}_sd") for c in columns]).first()
    cols = []
    for c in columns:
        mean, sd = stats[f"{c}_mean"], stats[f"{c}_sd"]
        z = F.lit(0.0) if not sd else (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
        cols.append(z.alias(f"z_{c}"))
    return values.select("customer_id", *cols)


def kmeans_segments(points: DataFrame, k: int = 4, max_iterations: int = 10_000, seed: int = 11) -> DataFrame:
    """Lloyd's k-means on the ``z_*`` columns until assignments settle.

    Only the k centroids travel through the driver (k small rows per round);
    each round is one distributed pass that assigns points to the nearest
    centroid and averages the members, and only the last assignment is returned. An empty
    segment is re-seeded with the point farthest from its centroid. Without points there are no rows. Stops when the members'
    means equal the centroids they were assigned with, i.e. when no assignment can change;
    if that takes more than ``max_iterations`` rounds it is an error.
    """
    features = [c for c in points.columns if c.startswith("z_")]
    points = reliable_checkpoint(points)
    seeds = points.orderBy(F.xxhash64(F.col("customer_id"), F.lit(seed))).limit(k * 20).collect()
    if not seeds:
        return points.select("customer_id", F.lit(0).alias("segment"))
    centroids = _spread_seeds([[r[c] for c in features] for r in seeds], k)
    for _ in range(max_iterations):
        assigned = _assign(points, features, centroids)
        means = {r["segment"]: [r[f] for f in features]
                 for r in assigned.groupBy("segment").agg(*[F.avg(f).alias(f) for f in features]).collect()}
        for s in range(k):
            if s not in means:
                far = assigned.orderBy(F.col("_dist").desc(), F.col("customer_id")).first()
                means[s] = [far[f] for f in features]
        updated = [means[s] for s in range(k)]
        moved = max(abs(a - b) for new, old in zip(updated, centroids) for a, b in zip(new, old))
        if moved <= 1e-12:
            # Every segment's centroid is the mean of its members and each point is
            # nearest to its own centroid, so the assignment has settled.
            return assigned.select("customer_id", "segment")
        centroids = updated
    raise RuntimeError(f"segments did not settle in {max_iterations} rounds")


def _spread_seeds(candidates: list[list[float]], k: int) -> list[list[float]]:
    """Farthest-point choice of k distinct starting centroids among the candidates."""
    chosen = [candidates[0]]
    while len(chosen) < k:
        best = max(candidates, key=lambda p: min(math.dist(p, c) for c in chosen))
        chosen.append(best)
    return chosen


def _assign(points: DataFrame, features: list[str], centroids: list[list[float]]) -> DataFrame:
    dists = [sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(features)) for c in centroids]
    best = F.lit(0)
    best_d = dists[0]
    for s in range(1, len(dists)):
        best = F.when(dists[s] < best_d, F.lit(s)).otherwise(best)
        best_d = F.least(best_d, dists[s])
    return points.select("customer_id", *features, best.cast("int").alias("segment"), best_d.alias("_dist"))


DETAILS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_history(raw: DataFrame) -> DataFrame:
    """Every version of each customer's details with the dates between which it was valid.

    Rows without an id or a create date are left out. Per customer and date the row with the
    greatest details counts, and a date that changes nothing starts no version.
    """
    known = raw.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    cleaned = describe_customers(known).select("cst_id", "cst_create_date", F.struct(*DETAILS).alias("_now"))
    daily = cleaned.groupBy("cst_id", "cst_create_date").agg(F.max("_now").alias("_now"))
    by_date = Window.partitionBy("cst_id").orderBy("cst_create_date")
    changed = (daily.withColumn("_before", F.lag("_now").over(by_date))
               .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_now"))))
    versions = changed.withColumns({"version_no": F.row_number().over(by_date),
                                    "valid_to": F.date_sub(F.lead("cst_create_date").over(by_date), 1)})
    return versions.select("cst_id", "version_no", "_now.*", F.col("cst_create_date").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def buying_habits(cs: DataFrame, until: dt.date) -> DataFrame:
    """What a customer's orders before ``until`` tell about the next one: a row per customer with an order by then."""
    end = F.lit(until)
    before = cs.where(F.col("order_date") < end)
    days = F.datediff(end, F.col("order_date"))
    # One row per order first: counting distinct orders for each period would repeat every line as often.
    orders = before.groupBy("customer_id", "order_number").agg(
        F.min(days).alias("_last"), F.max(days).alias("_first"),
        F.sum(F.greatest("amount", F.lit(0)).cast("bigint")).alias("_spent"))
    recent = [F.count(F.when(F.col("_last") <= n, F.col("order_number"))).alias(f"orders_{n}") for n in (91, 182, 365)]
    per = orders.groupBy("customer_id").agg(
        F.min("_last").alias("since_last"), F.max("_first").alias("since_first"),
        F.count("order_number").alias("orders"), F.coalesce(F.sum("_spent"), F.lit(0)).alias("spent"), *recent)
    # Counts and times matter by their ratio: one order more means much after the first, little after the tenth.
    return per.select("customer_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in per.columns[1:]])


def repurchase_prediction(cs: DataFrame, cutoff: dt.date = dt.date(2024, 7, 1), months: int = 6) -> DataFrame:
    """The chance that each past buyer orders again within ``months`` months from ``cutoff``, and whether they did.

    A logistic regression learns from the same number of months before the cutoff: who
    bought in them, given their orders until then. No later sale takes part.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Both periods and what came of them are read from here.
    cs = reliable_checkpoint(cs.where(F.col("order_date").isNotNull()).groupBy(
        "customer_id", "order_number", "order_date").agg(
        F.sum(F.greatest("amount", F.lit(0)).cast("bigint")).alias("amount")))

    def month(shift: int) -> dt.date:
        index = cutoff.year * 12 + cutoff.month - 1 + shift
        return dt.date(index // 12, index % 12 + 1, cutoff.day)

    def buyers(start: dt.date, end: dt.date) -> DataFrame:
        return (cs.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
                .select("customer_id", F.lit(1.0).alias("bought")).distinct())

    def labelled(until: dt.date, end: dt.date) -> DataFrame:
        return buying_habits(cs, until).join(buyers(until, end), "customer_id", "left").fillna(0.0, ["bought"])

    train, now = reliable_checkpoint(labelled(month(-months), cutoff)), labelled(cutoff, month(months))
    seen = train.agg(F.avg("bought")).first()[0]
    if seen in (None, 0.0, 1.0):
        return now.select("customer_id", F.lit(0.5 if seen is None else seen).alias("probability"),
                          (F.col("bought") > 0).alias("bought"))
    features = VectorAssembler(inputCols=[c for c in train.columns if c not in ("customer_id", "bought")],
                               outputCol="features")
    model = LogisticRegression(labelCol="bought", regParam=0.001).fit(features.transform(train))
    chance = vector_to_array("probability")[1]
    return model.transform(features.transform(now)).select("customer_id", chance.alias("probability"),
                                                           (F.col("bought") > 0).alias("bought"))
