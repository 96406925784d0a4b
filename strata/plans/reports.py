"""Reports over the gold star schema.

Each report takes star rows (fact rows carrying the dimension attributes it
needs) and aggregates them. Aggregations run partial-then-final, so a hot
product or customer is combined map-side; windows run only over the small
aggregated tables (one row per category and month, per product, and so on).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import month_start, whole_years


def _amount_sum(c: str = "sales_amount") -> Column:
    """BIGINT sum, NULLs ignored, NULL if all are NULL."""
    return F.sum(F.col(c).cast("bigint"))


def _amount_total(c: str = "sales_amount") -> Column:
    """BIGINT sum, NULLs ignored, 0 if all are NULL."""
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint"))


def sales_by_country_category(star: DataFrame) -> DataFrame:
    return star.groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("sales_rows"), _amount_sum().alias("sales_amount"))


def monthly_sales_by_category(star: DataFrame) -> DataFrame:
    """Orders, fact rows and amount per order month and category."""
    return (star.groupBy(month_start("order_date").alias("order_month"), F.col("category"))
            .agg(F.countDistinct("order_number").alias("orders"), F.count(F.lit(1)).alias("sales_rows"),
                 _amount_sum().alias("sales_amount")))


def revenue_by_country_year(star: DataFrame) -> DataFrame:
    """Fact rows, distinct customers and amount per country and order year."""
    return (star.groupBy(F.col("country"), F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("sales_rows"), F.countDistinct("customer_key").alias("customers"),
                 _amount_sum().alias("sales_amount")))


AGE_BANDS = ((20, "<20"), (30, "20-29"), (40, "30-39"), (50, "40-49"), (60, "50-59"), (70, "60-69"))


def age_band(age: Column) -> Column:
    """'<20', '20-29', ..., '60-69', '70+'; 'unknown' for NULL or negative ages."""
    out = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit("70+"))


def sales_by_age_band(star: DataFrame) -> DataFrame:
    """Fact rows, distinct customers and amount per customer age band at order time."""
    band = age_band(whole_years("birth_date", "order_date"))
    return (star.groupBy(band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("sales_rows"), F.countDistinct("customer_key").alias("customers"),
                 _amount_sum().alias("sales_amount")))


def shipping_lead_times(star: DataFrame) -> DataFrame:
    """Lead time (ship minus order, in days) and late shipments per category and order year."""
    shipped = star.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    lead = F.datediff("shipping_date", "order_date")
    late = F.col("due_date").isNotNull() & (F.col("shipping_date") > F.col("due_date"))
    return (shipped.groupBy(F.col("category"), F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("shipped_rows"), F.avg(lead).cast("double").alias("avg_lead_days"),
                 F.max(lead).cast("int").alias("max_lead_days"),
                 F.count(F.when(late, F.lit(1))).alias("late_rows")))


def category_share_by_country(star: DataFrame) -> DataFrame:
    """Each category's share of its country's amount (NULL when the country total is 0)."""
    amounts = star.groupBy("country", "category").agg(_amount_total().alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("country"))
    return amounts.select("country", "category", "amount",
                          F.when(total != 0, F.col("amount") / total).cast("double").alias("share"))


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def filled_months(monthly: DataFrame) -> DataFrame:
    """``monthly`` (category, order_month, amount) with a row of 0 for every month that a category misses
    between its first and its last one.

    Each row brings the empty months before the category's next one, so the order lines behind ``monthly``
    are read once.
    """
    following = F.lead("order_month").over(Window.partitionBy("category").orderBy("order_month"))
    last_empty = F.coalesce(F.add_months("_following", -1), F.col("order_month"))
    return (monthly.withColumn("_following", following)
            .select("category", F.col("order_month").alias("_month"), "amount",
                    F.explode(F.sequence("order_month", last_empty, F.expr("interval 1 month"))).alias("order_month"))
            .select("category", "order_month",
                    F.when(F.col("order_month") == F.col("_month"), F.col("amount")).otherwise(0)
                    .cast("bigint").alias("amount")))


def monthly_amounts(star: DataFrame) -> DataFrame:
    """Amount per category and order month, for lines with an order date."""
    return (star.where(F.col("order_date").isNotNull())
            .groupBy(F.col("category"), month_start("order_date").alias("order_month"))
            .agg(_amount_total().alias("amount")))


def rolling_category_sales(star: DataFrame) -> DataFrame:
    """Monthly amount per category, months without facts filled with 0 between a
    category's first and last month, with a rolling three-calendar-month total."""
    w = (Window.partitionBy("category").orderBy(_month_index(F.col("order_month")))
         .rangeBetween(-2, 0))
    return filled_months(monthly_amounts(star)).select(
        "category", "order_month", "amount", F.sum("amount").over(w).cast("bigint").alias("rolling_3m"))


def yoy_category_growth(star: DataFrame) -> DataFrame:
    """Amount per category and year with the previous calendar year's amount and growth."""
    yearly = (star.where(F.col("order_date").isNotNull())
              .groupBy(F.col("category"), F.year("order_date").alias("order_year"))
              .agg(_amount_total().alias("amount")))
    # A window over the few yearly rows: joining them to themselves would read all order lines twice.
    year_before = Window.partitionBy("category").orderBy("order_year").rangeBetween(-1, -1)
    prev_amount = F.col("prev_amount")
    return (yearly.withColumn("prev_amount", F.coalesce(F.sum("amount").over(year_before), F.lit(0)).cast("bigint"))
            .select("category", "order_year", "amount", "prev_amount",
                    F.when(prev_amount != 0, F.col("amount") / prev_amount - 1).cast("double").alias("growth")))


def top_products_by_category(star: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` current products by amount within each category (ties by product key).

    The fact is first reduced to one row per product (partial aggregation), so
    the ranking window only sees one row per product; ``row_number() <= top``
    is planned with a partial top-k before the shuffle.
    """
    per_product = (star.where(F.col("product_key").isNotNull()).groupBy("product_key")
                   .agg(_amount_total().alias("sales_amount")))
    attrs = products.select(F.col("product_key").alias("_pk"), "category", "product_number", "product_name")
    ranked = per_product.join(attrs, F.col("product_key") == F.col("_pk"), "left")
    w = Window.partitionBy("category").orderBy(F.col("sales_amount").desc(), F.col("product_key").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_key", "product_number",
                    "product_name", "sales_amount"))
