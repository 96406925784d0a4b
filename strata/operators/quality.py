"""Data-quality and profiling operators. Each returns a DataFrame of findings;
an empty result means the check passed (``value_domain`` lists values instead).

All of them are aggregations or filters with map-side partial aggregation, so a
value that occurs in a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.amounts import breaks_amount_rule
from strata.functions.text import col_, fold, untrimmed


def key_violations(df: DataFrame, key: str, text: bool = False) -> DataFrame:
    """Key groups that are NULL or have more than one row: ``key_value``, ``count_num``.

    Integer keys show their decimal text. Text keys group ignoring trailing
    spaces and case and show the smallest original spelling. A NULL key is one
    group, reported even when it occurs once.
    """
    group = fold(key) if text else F.col(key)
    shown = F.min(F.col(key)) if text else F.first(F.col(key).cast("string"))
    return (df.groupBy(group.alias("_group"))
            .agg(shown.cast("string").alias("key_value"), F.count(F.lit(1)).alias("count_num"))
            .where(F.col("_group").isNull() | (F.col("count_num") > 1))
            .select("key_value", "count_num"))


def untrimmed_values(df: DataFrame, column: str, trailing: bool = False) -> DataFrame:
    """Distinct values with unwanted spaces and their row counts: ``value``, ``rows``."""
    return (df.where(untrimmed(column, trailing))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def value_domain(df: DataFrame, expr: Column | str) -> DataFrame:
    """Distinct values grouped ignoring trailing spaces and case: ``value`` (smallest
    original spelling; NULL its own group) and ``rows``."""
    e = col_(expr)
    return (df.select(e.alias("_v"))
            .groupBy(fold("_v").alias("_group"))
            .agg(F.min("_v").alias("value"), F.count(F.lit(1)).alias("rows"))
            .select("value", "rows"))


def inverted_intervals(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that end before they start (NULL ends or starts are not reported)."""
    return df.where(F.col(end) < F.col(start))


def invalid_int_dates(df: DataFrame, column: str) -> DataFrame:
    """Distinct integer dates that are not positive or not 8 characters long:
    ``value``, ``rows``. NULL is not reported, nor are 8-digit non-dates."""
    c = F.col(column)
    bad = (c <= F.lit(0)) | (F.length(c.cast("string")) != F.lit(8))
    return (df.where(c.isNotNull() & bad)
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def inconsistent_amounts(df: DataFrame, sales: str, quantity: str, price: str) -> DataFrame:
    """Distinct (sales, quantity, price) triples that break sales = quantity x price,
    or have a NULL or non-positive member; sorted ascending, NULLs first."""
    cols = [F.col(sales), F.col(quantity), F.col(price)]
    return (df.where(breaks_amount_rule(*cols)).select(*cols).distinct()
            .orderBy(*[c.asc_nulls_first() for c in cols]))


def future_dates(df: DataFrame, column: str, as_of: Column) -> DataFrame:
    """Rows whose date lies after the ``as_of`` day (NULL not reported)."""
    return df.where(F.col(column) > as_of.cast("date"))


def join_fanout(df: DataFrame, key: str) -> DataFrame:
    """Keys with more than one row: ``key_value``, ``rows``."""
    return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


# Rows that one task compares with each other.
ROWS_PER_TASK = 1_000_000


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows that occur more than once (NULL equal to NULL), with ``copies``.

    Nearly every row is a group of its own, so counting before the shuffle would fill a task's memory and save nothing.
    Equal rows are brought together first, in as many parts as the number of rows asks for.
    """
    columns = list(columns or df.columns)
    rows = df.select(*columns)
    return (rows.repartition(rows.count() // ROWS_PER_TASK + 1, *columns)
            .groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
