"""Window-based operators: newest row per key and version histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import col_


def _asc(c: Column | str) -> Column:
    return col_(c).asc_nulls_first()


def keep_latest(df: DataFrame, key: str, order_by: str, ties: Sequence[str] | None = None) -> DataFrame:
    """Keep the newest row per non-NULL ``key``, newest by ``order_by`` (NULL loses).

    Rows with a NULL key are dropped. Remaining ties are broken by ``ties``
    (default: every other column), so the result is deterministic and exact
    repeats collapse to one row.

    Plan: ``row_number() == 1`` is planned as a partial top-1 per key before the
    shuffle (``WindowGroupLimit``) and a final one after it, so a key carrying a
    large share of the rows is reduced map-side and never lands whole in one task.
    """
    if ties is None:
        ties = [c for c in df.columns if c not in (key, order_by)]
    w = Window.partitionBy(key).orderBy(F.col(order_by).desc_nulls_last(), *[_asc(t) for t in ties])
    return (df.where(F.col(key).isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def close_versions(df: DataFrame, partition: Column, start: str, ties: Sequence[str],
                   end_name: str) -> DataFrame:
    """Add ``end_name``: the next version's start date minus one day, NULL for the last.

    Versions of one ``partition`` value are ordered by ``start`` and then ``ties``;
    identical repeats follow each other, so the first copy ends the day before it
    starts. The source's own end dates are not consulted.
    """
    w = Window.partitionBy(partition).orderBy(_asc(start), *[_asc(t) for t in ties])
    return df.withColumn(end_name, F.date_sub(F.lead(F.col(start)).over(w).cast("date"), 1))


def number_versions(df: DataFrame, partition: Column, start: str, ties: Sequence[str]) -> DataFrame:
    """Add ``version_no`` (1-based position), ``valid_to`` and ``is_current`` per partition."""
    w = Window.partitionBy(partition).orderBy(_asc(start), *[_asc(t) for t in ties])
    return (df.withColumn("version_no", F.row_number().over(w))
            .withColumn("valid_to", F.date_sub(F.lead(F.col(start)).over(w).cast("date"), 1))
            .withColumn("is_current", F.col("valid_to").isNull()))
