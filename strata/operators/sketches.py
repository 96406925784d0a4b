"""Approximate aggregates for very large inputs.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which are built
per partition and merged, so the shuffle carries one small sketch per group
and partition instead of every distinct value. Quantiles use Spark's
Greenwald-Khanna ``percentile_approx``. Heavy hitters are counted exactly, since
partial counts already keep the shuffle small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^14 registers, relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values (0 when there are none), as DOUBLE."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double")


def approx_quantiles(c: Column | str, quantiles: Sequence[float], accuracy: int = 10_000) -> Column:
    """Array of estimated quantiles; each is a value of the column whose rank is
    within about n / accuracy of the exact rank."""
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(c, list(quantiles), accuracy)


def heavy_hitters(df: DataFrame, key: Column, min_share: float) -> DataFrame:
    """Keys on at least ``min_share`` of all rows, as ``key`` and ``est_share``.

    Every row is counted. Counts are combined before the shuffle, so a heavy key costs one row per
    partition. NULL keys count toward the total but are never reported.
    """
    total = df.count()
    counts = df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("_n"))
    shares = counts.select("key", (F.col("_n") / F.lit(max(total, 1))).cast("double").alias("est_share"))
    return shares.where(F.col("key").isNotNull() & (F.col("est_share") >= F.lit(min_share)))
