"""Joins of the warehouse: lookups, key swaps and anti-joins that withstand skewed keys.

A lookup is one outer join over one scan of the big side. A lookup table of moderate size goes to every executor, so the
big side stays where it is. Otherwise both sides are dealt by key, and keys that carry a large share of the big side (one product on a tenth of all
order lines, one reseller on a fiftieth) are found by an exact count. Their rows, and those
without a key, are dealt over several partitions by a salt, and their lookup rows are repeated to match.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import reliable_checkpoint

# A key is hot when it carries at least this share of the big side's rows.
HOT_SHARE = 0.005
# Partitions over which a hot key's rows are dealt.
SALTS = 32
# Groups of keys that are counted together before single keys are.
KEY_GROUPS = 4096
# A lookup with at most this many rows goes to every executor.
BROADCAST_ROWS = 400_000


def hot_keys(df: DataFrame, key: Column, share: float = HOT_SHARE) -> list[Any]:
    """The non-NULL values of ``key`` that carry at least ``share`` of the rows: 1 / share values at most.

    Rows are counted per group of keys first. Only keys of groups that carry as much are counted one by one, so a
    column with a different key in nearly every row isn't shuffled.
    """
    keys = df.select(key.alias("_hot"))
    group = F.when(F.col("_hot").isNotNull(), F.pmod(F.xxhash64("_hot"), F.lit(KEY_GROUPS)))
    groups = keys.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows")).collect()
    least = share * sum(r["_rows"] for r in groups)
    large = [r["_group"] for r in groups if r["_group"] is not None and r["_rows"] >= least]
    if not large:
        return []
    counts = keys.where(group.isin(large)).groupBy("_hot").agg(F.count(F.lit(1)).alias("_rows"))
    return [r["_hot"] for r in counts.where(F.col("_rows") >= least).collect()]


def lookup_join(big: DataFrame, lookup: DataFrame, big_key: Column, lookup_key: Column,
                hot: Sequence[Any] | None = None, counted: DataFrame | None = None,
                broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left outer equi-join ``big`` to ``lookup`` on ``big_key == lookup_key``.

    Output: ``big``'s columns then ``lookup``'s; a NULL or unmatched key keeps
    NULL lookup columns, and a key repeated in ``lookup`` multiplies the row.
    ``hot`` lists the hot keys if they are known; none for a key that is unique. Otherwise the lookup is
    stored and measured, and if it has more than ``broadcast_rows`` rows, the hot keys are counted: in
    ``counted`` if the key comes from a table that ``big`` was made of.
    """
    left, right = big.withColumn("_lk", big_key), lookup.withColumn("_rk", lookup_key)
    same = F.col("_lk") == F.col("_rk")
    measured = hot is None
    if measured:
        right = reliable_checkpoint(right.where(F.col("_rk").isNotNull()))
        if right.count() <= broadcast_rows:
            return left.join(F.broadcast(right), same, "left").select(*big.columns, *lookup.columns)
        hot = hot_keys(big if counted is None else counted, big_key)
    if hot:
        spread = F.col("_lk").isNull() | F.col("_lk").isin(list(hot))
        # The salt depends on the row alone, so a repeated task deals the same rows to the same partitions.
        salt = F.when(spread, F.pmod(F.xxhash64(*big.columns), F.lit(SALTS))).otherwise(0)
        left = left.withColumn("_ls", salt.cast("int"))
        copies = F.when(F.col("_rk").isin(list(hot)),
                        F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
        right = right.withColumn("_rs", F.explode(copies))
        same = same & (F.col("_ls") == F.col("_rs"))
    if measured:
        # The lookup is the smaller side: hashing its part spares sorting the big one.
        right = right.hint("shuffle_hash")
    return left.join(right, same, "left").select(*big.columns, *lookup.columns)


def repeats(lookup: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that have several rows, as often as they occur.

    Joined in place of ``lookup``, they multiply rows as it would, when none of its columns is wanted.
    """
    several = lookup.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("_n")).where(F.col("_n") > 1)
    return several.select(key, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy")).select(key)


def enrich(df: DataFrame, df_key: Column, *lookups: tuple[DataFrame, Column]) -> DataFrame:
    """Add attributes to rows that each have a key of their own (such as customers) from lookups by that key.

    ``lookups`` pairs each lookup with its key. All are joined on one column, so the rows are dealt by key once.
    """
    out = df.withColumn("_lk", df_key)
    for lookup, lookup_key in lookups:
        out = out.join(lookup.withColumn("_rk", lookup_key), F.col("_lk") == F.col("_rk"), "left").drop("_rk")
    return out.drop("_lk")


def lookup_key(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column, key: str) -> DataFrame:
    """Add a dimension's surrogate key ``key`` to ``fact`` by its natural key (NULL
    when unmatched); only the two key columns of the dimension take part."""
    keys = dim.select(F.col(key), dim_key.alias("_natural"))
    return lookup_join(fact, keys, fact_key, F.col("_natural")).drop("_natural")


def missing_from(child: DataFrame, parent: DataFrame, child_key: Column, parent_key: Column,
                 null_aware: bool = True) -> DataFrame:
    """Rows of ``child`` whose key is not among ``parent``'s keys.

    ``null_aware=True`` follows SQL ``NOT IN``, except that a NULL child key is never
    reported, not even if there are no parents; if any parent key is NULL nothing is reported. With
    ``null_aware=False`` NULL child keys are reported and parent NULLs ignored.
    The anti-join is an ordinary equi-join (shuffled or broadcast by size), not
    Spark's null-aware anti-join, which degrades to a nested loop when the
    parent is too large to broadcast.
    """
    keys = parent.select(parent_key.alias("_pk"))
    if null_aware:
        if keys.where(F.col("_pk").isNull()).limit(1).count() > 0:
            return child.limit(0)
        candidates = child.where(child_key.isNotNull())
    else:
        candidates = child
    keys = keys.where(F.col("_pk").isNotNull()).distinct()
    return (candidates.withColumn("_ck", child_key)
            .join(keys, F.col("_ck") == F.col("_pk"), "left_anti")
            .drop("_ck"))


def unmatched(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Fact rows that find no row in at least one dimension, joined on key columns.

    ``dims`` pairs each dimension with the integer key column the fact and the dimension
    share. A dimension takes part as the set of its keys, with 64 neighbouring keys to a row, so the
    fact is never multiplied, and stays in place next to dimensions of many million rows.
    """
    out, missing = fact, F.lit(False)
    for i, (dim, key) in enumerate(dims):
        block, bits = f"_block_{i}", f"_bits_{i}"
        of = F.shiftright(F.col(key).cast("bigint"), 6)
        bit = F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")
        keys = dim.where(F.col(key).isNotNull()).groupBy(of.alias(block)).agg(F.bit_or(bit).alias(bits))
        # Two numbers a row, so that more of them can go to every executor.
        out = lookup_join(out, keys, of, F.col(block), counted=fact, broadcast_rows=4 * BROADCAST_ROWS)
        missing = missing | F.coalesce(F.col(bits).bitwiseAND(bit) == 0, F.lit(True))
    return out.where(missing).select(*fact.columns)
