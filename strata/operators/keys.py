"""Gap-free surrogate keys over a global order, without a single-partition window.

``row_number() over (order by ...)`` with no partition moves every row into one
task. Instead the rows are range-partitioned on the sort order and sorted inside
each range; each row's position inside its range comes from
``monotonically_increasing_id`` (range index in the upper bits, position in the
lower 33 bits). That tagging is checkpointed to the shared folder so counting
and numbering see the very same ranges, even after a lost executor. The count per
range is a table of at most ``spark.sql.shuffle.partitions`` rows; a running sum
over it gives each range's offset, and the key is offset + position + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import reliable_checkpoint

_POSITION_BITS = 33


def _order_column(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def add_gap_free_key(df: DataFrame, name: str, order: Sequence[Column | str],
                     num_ranges: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` as BIGINT column ``name`` (first column).

    ``order`` should be a total order (add tie-breaking columns); rows that tie
    on all of it take consecutive keys in an unspecified order.
    """
    order_cols = [_order_column(c) for c in order]
    ranged = (df.repartitionByRange(num_ranges, *order_cols) if num_ranges
              else df.repartitionByRange(*order_cols))
    tagged = reliable_checkpoint(
        ranged.sortWithinPartitions(*order_cols).withColumn("_row_id", F.monotonically_increasing_id()))
    range_id = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    position = F.col("_row_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    counts = tagged.groupBy(range_id.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per non-empty range: small by construction, so the window and the broadcast are cheap.
    offsets = counts.select(
        F.col("_range"),
        (F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_rows")).alias("_offset"))
    keyed = (tagged.withColumn("_range", range_id).withColumn("_position", position)
             .join(F.broadcast(offsets), "_range")
             .withColumn(name, (F.col("_offset") + F.col("_position") + F.lit(1)).cast("bigint")))
    return keyed.select(name, *df.columns)


def value_ranks(df: DataFrame, value: str, name: str, descending: bool = False,
                num_ranges: int | None = None) -> DataFrame:
    """Every distinct ``value`` (as ``_value``) with its rank ``name`` over the whole table: equal values
    share the lowest rank (SQL ``RANK()``), without a single-partition window.

    Rows are first reduced to distinct values with their counts. Those are
    range-partitioned and checkpointed as in :func:`add_gap_free_key`; each range's
    offset is a running sum over the small table of range totals, and the rank is
    offset + rows before the value in its range + 1.
    """
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    order_v = F.col("_value").desc_nulls_last() if descending else F.col("_value").asc_nulls_first()
    ranged = (counts.repartitionByRange(num_ranges, order_v) if num_ranges
              else counts.repartitionByRange(order_v))
    tagged = reliable_checkpoint(
        ranged.sortWithinPartitions(order_v).withColumn("_row_id", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_range", F.shiftright(F.col("_row_id"), _POSITION_BITS))
    totals = tagged.groupBy("_range").agg(F.sum("_rows").alias("_range_rows"))
    offsets = totals.select(
        "_range",
        (F.sum("_range_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_range_rows")).alias("_offset"))
    before = F.coalesce(F.sum("_rows").over(
        Window.partitionBy("_range").orderBy("_row_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (tagged.join(F.broadcast(offsets), "_range")
            .select("_value", (F.col("_offset") + before + F.lit(1)).cast("bigint").alias(name)))
