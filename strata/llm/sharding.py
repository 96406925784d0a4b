"""Sharding by a k-d tree: shards of near equal bytes whose documents have similar metadata.

All documents start in one cell. Each round cuts every cell that is still to be several
shards at a weighted median along the metadata dimension in which its documents spread
widest. Medians come from histograms of bytes that Spark sums over all documents, narrowed
until the cut is close enough, so no cell is ever sorted or gathered. Only DataFrame functions are
used; the driver sees one cut per shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from strata.llm.texts import stored
from strata.operators.keys import add_gap_free_key

GRID_BITS, TIE_BITS = 20, 32
BINS = 4096


@dataclass
class Cut:
    """A cell on its way to being cut: the share of bytes for the left side and the keys still in question."""

    cell: int
    shards: int
    dimension: int
    low: int
    high: int
    wanted: float
    slack: float


def _values(spark: SparkSession, rows: list[dict[str, int]]) -> DataFrame:
    """A small table of whole numbers."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).cast("long").alias(k) for k, v in row.items()]) for row in rows])))


def _positions(docs: DataFrame, dims: list[str]) -> list[Column]:
    """Each dimension's value on a grid from 0 to 2^20 - 1: numbers by size, text by hash, null at 0."""
    numeric = [d for d in dims if isinstance(docs.schema[d].dataType, NumericType)]
    ends = docs.agg(*[f(d).cast("double").alias(f"{f.__name__}_{d}") for d in numeric for f in (F.min, F.max)]
                    or [F.count("*")]).first()
    top = (1 << GRID_BITS) - 1
    out = []
    for d in dims:
        if d in numeric:
            low, high = ends[f"min_{d}"] or 0.0, ends[f"max_{d}"] or 0.0
            place = (F.col(d).cast("double") - low) / max(high - low, 1e-300) * top
        else:
            place = F.shiftrightunsigned(F.xxhash64(F.col(d).cast("string")), 64 - GRID_BITS)
        out.append(F.when(F.col(d).isNotNull(), F.least(F.lit(top),
                                                        place.cast("long"))).otherwise(F.lit(0)).cast("long"))
    return out


def _find_medians(cells: DataFrame, cuts: list[Cut]) -> dict[int, int]:
    """The last key of the left side for every cut."""
    spark, found = cells.sparkSession, {}
    while cuts:
        table = _values(spark, [{"cell": c.cell, "dimension": c.dimension, "low": c.low,
                                 "step": (c.high - c.low) // BINS + 1} for c in cuts])
        keyed = cells.join(F.broadcast(table), "cell").withColumn("bin", F.floor(
            (F.element_at("keys", (F.col("dimension") + 1).cast("int")) - F.col("low")) / F.col("step")))
        bins = keyed.where(F.col("bin").between(0, BINS - 1)).groupBy("cell", "bin").agg(F.sum("size").alias("bytes"))
        running = F.sum("bytes").over(Window.partitionBy("cell").orderBy("bin"))
        reached = bins.withColumn("running", running)
        wanted = F.create_map(*[F.lit(x) for c in cuts for x in (c.cell, float(c.wanted))])
        hits = {r["cell"]: r for r in reached.where(F.col("running") >= wanted[F.col("cell")])
                .groupBy("cell").agg(F.min_by(F.struct("bin", "bytes", "running"), "bin").alias("hit"))
                .select("cell", "hit.*").collect()}
        left = []
        for c in cuts:
            step, hit = (c.high - c.low) // BINS + 1, hits.get(c.cell)
            if hit is None:
                found[c.cell] = c.high
                continue
            first = c.low + hit["bin"] * step
            before = hit["running"] - hit["bytes"]
            if hit["running"] - c.wanted <= c.slack or step == 1 and hit["running"] - c.wanted <= c.wanted - before:
                found[c.cell] = first + step - 1
            elif c.wanted - before <= c.slack or step == 1:
                found[c.cell] = first - 1
            else:
                left.append(Cut(c.cell, c.shards, c.dimension, first, first + step - 1, c.wanted - before, c.slack))
        cuts = left
    return found


def shard_documents(docs: DataFrame, *, dims: list[str], id_col: str = "doc_id", text_col: str = "text",
                    shards: int | None = None, target_bytes: int = 1 << 30, overhead: int = 16,
                    tolerance: float = 0.002, group_share: float = 0.01) -> DataFrame:
    """Place every document: id column, size, text_crc32, shard (from 0), slot (from 0 in each shard).

    ``size`` is the text's UTF-8 bytes plus ``overhead``; a null text has none. There are as
    many shards as given, or as ``target_bytes`` asks for. Each cut misses its share of bytes by
    at most ``tolerance`` of a shard, or by half a group of copies. Documents that tie in a dimension are
    ordered by their text, so copies with the same metadata share a shard, except that copies which together
    hold more than ``group_share`` of a shard's bytes are dealt out one by one.
    Null metadata is a value of its own, repeated rows are placed one by one, and an
    empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    meta = stored(docs.select(
        docs[id_col].alias("id"), (F.coalesce(F.octet_length(docs[text_col]), F.lit(0))
                                   + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(docs[text_col].cast("binary"), F.lit(b""))).alias("text_crc32"),
        F.xxhash64(docs[text_col]).alias("text_hash"),
        *[docs[d].alias(f"dim_{i}") for i, d in enumerate(dims)]), "documents-to-shard")
    total = meta.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    slack = tolerance * total / shards

    # Fewer texts than shards / group_share can be this heavy, so their table is small at any scale.
    heavy = (meta.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"))
             .where((F.col("bytes") > group_share * total / shards) & (F.col("copies") > 1))
             .select("text_hash", F.lit(True).alias("heavy")))
    own = F.shiftrightunsigned(F.when(F.col("heavy"), F.xxhash64("id", "text_hash")).otherwise(F.col("text_hash")),
                               64 - TIE_BITS)
    positions = _positions(meta, [f"dim_{i}" for i in range(len(dims))])
    keys = F.array(*[F.shiftleft(p, TIE_BITS) + own for p in positions])
    cells = stored(meta.join(F.broadcast(heavy), "text_hash", "left")
                   .select("id", "size", "text_crc32", keys.alias("keys"), F.lit(0).cast("long").alias("cell")),
                   "cells")

    # A cell's number is that of its first shard.
    to_cut = {0: shards} if shards > 1 and total else {}
    while to_cut:
        width = F.array(*[F.max(F.col("keys")[i]) - F.min(F.col("keys")[i]) for i in range(len(dims))])
        lows = F.array(*[F.min(F.col("keys")[i]) for i in range(len(dims))])
        seen = {r["cell"]: r for r in cells.where(F.col("cell").isin(*to_cut)).groupBy("cell")
                .agg(F.sum("size").alias("bytes"), width.alias("width"), lows.alias("low")).collect()}
        cuts = []
        for cell, n in to_cut.items():
            if r := seen.get(cell):
                widest = max(range(len(dims)), key=lambda i: r["width"][i])
                low = r["low"][widest]
                cuts.append(Cut(cell, n, widest, low, low + r["width"][widest], r["bytes"] * ((n + 1) // 2) / n,
                                slack))
        if not cuts:
            break
        at = _find_medians(cells, cuts)
        table = _values(spark, [{"cell": c.cell, "dimension": c.dimension, "cut": at[c.cell], "right": c.cell
                                 + (c.shards + 1) // 2} for c in cuts])
        moved = F.element_at("keys", (F.col("dimension") + 1).cast("int")) > F.col("cut")
        cells = stored(cells.join(F.broadcast(table), "cell", "left")
                       .withColumn("cell", F.when(moved, F.col("right")).otherwise(F.col("cell")))
                       .drop("dimension", "cut", "right"), "cells")
        halves = [(c.cell, (c.shards + 1) // 2) for c in cuts]
        halves += [(c.cell + (c.shards + 1) // 2, c.shards // 2) for c in cuts]
        to_cut = {cell: n for cell, n in halves if n > 1}
    # One numbering over all shards, less where each shard begins: no shard's rows go through a single task.
    placed = add_gap_free_key(cells.drop("keys"), "place", ["cell", "id", "text_crc32"])
    begins = cells.groupBy("cell").agg(F.count("*").alias("rows")).select(
        "cell", (F.sum("rows").over(Window.orderBy("cell")) - F.col("rows") + 1).alias("begin"))
    return placed.join(F.broadcast(begins), "cell").select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("cell").cast("int").alias("shard"),
        (F.col("place") - F.col("begin")).alias("slot"))
