"""Similarity join of texts in the metric space of Jaccard distances between word n-gram sets.

The distance of two sets is 1 minus their Jaccard similarity. Almost all texts are at distance 1
from each other, where no pivot tells them apart, so the first regions come from rare n-grams: two
linked sets share one of their rarest, if all order their n-grams by the same word frequencies. Within a region
some texts serve as pivots. Every other one belongs to its nearest pivot's Voronoi cell and is repeated
in the cells whose pivot is at most twice the link distance further away, since by the triangle
inequality no partner of a text can be beyond that. Cells are split in the same way until they are
small; then full sets are compared.

Links only connect what is not connected yet, so a group of copies yields no list of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from strata.llm.near_dedup import connect
from strata.llm.texts import NOT_WHITE_SPACE, score_texts, stored

# Words are counted in so many counters, by the upper bits of their hash. The size is fixed: frequencies only
# decide which n-grams are tried first, never what is found.
COUNTER_BITS, BLOCKS = 18, 64
# A region of more n-grams than this is split over several tasks.
REGION_SIZE = 2_000_000
# N-grams with smaller hashes, an eighth of all, are a set's slice.
SLICE = 1 << 61
# So many ids at most are sent to every executor.
BROADCAST_IDS = 500_000
PIVOTS, SMALL_CELL, FOLDS = 8, 48, 128

_places = np.random.default_rng(4).integers(1, 1 << 63, 16, np.uint64) | np.uint64(1)
_base = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _spread(x: np.ndarray) -> np.ndarray:
    """Let every bit of 64-bit numbers depend on all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, n of each at least."""
    if len(_powers[0]) < n:
        for k, b in enumerate((_base, pow(_base, -1, 1 << 64))):
            factors = np.full(2 * n, b, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    return _powers


def word_hashes(text: pa.StringScalar) -> np.ndarray:
    """A hash of each word of a text, in order."""
    raw = bytes(text.as_buffer()) if text.is_valid else b""
    data = np.frombuffer(raw.translate(NOT_WHITE_SPACE), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(data, 0x20, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_up_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return _spread((sums[ends] - sums[starts]) * down[starts])


def _in_runs(values: np.ndarray, words: int) -> np.ndarray:
    """The sums over all runs of ``words`` values, or of all values where these are fewer."""
    size = min(words, len(values))
    total = np.zeros(len(values) - size + 1 if size else 0, values.dtype)
    for i in range(size):
        total += values[i:len(values) - size + 1 + i]
    return total


def ngram_set(text: pa.StringScalar, words: int, frequency: np.ndarray | None = None):
    """The sorted hashes of a text's distinct n-grams; a text of fewer words has one, of all of them.

    With the ``frequency`` of words, also returns how frequent each n-gram's words are, as one number.
    """
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    grams = np.full(len(hashes) - size + 1 if size else 0, size, np.uint64)
    for i in range(size):
        grams += hashes[i:len(hashes) - size + 1 + i] * _places[i]
    grams = _spread(grams)
    if frequency is None:
        grams = np.sort(grams)
        return grams[_first_of_equal(grams)]
    order = np.argsort(grams)
    order = order[_first_of_equal(grams[order])]
    return grams[order], _in_runs(frequency[_counter(hashes)], words)[order]


def _first_of_equal(ordered: np.ndarray) -> np.ndarray:
    return np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def word_frequency(docs: DataFrame, text_col: str) -> np.ndarray:
    """How frequent the words of each counter are in all texts: logarithms in whole steps."""
    size = 1 << COUNTER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 500):
                found = [_counter(word_hashes(t)) for t in batch.column(0)[start:start + 500]]
                totals += np.bincount(np.concatenate(found), minlength=size)
        if totals.any():
            yield pa.record_batch({"block": pa.array(range(BLOCKS), pa.int32()),
                                   "counts": [x.tobytes() for x in np.split(totals, BLOCKS)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.record_batch({"block": pa.array(totals, pa.int32()),
                               "counts": pa.array([x.tobytes() for x in totals.values()], pa.binary())})

    kind = StructType([StructField("block", IntegerType()), StructField("counts", BinaryType())])
    parts = docs.select(text_col).mapInArrow(count, kind)
    totals = np.zeros(size, np.int64)
    for row in parts.repartition("block").mapInArrow(add, kind).collect():
        totals[row.block * size // BLOCKS:][:size // BLOCKS] = np.frombuffer(row.counts, np.int64)
    return np.rint(8 * np.log2(totals + 1)).astype(np.int32)


SIGNATURE = StructType([StructField("n", LongType()), StructField("class", BinaryType())])
RAREST = StructType([StructField("class", BinaryType()), StructField("rarest", ArrayType(LongType()))])
POINT = StructType([StructField("n", LongType()), StructField("grams", BinaryType())])


def _class(grams: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None


def _signatures(words: int):
    """Size and digest of every text's set."""
    def score(texts: pa.Array) -> list[pa.Array]:
        found = [ngram_set(t, words) for t in texts]
        return [pa.array([len(x) for x in found], pa.int64()), pa.array(map(_class, found), pa.binary())]
    return lambda: score


def _rarest(frequency: np.ndarray, words: int, percent: int):
    """Digest and rarest n-grams of every text's set.

    If two sets have c n-grams in common, the rarest of these is within the first n - c + 1 of either set, where n
    is its size and both are in the same order. Each n-gram stands for itself among sets of similar size:
    once for the binary magnitude of its set's size, and for larger ones that a larger partner can have. The
    larger the partner, the more n-grams must be common.
    """
    def score(texts: pa.Array) -> list[pa.Array]:
        classes, rarest = [], []
        for text in texts:
            grams, frequent = ngram_set(text, words, frequency)
            n = len(grams)
            by_rarity = grams[np.argsort(frequent, kind="stable")]
            own, rare = n.bit_length(), []
            for magnitude in range(own, (100 * n // percent).bit_length() + 1):
                smallest = 1 << (magnitude - 1) if magnitude > own else -(-percent * n // 100)
                common = -(-percent * (n + smallest) // (100 + percent))
                rare.append(_spread(by_rarity[:n - common + 1] + np.uint64(magnitude)))
            classes.append(_class(grams))
            rarest.append(np.concatenate(rare).view(np.int64))
        return [pa.array(classes, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))]
    return lambda: score


def cells(distances: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest pivot, and for every pivot whether the row may have a partner in its cell.

    ``distances`` has a row per text and a column per pivot.
    """
    nearest = distances.argmin(axis=1)
    return nearest, distances <= distances.min(axis=1, keepdims=True) + 2 * (1 - percent / 100) + 1e-9


def common_with(pivot: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many n-grams each set, of those that follow each other in ``grams``, has in common with one pivot."""
    if not len(pivot):
        return np.zeros(len(sizes), np.int64)
    hits = np.append(0, np.cumsum(pivot[np.minimum(np.searchsorted(pivot, grams), len(pivot) - 1)] == grams))
    ends = np.cumsum(sizes)
    return hits[ends] - hits[ends - sizes]


def distances_to(pivot: np.ndarray, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard distances of the same sets to the pivot."""
    common = common_with(pivot, grams, sizes)
    return 1 - common / (sizes + len(pivot) - common)


def partnered(slices: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be linked with another one, as far as the same slice of all sets tells.

    Whole sets differ in at least as many n-grams as their slices do.
    """
    lengths = np.array([len(x) for x in slices])
    ends = np.cumsum(lengths)
    # Rows are looked up by n-gram: most sets of a region have next to none in common.
    _, which, times = np.unique(np.concatenate(slices), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(slices)), lengths)[np.argsort(which, kind="stable")]
    last = np.cumsum(times)
    found = np.zeros(len(slices), bool)
    for i in range(len(slices)):
        if not found[i]:
            shared = which[ends[i] - lengths[i]:ends[i]]
            shared = shared[times[shared] > 1]
            apart = lengths + lengths[i]
            for k in shared:
                apart[owners[last[k] - times[k]:last[k]]] -= 2
            near = (100 + percent) * apart <= (100 - percent) * (sizes + sizes[i])
            near &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
            near[i] = False
            found |= near
            found[i] = near.any()
    return found


class Region:
    """The sets of one region, joined in memory.

    Rows get a common part number as soon as links connect them.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.part = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []
        # Sets differ at least as much as their n-grams counted by the lower bits of the hash.
        self.folds = np.array([np.minimum(np.bincount((s % np.uint64(FOLDS)).astype(np.int64), minlength=FOLDS), 30_000)
                               for s in sets], np.int16)

    def link(self, i: int, j: int) -> None:
        self.links.append((i, j))
        self.part[self.part == self.part[j]] = self.part[i]

    def similar(self, i: int, j: int) -> bool:
        both = np.sort(np.concatenate([self.sets[i], self.sets[j]]))
        common = np.count_nonzero(both[1:] == both[:-1])
        return 100 * common >= self.percent * (len(both) - common)

    def compare(self, i: int, others: np.ndarray) -> None:
        """Link row i with whatever it is similar to and not connected with."""
        small, large = np.minimum(self.sizes[i], self.sizes[others]), np.maximum(self.sizes[i], self.sizes[others])
        others = others[(100 * small >= self.percent * large) & (self.part[others] != self.part[i])]
        apart = np.abs(self.folds[others] - self.folds[i]).sum(axis=1, dtype=np.int64)
        most = (100 - self.percent) * (self.sizes[others] + self.sizes[i])
        for j in others[(100 + self.percent) * apart <= most]:
            if self.part[i] != self.part[j] and self.similar(i, j):
                self.link(i, j)

    def join(self, inner: np.ndarray, outer: np.ndarray) -> list[tuple[int, int]]:
        """Connect linked rows of which one is inner; outer rows are partners from beyond the region's border."""
        rows = np.concatenate([inner, outer])
        if len(inner) and (self.part[rows] != self.part[rows[0]]).any():
            split = len(rows) > SMALL_CELL and self.split(inner, rows)
            if not split:
                for k, i in enumerate(inner):
                    self.compare(i, rows[k + 1:])
        return self.links

    def split(self, inner: np.ndarray, rows: np.ndarray) -> bool:
        """Join by Voronoi cells, if these are clearly smaller than the whole."""
        pivots = inner[np.linspace(0, len(inner) - 1, min(PIVOTS, len(inner))).astype(np.int64)]
        grams = np.concatenate([self.sets[i] for i in rows])
        far = np.stack([distances_to(self.sets[p], grams, self.sizes[rows]) for p in pivots], axis=1)
        nearest, within = cells(far, self.percent)
        own = np.arange(len(rows)) < len(inner)
        if (np.bincount(nearest[own], minlength=len(pivots)) * within.sum(axis=0)).sum() > len(inner) * len(rows) / 2:
            return False
        for k in range(len(pivots)):
            home = own & (nearest == k)
            self.join(rows[home], rows[within[:, k] & ~home])
        return True


def _unpack(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in column]


def _join_region(percent: int):
    def join(group: pa.Table) -> pa.Table:
        region = Region(_unpack(group["grams"]), percent)
        inner = group["inner"].to_numpy()
        links = region.join(np.flatnonzero(inner), np.flatnonzero(~inner))
        a, b = (group["id"].take(pa.array([pair[k] for pair in links], pa.int64())) for k in (0, 1))
        return pa.table({"a": a, "b": b})
    return join


def _split_regions(rows: DataFrame, percent: int) -> DataFrame:
    """Deal the rows of large regions to the Voronoi cells of a few pivots each."""
    slot = F.pmod(F.xxhash64("id", "region"), F.lit(PIVOTS))
    pivots = (rows.where("inner").groupBy("region", slot.alias("slot"))
              .agg(F.min_by("grams", F.xxhash64("region", "id")).alias("grams"))
              .groupBy("region").agg(F.collect_list("grams").alias("pivots")))
    columns, dealt = rows.columns, StructType([*rows.schema.fields, StructField("cell", IntegerType())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            take, inner, cell = [], [], []
            for i in range(len(batch)):
                grams = np.frombuffer(batch.column("grams")[i].as_buffer(), np.uint64)
                far = [distances_to(p, grams, np.array([len(grams)]))[0] for p in _unpack(batch.column("pivots")[i].values)]
                nearest, within = cells(np.array([far]), percent)
                for k in np.flatnonzero(within[0]):
                    take.append(i)
                    inner.append(batch.column("inner")[i].as_py() and k == nearest[0])
                    cell.append(k)
            out = batch.select(columns).take(pa.array(take, pa.int64()))
            out = out.set_column(out.schema.get_field_index("inner"), "inner", pa.array(inner, pa.bool_()))
            yield out.append_column("cell", pa.array(cell, pa.int32()))

    found = rows.join(pivots, "region").select(*columns, "pivots").mapInArrow(deal, dealt)
    return found.withColumn("region", F.xxhash64("region", "cell")).drop("cell")


def _in_blocks(rows: DataFrame) -> GroupedData:
    """Group rows by region; a region whose size is over the limit is grouped by pairs of blocks of its rows."""
    blocks = F.when(F.col("size") <= REGION_SIZE, 1).otherwise(F.ceil(2 * F.col("size") / REGION_SIZE)).cast("int")
    block = F.pmod(F.xxhash64("id", "region"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = rows.withColumn("block", block).withColumn("other", other).drop("size")
    return (dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("block", "other").groupBy("region", "low", "high"))


def _with_partners(rows: DataFrame, percent: int) -> DataFrame:
    """The pairs (region, id) of ``rows`` whose set may be linked with another one of the region."""
    def pick(group: pa.Table) -> pa.Table:
        found = partnered(_unpack(group["grams"]), group["n"].to_numpy(), percent)
        return group.select(["region", "id"]).filter(pa.array(found))

    sizes = rows.groupBy("region").agg(F.sum("n").alias("size"))
    return _in_blocks(rows.join(sizes, "region")).applyInArrow(pick, rows.select("region", "id").schema).distinct()


def join_regions(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked rows which share a region.

    ``rows`` has region, id, n, grams and inner. Large regions are split by pivots while that makes them
    smaller. What stays large is dealt into blocks, and every pair of blocks is a task's work.
    """
    done, before = [], None
    while True:
        sizes = rows.groupBy("region").agg(F.sum("n").alias("size"), F.max("inner").alias("inner"))
        sizes = stored(sizes.where("inner").select("region", "size"), "region-sizes")
        total = sizes.where(F.col("size") > REGION_SIZE).agg(F.sum(F.col("size").cast("double") ** 2)).first()[0]
        if not total or (before and total > before / 2):
            done.append(rows.join(sizes, "region"))
            break
        before = total
        done.append(rows.join(sizes.where(F.col("size") <= REGION_SIZE), "region"))
        large = rows.join(sizes.where(F.col("size") > REGION_SIZE).select("region"), "region")
        rows = stored(_split_regions(large.select(*rows.columns), percent), "cells")
    kind = rows.schema["id"].dataType
    pair = StructType([StructField("a", kind), StructField("b", kind)])
    links = None
    for part in done:
        found = _in_blocks(part.drop("n")).applyInArrow(_join_region(percent), pair)
        links = found if links is None else links.union(found)
    return links


def _regions(classes: DataFrame) -> DataFrame:
    """Pairs (region, id) such that any two sets with a common rare n-gram share a region.

    The smallest id with a rare n-gram is the centre of a region, to which all sets with that n-gram belong. Near
    copies have most n-grams in common and so few centres, however many n-grams they share.
    """
    rare = classes.select("id", F.explode("rarest").alias("gram"))
    centres = rare.groupBy("gram").agg(F.min("id").alias("region"), F.count("*").alias("rows")).where("rows > 1")
    return stored(rare.join(centres.select("gram", "region"), "gram").select("region", "id").distinct(), "regions")


def _sets(docs: DataFrame, regions: DataFrame, words: int, below: int | None = None) -> DataFrame:
    """The n-grams of every text in a region, or those with hashes under ``below``; n counts all of them."""
    needed = stored(regions.select("id").distinct(), "ngram-candidates")
    # A short list of ids goes to the texts; texts move only to a long one.
    needed = F.broadcast(needed) if needed.count() <= BROADCAST_IDS else needed

    def score(texts: pa.Array) -> list[pa.Array]:
        found = [ngram_set(t, words) for t in texts]
        cut = [x if below is None else x[:np.searchsorted(x, np.uint64(below))] for x in found]
        return [pa.array([len(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in cut], pa.binary())]

    return score_texts(docs.join(needed, "id", "left_semi"), "text", POINT, lambda: score, ["id"])


def join_similar_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                       percent: int = 85) -> DataFrame:
    """Link texts whose sets of ``words``-word n-grams have a Jaccard similarity of ``percent`` per cent or more.

    Words are what white space separates, with A-Z lower-cased. A text of fewer words is one n-gram.
    Returns the id column, n_shingles (the size of the set) and component_id (the smallest id reachable over
    links). A null text or one without words has an empty set and is linked with nothing. Rows without an id are
    left out; rows that share an id get a row each and should have one text. Other columns are ignored.
    """
    own = docs.where(docs[id_col].isNotNull()).select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    signed = stored(score_texts(own, "text", SIGNATURE, _signatures(words), ["id"]), "ngram-signatures")
    classes = stored(signed.where("n > 0").groupBy("class").agg(F.min("id").alias("id")), "ngram-classes")
    # The lists of rare n-grams are long, and needed only once: they are not stored.
    rare = score_texts(own, "text", RAREST, _rarest(word_frequency(own, "text"), words, percent), ["id"])
    regions = _regions(rare.where("class IS NOT NULL").groupBy("class")
                       .agg(F.min("id").alias("id"), F.min_by("rarest", "id").alias("rarest")))

    slices = stored(_sets(own, regions, words, SLICE), "ngram-slices")
    regions = stored(_with_partners(regions.join(slices, "id"), percent), "regions-with-partners")
    points = stored(_sets(own, regions, words), "ngram-sets")
    rows = regions.join(points, "id").select("region", "id", "n", "grams", F.lit(True).alias("inner"))
    reached = (classes.select("class", "id").join(connect(join_regions(rows, percent)), "id", "left")
               .select("class", F.coalesce("component", "id").alias("component")))
    found = signed.select("id", "n", "class").join(reached, "class", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                        F.coalesce("component", "id").alias("component_id"))
