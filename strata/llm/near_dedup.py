"""Near-duplicate detection by MinHash bands, odd sketches and exact confirmation.

A document is the set of its 5-word shingles, as 64-bit hashes. Documents with equal sets form
one class. Bands of MinHash values bring similar classes into common buckets. Within a bucket,
classes are compared by odd sketches: bitmaps in which each shingle of a MinHash sample (the
smallest hashes of a set) flips one bit. The bits in which two sketches differ count the
shingles that only one of them has, closely when these are few, and never too high. Links that pass are
confirmed on the full sets, and confirmed links are contracted to components.

A bucket yields no list of all its pairs: links that the sketches leave no doubt about only
connect what is not connected yet, and doubtful ones are listed only between parts that stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from strata.llm.texts import NOT_WHITE_SPACE, score_texts, stored

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 25, 5
SAMPLE, SKETCH_BITS = 1024, 2048
BLOCK = 1500

_random = np.random.default_rng(20240229)
_factors = _random.integers(1, 1 << 32, (BANDS * BAND_ROWS, 1), np.uint32) | np.uint32(1)
_offsets = _random.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1), np.uint32)
_places = _random.integers(1, 1 << 63, max(SHINGLE_WORDS, BAND_ROWS), np.uint64) | np.uint64(1)
_base = np.uint64(0x100000001B3)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a text of fewer words than a shingle has one, of all
    of them."""
    data = np.frombuffer((text or "").encode().translate(NOT_WHITE_SPACE), np.uint8)
    inside = data != 0x20
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    if not len(letters):
        return np.empty(0, np.uint64)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first[inside])
    lengths = np.diff(np.append(starts, len(letters)))
    powers = np.cumprod(np.full(lengths.max(), _base))
    words = _mix(np.add.reduceat(letters * powers[np.arange(len(letters)) - np.repeat(starts, lengths)], starts))
    size = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        shingles += words[i:len(words) - size + 1 + i] * _places[i]
    return np.unique(_mix(shingles + np.uint64(size)))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each hash function its smallest value over the set."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(BANDS * BAND_ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(high), 4096):
        out = np.minimum(out, (high[None, i:i + 4096] * _factors + _offsets).min(axis=1))
    return out


def odd_sketch(shingles: np.ndarray) -> bytes:
    """The parity bitmap of the set's MinHash sample."""
    counts = np.bincount((shingles[:SAMPLE] % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool)).tobytes()


SIGNATURE = StructType([StructField("n_shingles", LongType()), StructField("class", BinaryType()),
                        StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType())])


def _signatures():
    def score(texts: pa.Array) -> list[pa.Array]:
        sizes, classes, bands, sketches = [], [], [], []
        for value in texts:
            shingles = shingle_set(value.as_py())
            sizes.append(len(shingles))
            classes.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            rows = min_hashes(shingles).reshape(BANDS, BAND_ROWS).astype(np.uint64)
            bands.append(_mix((rows * _places[:BAND_ROWS]).sum(axis=1)
                              + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            sketches.append(odd_sketch(shingles))
        return [pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary())]
    return score


def find_links(sketches: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of rows to confirm, enough to connect whatever rows of different blocks (or all, if there is
    one) are similar.

    ``sketches`` has a row of 64-bit numbers per set. With S the sum of two sets' sizes, they are
    similar if at least S * percent / (100 + percent) shingles are in both of them.
    """
    part = np.arange(len(sizes))
    links, doubtful = [], []
    sampled = np.minimum(sizes, SAMPLE)
    two_blocks = blocks.min() != blocks.max()
    for i in range(len(sizes) - 1):
        others = np.arange(i + 1, len(sizes))
        small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
        others = others[(100 * small >= percent * large) & ((blocks[others] != blocks[i]) | (not two_blocks))]
        if not len(others):
            continue
        differ = np.bitwise_count(sketches[i] ^ sketches[others]).sum(axis=1, dtype=np.int64)
        # Both samples hold only those common shingles that are within the larger set's sample, which spans
        # the smaller part of the hashes. One division keeps the limit exact for whole sets.
        large = np.maximum(sizes[i], sizes[others])
        common = 2 * percent * (sizes[i] + sizes[others]) * np.minimum(large, SAMPLE)
        most = ((sampled[i] + sampled[others]) * (100 + percent) * large - common) / ((100 + percent) * large)
        # For whole sets the count is never above the true one. Between samples it varies.
        whole = large <= SAMPLE
        passes = differ <= np.where(whole, most, most + 6 * np.sqrt(2 * most))
        # Two differing shingles that fall on one bit hide each other; so many may be hidden.
        hidden = most ** 2 / (2 * SKETCH_BITS)
        sure = differ + 2 * (hidden + 6 * np.sqrt(hidden) + 3) + np.where(whole, 0, 7 * np.sqrt(2 * most)) <= most
        for j in others[sure]:
            if part[j] != part[i]:
                links.append((i, int(j)))
                part[part == part[j]] = part[i]
        doubtful += [(i, int(j)) for j in others[passes & ~sure]]
    return links + [(i, j) for i, j in doubtful if part[i] != part[j]]


def _compare(percent: int):
    def compare(group: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint64).reshape(len(group), -1)
        links = find_links(sketches, group["n_shingles"].to_numpy(), group["block"].to_numpy(), percent)
        ids = group["id"]
        a, b = ([pair[k] for pair in links] for k in (0, 1))
        return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})
    return compare


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of class ids, a < b, that the sketches find similar."""
    banded = classes.select("id", F.explode("bands").alias("bucket"))
    member = F.xxhash64("id")
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("size"),
                                           F.sum(member.cast("decimal(20,0)")).alias("sum"),
                                           F.bit_xor(member).alias("xor"))
    # Buckets with the same members, as most bands of a pair have, are searched once.
    distinct = buckets.where("size > 1").groupBy("size", "sum",
                                                 "xor").agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    rows = banded.join(distinct, "bucket").join(classes.select("id", "n_shingles", "sketch"), "id")
    # A large bucket is dealt into blocks, and every pair of blocks is a task's work.
    n_blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id", "bucket"), n_blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), n_blocks - 1))
    rows = rows.withColumn("block", block).withColumn("other", other)
    rows = rows.select("id", "n_shingles", "sketch", "bucket", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"))
    kind = classes.schema["id"].dataType
    pair = StructType([StructField("a", kind), StructField("b", kind)])
    found = rows.groupBy("bucket", "low", "high").applyInArrow(_compare(percent), pair)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _sets():
    return lambda texts: [pa.array([shingle_set(t.as_py()).tobytes() for t in texts], pa.binary())]


def _confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar; ``docs`` has id and text."""
    # Stored, its size is known, so Spark can broadcast it if it is small instead of moving the texts.
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
    sets = stored(score_texts(docs.join(needed, "id", "left_semi"), "text",
                              StructType([StructField("shingles", BinaryType())]), _sets,
                              ["id"]).dropDuplicates(["id"]), "shingle-sets")
    both = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "set_a", "set_b").mapInArrow(similar, pairs.schema)


def connect(links: DataFrame) -> DataFrame:
    """The components of undirected links (a, b): every linked id with the smallest id it reaches, as component.

    Each round ties every id's neighbours to the smallest of them, first those above it and then those
    below, which leaves a star around the smallest id of each component after few rounds.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(ordered.distinct(), "links"), None
    while True:
        around = edges.union(edges.select("b", "a"))
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = around.where("b > a").join(lowest, "a").select("b", "low").toDF("a", "b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select("b", "low").toDF("a", "b").union(lowest.toDF("a", "b"))
        edges = stored(small.where("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.toDF("id", "component")
        before = state


def find_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 85) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` per cent.

    Returns the id column, n_shingles (the size of the set), component_id (the smallest id
    reachable over links) and kept (whether that is the document's own id). A null text or one
    without words has no shingles and is linked with nothing. Rows without an id are left out; rows that
    share an id get a row each and should have one text. Other columns are ignored.
    """
    own = docs.where(docs[id_col].isNotNull()).select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    signed = stored(score_texts(own, "text", SIGNATURE, _signatures, ["id"]), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("class").agg(
        F.min("id").alias("id"), F.min_by(F.struct("n_shingles", "bands", "sketch"),
                                          "id").alias("s")).select("class", "id", "s.*"), "classes")
    links = _confirm(stored(_candidates(classes, percent), "candidates"), own, percent)
    reached = (classes.select("class", "id").join(connect(links), "id", "left")
               .select("class", F.coalesce("component", "id").alias("component")))
    found = signed.select("id", "n_shingles", "class").join(reached, "class", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        (F.col("id") == component).alias("kept"))
