"""Exact k-means over integer vectors, with most distances ruled out by Ptolemy's inequality.

For any four points, d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|. The starting
centroids serve as fixed pivots, each paired with the pivot farthest from it. Every vector's distances to
the pivots are computed once and stored with it. In each round they give a lower bound of its distance to every
centroid; only centroids whose bound doesn't exceed the best distance found are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from strata.llm.texts import score_texts, stored

# Components are limited to 2^26, which keeps squared distances of up to 500 of them exact.
LIMIT = 1 << 26
# Pivot pairs that bound each centroid, and a relative error far above that of rounding.
PAIRS, SLACK = 3, 1e-13


def whole_numbers(vector: Column | str, scale: int, limit: int = LIMIT) -> Column:
    """Each component times ``scale``, rounded down, and moved to plus or minus ``limit`` if it is beyond."""
    def whole(x: Column) -> Column:
        scaled = x.cast("double") * F.lit(float(scale))
        return F.floor(F.least(F.greatest(scaled, F.lit(-float(limit))), F.lit(float(limit))))
    return F.transform(vector, whole)


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """The vectors of a non-empty Arrow column, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between corresponding rows."""
    return ((a - b) ** 2).sum(axis=1)


class Pivots:
    """Pairs of fixed points, and lower bounds of distances from their distances."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.apart = np.sqrt(np.stack([squared_distances(points, p) for p in points]).astype(float))
        self.partner = self.apart.argmax(axis=1)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distances of every vector (row) to every pivot (column)."""
        return np.sqrt(np.stack([squared_distances(vectors, p) for p in self.points], axis=1).astype(float))

    def bounds(self, cached: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """No more than the squared distance of each vector to each centroid, whatever was rounded.

        ``cached`` holds the vectors' distances to the pivots. Each centroid is bounded by the pairs of its
        nearest pivots.
        """
        far = self.distances(centroids)
        lower = np.zeros((len(cached), len(centroids)))
        for p in np.argsort(far, axis=1, kind="stable")[:, :PAIRS].T:
            q = self.partner[p]
            apart = self.apart[p, q]
            one, two = cached[:, p] * far[range(len(far)), q], cached[:, q] * far[range(len(far)), p]
            gap = np.abs(one - two) - SLACK * (one + two)
            np.maximum(lower, np.where(apart > 0, gap / np.where(apart > 0, apart, 1), 0), out=lower)
        return lower ** 2 * (1 - SLACK)


def nearest_centroids(vectors: np.ndarray, cached: np.ndarray, centroids: np.ndarray,
                      pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equally near ones the first) and its squared distance."""
    bounds = pivots.bounds(cached, centroids)
    first = bounds.argmin(axis=1)
    best = squared_distances(vectors, centroids[first])
    left = bounds <= best[:, None]
    left[np.arange(len(vectors)), first] = False
    row, number = np.nonzero(left)
    exact = squared_distances(vectors[row], centroids[number])
    rows, numbers = np.append(np.arange(len(vectors)), row), np.append(first, number)
    exact = np.append(best, exact)
    order = np.lexsort((numbers, exact, rows))
    found = order[np.searchsorted(rows[order], np.arange(len(vectors)))]
    return numbers[found].astype(np.int32), exact[found]


def _in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(batch), 4096):
        yield batch.slice(start, 4096)


def _sums(rows: DataFrame, centroids: np.ndarray, pivots: Pivots) -> list:
    """Count and component sums of every non-empty cluster."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for part in _in_parts(batch):
                vectors = _matrix(part.column("vector"))
                cluster, _ = nearest_centroids(vectors, _matrix(part.column("pivots"), float), centroids, pivots)
                np.add.at(totals, cluster, np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        cluster, at = np.indices(totals.shape).reshape(2, -1)
        yield pa.record_batch({"cluster": pa.array(cluster, pa.int32()), "at": pa.array(at, pa.int32()),
                               "total": totals.ravel()})

    kind = StructType([StructField("cluster", IntegerType()), StructField("at", IntegerType()),
                       StructField("total", LongType())])
    return (rows.select("vector", "pivots").mapInArrow(add, kind).groupBy("cluster", "at")
            .agg(F.sum("total").alias("total")).collect())


def _others(names: Sequence[str]) -> list[str]:
    return [c for c in names if c.lower() not in ("cluster", "distance")]


def cluster_vectors(rows: DataFrame, vector_col: str, seeds: Sequence[Sequence[int]], rounds: int = 5,
                    keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Assign integer vectors to centroids that start as ``seeds`` and are moved ``rounds`` times.

    Returns the rows with ``cluster`` and ``distance`` (squared, to the final centroid), and the final
    centroids. A centroid moves to the mean of its vectors, rounded down; one without vectors stays. Of equally
    near centroids the first wins. All vectors must be as long as the seeds. Without seeds there are no clusters,
    and no row is returned. ``keep`` names the columns that stay, all but ``vector_col`` by default; columns
    called cluster or distance are replaced.
    """
    keep = [c for c in rows.columns if c != vector_col] if keep is None else keep
    added = StructType([StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if not len(seeds):
        none = [F.lit(None).cast(f.dataType).alias(f.name) for f in added]
        return rows.where("false").select(*_others(keep), *none), np.zeros((0, 0), np.int64)
    centroids = np.array(seeds, np.int64)
    pivots = Pivots(np.unique(centroids, axis=0))

    def measure(vectors: pa.Array) -> list[pa.Array]:
        far = pivots.distances(_matrix(vectors)) if len(vectors) else np.zeros((0, len(pivots.points)))
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * far.shape[1]
        return [vectors, pa.ListArray.from_arrays(ends, far.ravel())]

    cache = StructType([StructField("vector", ArrayType(IntegerType())), StructField("pivots", ArrayType(DoubleType()))])
    kept = rows.select(F.struct(*keep).alias("kept"), F.col(vector_col).alias("_numbers"))
    points = stored(score_texts(kept, "_numbers", cache, lambda: measure, ["kept"]), "pivot-distances")
    for _ in range(rounds):
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
        for t in _sums(points, centroids, pivots):
            totals[t.cluster, t.at] = t.total
        filled = totals[:, -1] > 0
        centroids[filled] = totals[filled, :-1] // totals[filled, -1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_parts(batch):
                cluster, distance = nearest_centroids(_matrix(part.column("vector")),
                                                      _matrix(part.column("pivots"), float), centroids, pivots)
                yield pa.record_batch({"kept": part.column("kept"), "cluster": cluster, "distance": distance})

    found = points.mapInArrow(assign, StructType([points.schema["kept"], *added.fields]))
    return found.select(*[F.col("kept")[c].alias(c) for c in _others(keep)], "cluster", "distance"), centroids
