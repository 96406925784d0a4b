"""Whitening of embeddings: projections on their principal components, each with variance 1.

The covariance is summed up in tasks from centred vectors; only a square matrix of the vectors' length
reaches the driver. Its pivoted Cholesky factor is turned by one-sided Jacobi rotations until the columns are
orthogonal: their squared lengths are the eigenvalues and their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from strata.llm.texts import score_texts


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """The factor L of a positive semidefinite matrix L @ L.T, with a column for each rank.

    Each step takes the row with the largest remaining diagonal entry. With rows in the order
    taken, L is lower triangular.
    """
    rest = np.diag(matrix).astype(float)
    factor = np.zeros((len(matrix), 0))
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0)
    free = np.ones(len(matrix), bool)
    while free.any() and (rest * free).max() > least:
        at = int(np.argmax(np.where(free, rest, -1)))
        column = (matrix[:, at] - factor @ factor[at]) / np.sqrt(rest[at])
        column[~free] = 0
        column[at] = np.sqrt(rest[at])
        free[at] = False
        factor = np.column_stack([factor, column])
        rest = np.where(free, rest - column ** 2, 0)
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; the product with its transpose stays the same.

    Every step rotates disjoint pairs, and a sweep meets every pair once.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    close = len(factor) * np.finfo(float).eps
    turned = True
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            p, q = order[:half], order[:half - 1:-1]
            x, y = columns[:, p], columns[:, q]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turn = np.abs(xy) > close * np.sqrt(xx) * np.sqrt(yy)
            if turn.any():
                turned = True
                slope = (yy - xx) / np.where(turn, 2 * xy, 1)
                tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
                cosine = 1 / np.hypot(1, tangent)
                columns[:, p], columns[:, q] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
    return columns[:, :factor.shape[1]]


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a non-empty Arrow column, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable_vectors(rows: DataFrame, vector_col: str, length: int | None = None) -> DataFrame:
    """Rows whose vector has finite entries only and ``length`` of them (by default, the most frequent length)."""
    entry_ok = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    good = rows.where((F.size(vector_col) > 0) & F.forall(vector_col, entry_ok))
    if length is None:
        counts = good.groupBy(F.size(vector_col).alias("length")).count()
        most = counts.orderBy(F.desc("count"), F.desc("length")).first()
        length = most.length if most else 0
    return good.where(F.size(vector_col) == length)


def moments(rows: DataFrame, vector_col: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and covariance (divided by the count) of vectors of one length.

    Vectors are centred on their mean before they are multiplied.
    """
    entries = rows.select(F.posexplode(vector_col).alias("at", "x")).groupBy("at")
    totals = entries.agg(F.count("x").alias("n"), F.sum(F.col("x").cast("double")).alias("sum")).orderBy("at").collect()
    if not totals:
        return 0, np.zeros(0), np.zeros((0, 0))
    n, sums = totals[0].n, np.array([t.sum for t in totals])
    mean = sums / n

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, left = np.zeros((len(mean), len(mean))), np.zeros(len(mean))
        for batch in filter(len, batches):
            centred = _matrix(batch.column(0)) - mean
            total += centred.T @ centred
            left += centred.sum(axis=0)
        # Row -1 holds what the centred vectors still sum up to, since the mean is rounded.
        a, b = np.triu_indices(len(mean))
        yield pa.record_batch({"a": pa.array(np.append(a, np.full(len(mean), -1)), pa.int32()),
                               "b": pa.array(np.append(b, np.arange(len(mean))), pa.int32()),
                               "x": np.append(total[a, b], left)})

    kind = StructType([StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("x", DoubleType())])
    summed = rows.select(vector_col).mapInArrow(scatter, kind).groupBy("a", "b").agg(F.sum("x").alias("x")).collect()
    covariance, left = np.zeros((len(mean), len(mean))), np.zeros(len(mean))
    for t in summed:
        if t.a < 0:
            left[t.b] = t.x
        else:
            covariance[t.a, t.b] = covariance[t.b, t.a] = t.x
    return n, sums, (covariance - np.outer(left, left) / n) / n


@dataclass(frozen=True)
class Whitening:
    """Principal components (one per column) of ``count`` vectors, by falling eigenvalue."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    @property
    def explained(self) -> np.ndarray:
        """The share of the whole variance along each component."""
        return self.eigenvalues / self.variance


def fit_whitening(rows: DataFrame, vector_col: str) -> Whitening:
    """Learn the components of all vectors of ``rows``, which must be usable (see :func:`usable_vectors`).

    Directions without variance give no component. An empty table, or one of equal vectors, gives none at all.
    """
    count, sums, covariance = moments(rows, vector_col)
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    lengths = np.sqrt((turned ** 2).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    return Whitening(count, sums, turned[:, order] / lengths[order], lengths[order] ** 2, float(np.trace(covariance)))


def whiten(rows: DataFrame, vector_col: str, model: Whitening, components: int | None = None,
           keep: list[str] | None = None) -> DataFrame:
    """Add ``whitened``: each vector's projections on the first ``components`` (all by default), with variance 1.

    Rows must be usable vectors of the model's length. ``keep`` names the columns that stay; one called
    ``whitened`` is replaced.
    """
    mean = model.sums / max(model.count, 1)
    scaled = model.components[:, :components] / np.sqrt(model.eigenvalues[:components])

    def project(vectors: pa.Array) -> list[pa.Array]:
        found = (_matrix(vectors) - mean) @ scaled if len(vectors) else np.zeros((0, scaled.shape[1]))
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * scaled.shape[1]
        return [pa.ListArray.from_arrays(ends, found.ravel())]

    return score_texts(rows, vector_col, StructType([StructField("whitened", ArrayType(DoubleType()))]),
                       lambda: project, keep)
