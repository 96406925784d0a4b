"""Clustering and whitening of embeddings against plain numpy, on small random vectors with odd rows."""

import hashlib

import numpy as np
import pytest

from strata.llm import centroids, whitening
from strata.llm.queries import embedding_clusters, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, whitened double, x int"


def vectors(n, length=64, seed=0):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(12, length)) / 4
    return (middles[rng.integers(12, size=n)] + rng.normal(size=(n, length)) / 10).astype(np.float32)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """1,500 vectors of which a third are equal, and unusable ones; columns clash with those of results."""
    good = vectors(1500)
    good[::3] = good[0]
    good[1, :3] = [1e30, -7, 2.5]
    good[1, 0] = 0
    rows = [(i, v.tolist(), 1, "mine", 2.0, 3) for i, v in enumerate(good)]
    for k, bad in enumerate([None, [], [None] * 64, [float("nan")] * 64, [float("inf")] + [0.0] * 63]):
        rows.append((2000 + k, bad, None, None, None, None))
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/embeddings.parquet")
    return path, good.astype(float)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/embeddings.parquet")
    return path


def plain_clusters(x, seeds, rounds):
    c = seeds.copy()
    for r in range(rounds + 1):
        d = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        near = d.argmin(axis=1)
        if r < rounds:
            for k in set(near):
                c[k] = x[near == k].sum(axis=0) // (near == k).sum()
    return near, d.min(axis=1), c


def test_clusters_match_measuring_every_distance(spark, folder):
    path, good = folder
    x = np.floor(256 * good).astype(np.int64)
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    near, distance, final = plain_clusters(x, x[order], 5)
    found = {r.vec_id: r for r in embedding_clusters(spark, path).collect()}
    assert sorted(found) == list(range(len(x)))
    for i, r in found.items():
        digest = hashlib.sha256(",".join(map(str, final[near[i]])).encode()).hexdigest()
        assert tuple(r) == (i, near[i], distance[i], distance[near == near[i]].sum(), distance.sum(), digest)


def test_bounds_never_exceed_distances_and_rule_out_most():
    x = np.floor(256 * vectors(3000, seed=3).astype(float)).astype(np.int64)
    pivots = centroids.Pivots(np.unique(x[:40], axis=0))
    moved = x[40:80]
    true = np.stack([centroids.squared_distances(x, c) for c in moved], axis=1)
    bounds = pivots.bounds(pivots.distances(x), moved)
    assert (bounds <= true).all()
    assert (bounds <= true.min(axis=1, keepdims=True)).mean() < 0.5


def test_clusters_of_equal_and_few_vectors(spark):
    rows = spark.createDataFrame([(i, [5, 5]) for i in range(4)] + [(9, [-1, 0])], "id int, v array<int>")
    found, final = centroids.cluster_vectors(rows, "v", [[5, 5], [5, 5], [-1, 1]], 2)
    assert {tuple(r) for r in found.collect()} == {(i, 0, 0) for i in range(4)} | {(9, 2, 0)}
    assert final.tolist() == [[5, 5], [5, 5], [-1, 0]]


def test_factor_and_rotations_give_eigenvectors():
    rng = np.random.default_rng(5)
    for shape in ((7, 7), (40, 9), (9, 40), (1, 1)):
        a = rng.normal(size=shape) * rng.choice([1, 100], shape[0])[:, None]
        matrix = a @ a.T
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape[1] == min(shape) and np.allclose(factor @ factor.T, matrix)
        turned = whitening.orthogonal_columns(factor)
        lengths = np.sort((turned ** 2).sum(axis=0))[::-1]
        assert np.allclose(lengths, np.linalg.eigvalsh(matrix)[::-1][:min(shape)])
        assert np.allclose(turned @ turned.T, matrix)


def test_whitened_match_eigenvectors_of_the_covariance(spark, folder):
    path, good = folder
    x = np.floor(1024 * good).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    want = centred @ components / np.sqrt(values)
    found = whitened_embeddings(spark, path).collect()
    assert len(found) == 8 * n and len({(r.vec_id, r.component) for r in found}) == 8 * n
    signs = {r.component: np.sign(r.whitened * want[1, r.component - 1]) for r in found if r.vec_id == 1}
    for r in found:
        k = r.component - 1
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], total))
        assert abs(r.whitened * signs[r.component] - want[r.vec_id, k]) < 1e-8
        assert abs(r.explained - values[k] / values.sum()) < 1e-10 and r.identity_error < 1e-8


def test_vectors_of_other_lengths_and_without_variance(spark):
    rows = spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0],), ([3.0],)], "v array<double>")
    usable = whitening.usable_vectors(rows, "v")
    model = whitening.fit_whitening(usable, "v")
    assert usable.count() == 2 and model.components.shape == (2, 0)
    assert [r.whitened for r in whitening.whiten(usable, "v", model).collect()] == [[], []]


def test_empty_tables(spark, empty_folder):
    assert embedding_clusters(spark, empty_folder).collect() == []
    assert whitened_embeddings(spark, empty_folder).collect() == []
