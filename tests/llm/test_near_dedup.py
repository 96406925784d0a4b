"""Groups of near copies against comparing all pairs of small made-up texts."""

import random

import numpy as np

from strata.llm import near_dedup
from strata.llm.near_dedup import connect, find_near_duplicates
from tests.llm.conftest import prose


def shingles(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(ids, linked):
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def near_copies(rng, n):
    """Copies of few texts with up to a fifth of their words changed, so that many pairs are close to the limit."""
    out = []
    for i in range(n):
        words = prose(rng.choice([8, 60, 200, 1500]), rng.randrange(3)).split()
        for _ in range(rng.randrange(0, 1 + len(words) // 25)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
        out.append((i, " ".join(words)))
    return out


def check(spark, docs):
    sets = {i: shingles(t) for i, t in docs}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(sets, linked)
    for r in find_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_matches_all_pairs(spark):
    check(spark, near_copies(random.Random(8), 400))


def test_large_buckets_in_blocks_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    check(spark, near_copies(random.Random(9), 250))


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(1)
    for n in (10, 300, 1000):
        a = np.unique(rng.integers(0, 1 << 63, n, np.uint64))
        b = np.unique(np.concatenate([a[n // 10:], rng.integers(0, 1 << 63, n // 10, np.uint64)]))
        bits = [np.frombuffer(near_dedup.odd_sketch(x), np.uint8) for x in (a, b)]
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= len(np.setxor1d(a, b))


def test_long_sets_of_different_sizes_are_candidates():
    """A text that was extended or cut is a candidate up to the limit, and a sure link only within it."""
    rng = np.random.default_rng(2)
    for percent in (80, 85):
        for n in (1100, 2000, 20_000):
            for _ in range(40):
                whole = rng.integers(0, 1 << 63, n, np.uint64)
                pair = [np.unique(whole), np.unique(whole[:-(-n * percent // 100)])]
                sketches = np.frombuffer(b"".join(map(near_dedup.odd_sketch, pair)), np.uint64).reshape(2, -1)
                sizes = np.array([len(x) for x in pair])
                assert near_dedup.find_links(sketches, sizes, np.zeros(2, int), percent) == [(0, 1)]


def test_extended_and_cut_long_texts_are_linked(spark):
    """Made-up texts of 3,000 words and more, with 10 to 15% of words added or cut at the end."""
    docs = []
    for i, share in enumerate([10, 12, 14, 15] * 5):
        words = [f"w{i}x{k}" for k in range(3000)]
        docs += [(3 * i, " ".join(words)), (3 * i + 1, " ".join(words[:3000 - 30 * share + 4])),
                 (3 * i + 2, " ".join(words + [f"new{i}x{k}" for k in range(30 * share)]))]
    check(spark, docs)


def test_long_chains_connect(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (300, 300)]
    found = {r.id: r.component for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {200: 100}


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find_near_duplicates(odd_docs).collect()}
    assert found[1] == (0, 1, True) and found[3] == (0, 3, True) and found[5][1:] == (4, False) and found[6] == (1, 6, True)
    assert None not in found and len(found) == 9
    assert find_near_duplicates(no_docs).count() == 0
