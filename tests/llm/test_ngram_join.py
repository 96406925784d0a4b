"""The n-gram similarity join against comparing all pairs of small made-up texts."""

import random

import numpy as np
import pytest

from strata.llm import ngram_join
from strata.llm.ngram_join import join_similar_texts
from tests.llm.conftest import prose
from tests.llm.test_near_dedup import components, near_copies


def ngrams(text, words):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def check(spark, docs, words=4, percent=85):
    sets = {i: ngrams(t, words) for i, t in docs}
    linked = [(a, b) for a in sets for b in sets
              if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, linked)
    found = join_similar_texts(spark.createDataFrame(docs, "doc_id long, text string"), words=words, percent=percent)
    assert {tuple(r) for r in found.collect()} == {(i, len(s), want[i]) for i, s in sets.items()}
    return linked


def borderline_group(rng, n):
    """Copies of one template with 0 to 12% of words changed, of which many pairs are just above or below the limit."""
    template = prose(150).split()
    out = []
    for i in range(n):
        words = list(template)
        for k in rng.sample(range(len(words)), rng.randrange(0, 6)):
            words[k] = f"new{rng.randrange(10 ** 6)}"
        out.append((i, " ".join(words)))
    return out


def test_matches_all_pairs(spark):
    assert check(spark, near_copies(random.Random(13), 400))


@pytest.mark.parametrize(("words", "percent"), [(1, 50), (3, 70), (4, 100)])
def test_other_parameters_match_all_pairs(spark, words, percent):
    check(spark, near_copies(random.Random(14), 150), words, percent)


def test_regions_split_over_tasks_match_all_pairs(spark, monkeypatch):
    """Regions too large for a task are split by pivots, and what pivots can't split is dealt in blocks."""
    monkeypatch.setattr(ngram_join, "REGION_SIZE", 3000)
    check(spark, borderline_group(random.Random(15), 150))


def test_partners_are_looked_up_by_ngram(monkeypatch):
    """Sets with little in common cost next to nothing, and every set with a near copy is found."""
    monkeypatch.setattr(ngram_join, "common_with", None)
    rng = np.random.default_rng(17)
    slices = [np.unique(rng.integers(0, 1 << 40, 40, np.uint64)) for _ in range(300)]
    slices = [np.unique(np.append(x, np.uint64(i % 3))) for i, x in enumerate(slices)]
    slices += [x[1:] for x in slices[:20]] + [np.array([], np.uint64)]
    sizes = np.array([8 * len(x) for x in slices])
    sets = [set(x.tolist()) for x in slices]
    want = [any(i != j and 185 * len(sets[i] ^ sets[j]) <= 15 * (sizes[i] + sizes[j])
                and 100 * min(sizes[i], sizes[j]) >= 85 * max(sizes[i], sizes[j]) for j in range(len(sets)))
            for i in range(len(sets))]
    assert ngram_join.partnered(slices, sizes, 85).tolist() == want and sum(want) == 40


def test_cells_join_what_comparing_all_rows_joins():
    """Cells are split in memory where sets lie in clusters; every link within and between clusters stays."""
    rng = np.random.default_rng(16)
    sets = []
    for _ in range(12):
        core = rng.integers(0, 1 << 40, 60, np.uint64)
        sets += [np.unique(np.concatenate([core[rng.random(60) < 0.95], rng.integers(0, 1 << 40, 2, np.uint64)]))
                 for _ in range(20)]
    region = ngram_join.Region(sets, 85)
    assert region.split(np.arange(len(sets)), np.arange(len(sets)))
    plain = ngram_join.Region(sets, 85)
    for i in range(len(sets)):
        plain.compare(i, np.arange(i + 1, len(sets)))
    groups = [{frozenset(np.flatnonzero(r.part == p)) for p in r.part} for r in (region, plain)]
    assert groups[0] == groups[1] and len(groups[0]) < len(sets)


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar_texts(odd_docs).collect()}
    assert found[1] == found[2][:1] + (1,) == (0, 1) and found[3] == (0, 3) and found[5][1] == 4 and found[6] == (1, 6)
    assert None not in found and len(found) == 9
    assert join_similar_texts(no_docs).count() == 0
