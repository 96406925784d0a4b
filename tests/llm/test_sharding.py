"""Balance, gap-free slots and copies in shared shards."""

import random
from collections import Counter, defaultdict

from strata.llm.sharding import shard_documents
from tests.llm.conftest import prose


def test_shards_are_near_equal_and_gap_free(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng.randrange(1, 80), i % 900), rng.choice(["en", "en", "en", "fr", None]), rng.randrange(1000)) for i in range(4000)]
    rows += [(10_000 + i, "copied text " * 20, "en", 5) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    placed = shard_documents(docs, dims=["lang", "n_chars"], shards=7).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
    sizes, slots = Counter(), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(7)) and max(sizes.values()) < 1.04 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_stay_together_unless_they_fill_much_of_a_shard(spark):
    rows = [(i, prose(60, i // 2), "en") for i in range(4000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), dims=["lang"], shards=5).collect()
    shards = defaultdict(set)
    for r in placed:
        shards[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_odd_rows(odd_docs, no_docs):
    placed = shard_documents(odd_docs, dims=["lang", "source", "n_words"], target_bytes=100_000).collect()
    assert len(placed) == odd_docs.count() and min(r.size for r in placed) == 16
    assert shard_documents(no_docs, dims=["lang"]).count() == 0
