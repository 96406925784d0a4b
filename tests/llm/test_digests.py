"""The digests that the corpus queries return, against plain computations over whole tables."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from strata.llm import queries
from strata.llm.byte_bpe import PATTERN
from strata.sources.tables import read_input
from tests.llm.test_decontaminate import words


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text for r in read_input(spark, odd, "documents").select("doc_id", "text").collect()}


def test_token_ids_and_decoded_bytes(spark, odd, texts):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=queries.gpt_vocabulary().ranks, special_tokens={})
    found = queries.token_round_trip(spark, odd).collect()
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_items(spark, odd, texts):
    windows = defaultdict(set)
    for r in read_input(spark, odd, "benchmark").collect():
        item = words(r.text)
        for i in range(max(1, len(item) - 12) if item else 0):
            windows[tuple(item[i:i + 13])].add(str(r.item_id))
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, odd).collect()}
    assert set(found) == set(texts) and any(r.n_items for r in found.values())
    for doc, text in texts.items():
        seen, hit, items = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(seen) - n + 1):
                if names := windows.get(tuple(seen[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= names
        r, digest = found[doc], hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(seen), len(hit), len(items), digest)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(seen))


def test_shard_rows(spark, odd, texts):
    found = queries.document_shards(spark, odd).collect()
    assert {r.doc_id for r in found} == set(texts) and len(found) == len(texts)
    slots = defaultdict(list)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert r.size == len(data) + 16
        assert r.text_crc32 == zlib.crc32(data)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
