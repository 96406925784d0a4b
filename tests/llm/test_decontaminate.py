"""Contamination against a plain search for every window, on small made-up texts."""

import random
import re

from strata.llm.decontaminate import build_searches, drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    seen, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(13, len(w))
        for j in range(len(w) - n + 1 if n else 0):
            for i in range(len(seen) - n + 1):
                if seen[i:i + n] == w[j:j + n]:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
    return len(seen), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(seen)


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choice("abcd") for _ in range(n))) for i, n in enumerate([0, 1, 2, 5, 12, 13, 14, 30, 30])] + [(20, None), (7, "A-b")]
    items = [x for x in items if x[1] != "a" and len(words(x[1])) != 1]
    texts = [(i, " ".join(rng.choice("abcdeF,") for _ in range(rng.choice([0, 3, 20, 90])))) for i in range(60)]
    texts += [(100 + i, f"{'zz ' * 40}{(t or '').upper()}! {'yy ' * i * 60}") for i, (_, t) in enumerate(items)]
    found = find_contamination(spark.createDataFrame(texts, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    by_id = dict(texts)
    for r in found:
        assert (r.n_words, r.n_hit, r.hit_items, r.contaminated) == expected(by_id[r.doc_id], items), by_id[r.doc_id]
    assert any(r.contaminated for r in found) and not all(r.contaminated for r in found)


def test_one_word_items_and_blocks_give_the_same(spark):
    items = spark.createDataFrame([(1, "alpha"), (2, "beta gamma"), (3, None), (None, "delta")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Alpha beta gamma delta"), (2, "gamma beta")], "doc_id long, text string")
    whole = find_contamination(docs, items).select("doc_id", "n_hit", "hit_items").orderBy("doc_id").collect()
    blocks = find_contamination(docs, items, block_words=1).select("doc_id", "n_hit", "hit_items").orderBy("doc_id").collect()
    assert whole == blocks and [tuple(r) for r in whole] == [(1, 4, ["1", "2"]), (2, 0, [])]


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, odd_docs.where("doc_id = 4").first().text)], "item_id long, text string")
    left = drop_contaminated(odd_docs, items)
    assert left.columns == odd_docs.columns
    assert {r.doc_id for r in left.select("doc_id").collect()} == {1, 2, 3, 6, 7, 8, 9, None}
    assert drop_contaminated(no_docs, items).count() == 0
    assert drop_contaminated(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_search_tables_stay_small():
    """Half a kilobyte for each benchmark word, also where items share most windows."""
    import pickle
    import tracemalloc

    rng = random.Random(6)
    items = [(str(i), [b"w%d" % rng.randrange(50_000) for _ in range(200)]) for i in range(200)]
    packed = pickle.dumps(build_searches(items + [(f"{i} again", w) for i, w in items[:50]], 13))
    tracemalloc.start()
    searches = pickle.loads(packed)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 500 * 50_000
    assert [searches[0].owners(p) for _, p in searches[0].occurrences([b"x", *items[0][1][:13]])] == [{"0", "0 again"}]
