"""Deleted lines against a plain search over all runs. The texts are made up for the test."""

import random

from pyspark.sql import functions as F

from strata.llm.line_dedup import drop_repeated_lines
from tests.llm.conftest import prose


def expected(docs, min_words):
    """Positions to delete per id: lines in any run of min_words words whose like was seen before."""
    seen, gone = set(), {}
    for i, text in sorted(docs):
        lines = [x for x in text.split("\n") if x.strip()]
        gone[i] = set()
        for first in range(len(lines)):
            for end in range(first + 1, len(lines) + 1):
                run = tuple(lines[first:end])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone[i] |= set(range(first, end))
                    seen.add(run)
    return gone


def test_later_copies_of_long_runs_go(spark):
    rng = random.Random(4)
    lines = [prose(n, n) for n in (1, 2, 3, 4, 6, 9, 12)]
    docs = [(i, "\n".join(rng.choice(lines + [""]) for _ in range(rng.randrange(1, 14)))) for i in range(80)]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_words=12).collect()
    gone, texts = expected(docs, 12), dict(docs)
    assert any(gone.values())
    for r in found:
        kept = [x for x in texts[r.doc_id].split("\n") if x.strip()]
        assert [x for x in r.text.split("\n") if x.strip()] == [x for k, x in enumerate(kept) if k not in gone[r.doc_id]]
        assert r.n_removed == len(gone[r.doc_id])


def test_odd_rows(odd_docs, no_docs):
    docs = odd_docs.withColumn("n_removed", F.lit("clash"))
    found = {r.doc_id: r for r in drop_repeated_lines(docs.unionByName(docs.where("doc_id = 9"))).collect()}
    assert found[1].text is None and found[5].text == "" and found[4].text and found[5].n_removed == 1
    assert drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert drop_repeated_lines(no_docs).count() == 0
