"""The whole corpus pipeline, and every corpus query, over the smallest tables."""

import pytest

import corpus_pipeline
from strata.llm import queries
from tests.llm.conftest import prose


def test_pipeline(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    rows = result.select("doc_id", "n_tokens", "intact").collect()
    assert 100 < len(rows) < 200 and len({r.doc_id for r in rows}) == len(rows)
    assert all(r.intact and r.n_tokens > 0 for r in rows)


def test_near_copies_go_from_a_similarity_of_80_percent(spark):
    def changed(seed, n):
        """A made-up text in which n words far from each other are new, so that 5 n of its 396 shingles are."""
        words = prose(400, seed).split()
        for i in range(n):
            words[20 + 30 * i] = f"new{i}"
        return " ".join(words)

    # Similarities of 356 / 436 = 0.82 and 346 / 446 = 0.78.
    docs = [(1, prose(400, 1)), (2, changed(1, 8)), (3, prose(400, 2)), (4, changed(2, 10))]
    left = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(docs, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]


@pytest.mark.parametrize("name", ["benchmark_contamination", "toxicity_grades", "quality_verdicts", "token_round_trip", "document_shards",
                                  "texts_without_repeated_lines", "near_duplicate_groups", "predicted_languages"])
def test_one_row_per_document(spark, odd, name):
    found = getattr(queries, name)(spark, odd)
    ids = [r.doc_id for r in found.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) == spark.read.parquet(f"{odd}/documents.parquet").count()
