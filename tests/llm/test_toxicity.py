"""Severity on held-out texts. The insults and the texts are made up for the test."""

import random

from strata.llm.toxicity import fit_severity, grade_toxicity, labelled_sample

INSULTS = ["blorgface", "blorghead", "snarkle", "snarklet", "grubwit"]


def make(rng, toxic):
    words = [f"w{rng.randrange(400)}" for _ in range(60)]
    for _ in range(toxic):
        words[rng.randrange(60)] = rng.choice(INSULTS)
    return " ".join(words)


def test_held_out_texts_are_told_apart_and_graded(spark):
    rng = random.Random(1)
    counts = [rng.choice([0, 0, 0, 2, 4, 9]) for _ in range(800)]
    rows = [(i, make(rng, n), int(n > 0), n) for i, n in enumerate(counts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, insults int")
    learned = docs.where("doc_id < 500")
    found = grade_toxicity(docs.where("doc_id >= 500").drop("toxic"), fit_severity(labelled_sample(learned, learned))).collect()
    assert sum(r.toxic == (r.insults > 0) for r in found) >= 0.97 * len(found)
    average = [sum(r.severity for r in found if r.insults == n) / sum(r.insults == n for r in found) for n in (0, 2, 9)]
    assert average[0] < average[1] < average[2]


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (5, 0), (9, None), (None, 1), (77, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = fit_severity(labelled_sample(odd_docs, known))
        found = grade_toxicity(odd_docs, model)
        assert found.count() == odd_docs.count() and found.where("toxic").count() == 0
        assert grade_toxicity(no_docs, model).count() == 0
