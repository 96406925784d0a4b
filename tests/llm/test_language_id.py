"""Held-out accuracy on made-up languages, and texts without a letter."""

import random

from pyspark.sql import functions as F

from strata.llm.language_id import fit_languages, identify_languages, labelled_texts

SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ung ein ver ach", "cc": "ção nho lha ém ões"}


def make(rng, lang):
    return " ".join("".join(rng.choice(SYLLABLES[lang].split()) for _ in range(3)) for _ in range(12))


def test_held_out_texts(spark):
    rng = random.Random(6)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    docs = spark.createDataFrame([(i, make(rng, x), x) for i, x in enumerate(langs)], "doc_id long, text string, lang string")
    model = fit_languages(labelled_texts(docs, usable=F.col("doc_id") < 200))
    found = identify_languages(docs.where("doc_id >= 200"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    strange = identify_languages(spark.createDataFrame([("12 34 !?",), (None,), ("",)], "text string"), model)
    assert {tuple(r) for r in strange.select("lang_pred", "score", "accepted").collect()} == {("und", 0.0, False)}


def test_odd_rows(odd_docs, no_docs):
    model = fit_languages(labelled_texts(odd_docs, usable=F.lit(True)))
    assert model.languages == ["en"]
    found = identify_languages(odd_docs, model)
    assert found.count() == odd_docs.count() and found.where("lang_pred = 'und'").count() == 3
    assert identify_languages(odd_docs, fit_languages([])).where("lang_pred != 'und'").count() == 0
    assert identify_languages(no_docs, model).count() == 0
