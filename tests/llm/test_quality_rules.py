"""Measures against plain counting, and limits that follow their group."""

import re
from collections import Counter

from strata.llm.quality_rules import judge_quality, keep_good_texts, measure_texts
from tests.llm.conftest import ODD_TEXTS, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    w = WORD.findall(text)
    runs = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    hit = {j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit)


def test_measures_match_plain_counts(spark, odd_docs):
    texts = [t for _, t in ODD_TEXTS] + ["a b c d e a b c d e f", "a\na\n \n b|c\na", "a b c d e f a b c d e a b c d e", "#x" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in measure_texts(docs).collect():
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == expected(texts[r.doc_id])


def test_limits_follow_language_and_source(spark):
    rows = [(i, prose(40, i), "en", "news") for i in range(300)]
    rows += [(1000 + i, prose(40, i).replace(" ", " # "), "en", "code") for i in range(300)]
    rows += [(5000, prose(40, 1).replace(" ", " # "), "en", "news"), (5001, prose(9), "en", "news"), (5002, prose(40, 5), "fr", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(measure_texts(docs)).collect()}
    assert judged.pop(5000) == (False, False) and judged.pop(5001) == (True, False)
    assert set(judged.values()) == {(False, True)}


def test_odd_rows(odd_docs, no_docs):
    kept = keep_good_texts(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} <= {4, 5, None}
    assert keep_good_texts(no_docs).count() == 0


def test_columns_named_like_results_stay(spark):
    rows = [(i, prose(40, i), "en", "news", "mine", i, 0.5) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string, base_failed int, measures double")
    assert sorted(map(tuple, keep_good_texts(docs).collect())) == rows
