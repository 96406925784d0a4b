"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

Severity is an ordered grade: 0 for clean, then rising with the number of different abusive
words. One weight per feature serves all grades; only the thresholds between grades
differ. Features are words and word beginnings, so that unseen inflections of an
abusive word still count. The model is fitted with numpy on a bounded sample of labelled
documents and applied to all documents in Arrow batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from strata.llm.texts import LETTERS_AND_DIGITS, score_texts, words_of

STEMS = (4, 5, 6)


def features_of(word: bytes) -> list[bytes]:
    """A word's features: itself and its beginnings of 4 to 6 bytes, marked by a hyphen."""
    return [word, *(word[:n] + b"-" for n in STEMS if len(word) > n)]


@dataclass
class SeverityModel:
    """Weights by feature, the thresholds between neighbouring grades, and the score from which a text is
    called toxic."""

    weights: dict[bytes, float]
    thresholds: np.ndarray
    toxic_from: float = np.inf

    def exceed(self, score: np.ndarray) -> np.ndarray:
        """For each score the probabilities of a grade above 0, above 1 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - np.asarray(score)[:, None], -50, 50)))


def _marker_strength(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> dict[bytes, float]:
    """The log-likelihood ratio of every feature that toxic texts have more often than clean ones."""
    out = {}
    total = n_toxic + n_clean
    for f, a in toxic.items():
        b = clean[f]
        if a * n_clean <= b * n_toxic:
            continue
        table = np.array([[a, b], [n_toxic - a, n_clean - b]], float)
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / total
        out[f] = 2 * float(np.sum(table * np.log(np.maximum(table, 1e-9) / np.maximum(expected, 1e-9))))
    return out


def _best_cut(score: np.ndarray, toxic: np.ndarray) -> float:
    """The score that parts clean from toxic texts with the fewest errors, where a false alarm counts as
    three misses."""
    order = np.argsort(score)
    values, at = np.unique(score[order], return_index=True)
    missed = np.concatenate([[0], np.cumsum(toxic[order])])[at]
    alarms = np.sum(toxic == 0) - (at - missed)
    best = int(np.argmin(missed + 3 * alarms))
    return float((values[best] + values[max(best - 1, 0)]) / 2)


def fit_severity(sample: Iterable[tuple[str | None, int]], *, grades: int = 3, min_strength: float = 20.0,
                 max_markers: int = 2000,
                 steps: int = 500, rate: float = 0.03, decay: float = 1e-5) -> SeverityModel:
    """Fit the model to texts labelled toxic (1) or clean (0).

    Toxic texts are graded 1 to ``grades`` by the number of their different words that have a
    marker, a feature tied to toxic texts with a log-likelihood ratio of ``min_strength`` or
    more (the ``max_markers`` strongest); each grade gets about as many texts. Other features have no weight,
    and a marker never has a negative one. Without toxic or
    without clean texts, or without markers, every text is clean.
    """
    texts = [(set(words_of(text, LETTERS_AND_DIGITS)), label) for text, label in sample]
    n_toxic = sum(label for _, label in texts)
    counts = (Counter(), Counter())
    for words, label in texts:
        counts[label].update({f for w in words for f in features_of(w)})
    strength = _marker_strength(counts[1], counts[0], n_toxic,
                                len(texts) - n_toxic) if 0 < n_toxic < len(texts) else {}
    strong = (f for f, s in strength.items() if s >= min_strength)
    strongest = sorted(strong, key=lambda f: (-strength[f], f))[:max_markers]
    markers = {f: i for i, f in enumerate(strongest)}
    if not markers:
        return SeverityModel({}, np.full(grades, 50.0))

    x = np.zeros((len(texts), len(markers)))
    marked = np.zeros(len(texts))
    for row, (words, _) in enumerate(texts):
        for w in words:
            found = [markers[f] for f in features_of(w) if f in markers]
            x[row, found] += 1
            marked[row] += bool(found)
    label = np.array([t[1] for t in texts])
    cuts = np.quantile(marked[label == 1], np.arange(1, grades) / grades)
    grade = np.where(label == 1, 1 + np.searchsorted(cuts, marked, "left"), 0)

    above = (grade[:, None] > np.arange(grades)[None, :]).astype(float)
    weights, thresholds = np.zeros(len(markers)), np.linspace(1, 3, grades)
    squares = [np.zeros(len(markers)), np.zeros(grades)]
    for _ in range(steps):
        error = SeverityModel({}, thresholds).exceed(x @ weights) - above
        slopes = [x.T @ error.sum(1) / len(x) + decay * weights, -error.mean(0)]
        for values, slope, square in zip((weights, thresholds), slopes, squares):
            square += (slope ** 2 - square) / 20
            values -= rate * slope / np.sqrt(square + 1e-12)
        np.maximum(weights, 0, out=weights)
        thresholds.sort()
    learned = {f: float(weights[i]) for f, i in markers.items()}
    return SeverityModel(learned, thresholds, _best_cut(x @ weights, label))


def labelled_sample(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", max_docs: int = 10_000) -> Iterable[tuple[str | None, int]]:
    """Texts and labels of at most ``max_docs`` labelled documents, half of them toxic if there are as many.

    Documents are taken in the order of a hash of their id; those without a label are left out.
    """
    known = labels.select(labels[id_col].alias("_id"),
                          labels[label_col].cast("int").alias("_label")).where("_label IN (0, 1)").distinct()
    order = F.xxhash64("_id")
    half = max_docs // 2
    # The sample has a fixed size, so its ids can be broadcast however large the corpus is.
    toxic, clean = (known.where(F.col("_label") == label).orderBy(order).limit(half) for label in (1, 0))
    chosen = toxic.unionByName(clean)
    rows = (docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))
            .join(F.broadcast(chosen), "_id").select("_text", "_label"))
    return ((r["_text"], r["_label"]) for r in rows.toLocalIterator())


def _scorer(model: SeverityModel):
    known: dict[bytes, float] = {}
    weights = model.weights

    def weight(word: bytes) -> float:
        value = known.get(word)
        if value is None:
            if len(known) > 500_000:
                known.clear()
            value = known[word] = sum(weights.get(f, 0.0) for f in features_of(word))
        return value

    def score(texts: pa.Array) -> list[pa.Array]:
        totals = np.array([sum(map(weight, set(words_of(t.as_py(), LETTERS_AND_DIGITS)))) for t in texts], float)
        exceed = model.exceed(totals)
        toxic = totals >= model.toxic_from
        return [pa.array(exceed.sum(1)), pa.array(np.maximum((exceed >= 0.5).sum(1), toxic).astype(np.int32)),
                pa.array(toxic)]
    return score


def grade_toxicity(docs: DataFrame, model: SeverityModel, *, text_col: str = "text", keep: list[str]
                   | None = None) -> DataFrame:
    """Add severity (the expected grade), toxic, and grade (the median one, at least 1 if toxic).

    A text without words has the severity of one without abusive words. ``keep`` names the
    columns to carry along (all by default); those with one of the added names are replaced.
    """
    added = StructType([StructField("severity", DoubleType()), StructField("grade", IntegerType()),
                        StructField("toxic", BooleanType())])
    return score_texts(docs, text_col, added, partial(_scorer, model), keep)
