"""Language identification by averaged subword embeddings and a linear softmax.

Every run of two to four bytes of a folded text is a subword, hashed to one of a fixed number of
vectors. A text is the average of its subwords' vectors; a linear layer and a softmax turn it into
language probabilities. Vectors and layer are trained together by stochastic gradient
descent in numpy, on a bounded sample. Held-back texts of the sample calibrate
the probabilities, and the confidence below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from strata.llm.texts import score_texts

UNKNOWN = "und"
SIZES = (2, 3, 4)
BUCKET_BITS = 16
# Lower-case ASCII letters and the bytes of all other characters stay; the rest becomes spaces.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def subwords(text: str) -> np.ndarray:
    """The buckets of all subwords of a text, with repeats."""
    data = np.frombuffer(b" " + text.encode().translate(LETTERS) + b" ", np.uint8).astype(np.uint32)
    rolled, out = data, []
    for size in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) + data[size - 1:]
        if size in SIZES:
            out.append((rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(out)


@dataclass
class LanguageModel:
    """The score of every subword for every language, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    sharpness: float = 1.0
    accept_from: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        return self.scores.take(subwords(text), axis=0).mean(axis=0, dtype=np.float64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_languages(sample: Iterable[tuple[str, str]], *, dimensions: int = 16, passes: int = 8, rate: float = 0.5,
                  precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Train on texts with their language.

    Every fifth text is held back. The softmax is sharpened until its probabilities fit those
    texts best, and ``accept_from`` is the lowest confidence from which predictions on them are right at
    least ``precision`` of the time. Without texts the model knows no language.
    """
    texts = [(np.unique(subwords(text), return_counts=True), lang) for text, lang in sample]
    languages = sorted({lang for _, lang in texts})
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, dimensions))
    layer = np.zeros((dimensions, len(languages)))
    layer[:] = random.normal(0, 0.5, layer.shape)
    rows = [(buckets, counts / counts.sum(), languages.index(lang)) for (buckets, counts), lang in texts]
    held, train = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    steps = passes * len(train)
    for step in range(steps):
        if step % len(train) == 0:
            order = random.permutation(len(train))
        buckets, weights, label = train[order[step % len(train)]]
        pace = rate * (1 - step / steps)
        text = weights @ vectors[buckets]
        error = _softmax(text @ layer)
        error[label] -= 1
        back = layer @ error
        layer -= pace * np.outer(text, error)
        # A subword's step is scaled up by the number of subwords, or averages over long texts would hardly learn.
        vectors[buckets] -= pace * np.minimum(weights * len(weights), 5)[:, None] * back
    model = LanguageModel(languages, (vectors @ layer).astype(np.float32))
    if held:
        logits = np.array([weights @ model.scores[buckets] for buckets, weights, _ in held], float)
        labels = np.array([label for *_, label in held])

        def misfit(sharpness: float) -> float:
            logs = np.log(np.maximum(_softmax(sharpness * logits), 1e-12))
            doubt = 1 / (len(labels) + 2)  # even if all held-back texts are right, the next may be wrong
            return -((1 - doubt) * logs[np.arange(len(labels)), labels] + doubt * logs.mean(1)).mean()

        model.sharpness = float(min(np.geomspace(0.1, 100, 61), key=misfit))
        found = _softmax(model.sharpness * logits)
        order = np.argsort(-found.max(1), kind="stable")
        right = np.cumsum((found.argmax(1) == labels)[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= precision)
        model.accept_from = float(found.max(1)[order][good[-1]]) if len(good) else 1.0
    return model


def labelled_texts(docs: DataFrame, *, usable: Column, text_col: str = "text", lang_col: str = "lang",
                   per_language: int = 1000) -> Iterable[tuple[str, str]]:
    """Texts with a letter and their language: for each language at most about ``per_language`` of the rows
    that are ``usable``.

    Texts are taken in the order of a hash, and equal ones once.
    """
    known = docs.where(usable & docs[lang_col].isNotNull() & docs[text_col].rlike(r"\p{L}")).select(
        docs[lang_col].cast("string").alias("lang"), docs[text_col].alias("text"),
        F.xxhash64(docs[text_col]).alias("place"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    # A sample's places are as few as its texts, so they can be broadcast whatever the size of the corpus.
    chosen = known.select("lang", "place").distinct().withColumn("n", first).where(F.col("n") <= per_language).drop("n")
    rows = known.join(F.broadcast(chosen),
                      ["lang", "place"]).dropDuplicates(["lang", "place"]).orderBy("place", "lang")
    return ((r["text"], r["lang"]) for r in rows.select("text", "lang").toLocalIterator())


def _scorer(model: LanguageModel):
    has_letter = regex.compile(r"\p{L}").search

    def score(texts: pa.Array) -> list[pa.Array]:
        langs, confidence = [], []
        for value in texts:
            text = value.as_py()
            if not model.languages or not text or not has_letter(text):
                langs.append(UNKNOWN)
                confidence.append(0.0)
                continue
            found = _softmax(model.sharpness * model.logits(text))
            langs.append(model.languages[int(found.argmax())])
            confidence.append(float(found.max()))
        accepted = np.array(confidence) >= max(model.accept_from, 1e-12)
        return [pa.array(langs, pa.string()), pa.array(confidence, pa.float64()), pa.array(accepted, pa.bool_())]
    return score


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text", keep: list[str]
                       | None = None) -> DataFrame:
    """Add lang_pred, its calibrated probability as score, and accepted (the score is high enough to rely on).

    A null text or one without a letter gets ``und`` with score 0. ``keep`` names the columns
    to carry along (all by default); those with one of the added names are replaced.
    """
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                        StructField("accepted", BooleanType())])
    return score_texts(docs, text_col, added, partial(_scorer, model), keep)
