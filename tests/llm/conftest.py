"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

WORDS = "river stone cloud garden window letter candle forest engine bridge mirror basket harbor pepper signal ticket".split()


def prose(n: int, seed: int = 0) -> str:
    """Words without a repeated 5-word run for short texts."""
    return " ".join(f"{WORDS[(i * 7 + seed) % len(WORDS)]}{(i * i + seed * 31) % 97}" for i in range(n))


ODD_TEXTS = [
    (1, None), (2, ""), (3, "   \n\t \n"), (4, prose(60)), (5, prose(60)), (6, "word " * 60_000),
    (7, "x" * 100_000), (8, "\x00 \ufeff 日本語 😀 e\u0301"), (9, "one"), (None, prose(30, 3)),
]


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Null, empty, blank and very long texts, equal texts, a missing id, and columns that clash with results."""
    rows = [(i, t, None if i == 4 else "en", "web" if i != 5 else None, i, True, "mine") for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, kept boolean, size string")


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.limit(0)
