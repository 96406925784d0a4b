"""Benchmark decontamination: find benchmark passages in documents by Wu-Manber search.

Texts are compared as sequences of folded words. Each benchmark item contributes its
windows of 13 consecutive words (an item with fewer words is one window). All windows
of one length are searched together: a shift table over pairs of adjacent words says how
far the search may jump without passing an occurrence, pairs that can end a window lead to
a bucket of windows, and a direct comparison confirms the occurrence. A document without
benchmark text is read at about one word in twelve.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from strata.llm.texts import LETTERS_AND_DIGITS, score_texts, words_of
from strata.session import reliable_checkpoint

SPANS = ArrayType(StructType([StructField("first", IntegerType()), StructField("last", IntegerType())]))


class WindowSearch:
    """Search tables for benchmark windows that all have the same number of words.

    A window is known by its place: the number of an item that holds it and the position of its first word there.
    """

    def __init__(self, length: int):
        self.length = length
        self.items: list[tuple[str | None, list[bytes]]] = []
        self.shift: dict[tuple[bytes, bytes], int] = {}
        self.buckets: dict[tuple[bytes, ...], tuple[tuple[int, int], ...]] = {}
        # The owners of windows that several items have, by the window's first place.
        self.shared: dict[tuple[int, int], set[str | None]] = {}

    def add(self, item: str | None, words: list[bytes]) -> None:
        """Add all windows of one item."""
        number = len(self.items)
        self.items.append((item, words))
        for at in range(1, len(words)):
            # How far the pair may be from the end of a window that it is in, at least.
            left = max(0, self.length - 1 - at)
            pair = (words[at - 1], words[at])
            self.shift[pair] = min(left, self.shift.get(pair, self.length))
        for start in range(len(words) - self.length + 1):
            key = self._ends(words, start)
            same = self._places(key, words, start)
            if same is None:
                self.buckets[key] = (*self.buckets.get(key, ()), (number, start))
            elif self.items[same[0]][0] != item:
                self.shared.setdefault(same, {self.items[same[0]][0]}).add(item)

    def _ends(self, words: list[bytes], start: int) -> tuple[bytes, ...]:
        """The first and last two words of the window that begins at ``start``, by which windows are filed."""
        end = start + self.length
        return *words[start:min(start + 2, end)], *words[max(start, end - 2):end]

    def _places(self, key: tuple[bytes, ...], words: list[bytes], start: int) -> tuple[int, int] | None:
        """The place of the window filed under ``key`` that is equal to the words from ``start`` on."""
        for number, at in self.buckets.get(key, ()):
            if self.items[number][1][at:at + self.length] == words[start:start + self.length]:
                return number, at
        return None

    def owners(self, place: tuple[int, int]) -> set[str | None]:
        """The items that have the window at ``place``."""
        return self.shared.get(place) or {self.items[place[0]][0]}

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, tuple[int, int]]]:
        """The first word's position and the window's place for every occurrence, in order."""
        back, shift, end, n = self.length - 1, self.shift, self.length - 1, len(words)
        while end < n:
            jump = shift.get((words[end - 1], words[end]), back) if back else 0
            if jump:
                end += jump
                continue
            place = self._places(self._ends(words, end - back), words, end - back)
            if place:
                yield end - back, place
            end += 1


def build_searches(items: Iterable[tuple[str | None, list[bytes]]], window_words: int) -> list[WindowSearch]:
    """One search per window length that occurs among the items (id, words)."""
    by_length: dict[int, WindowSearch] = {}
    once: dict[bytes, bytes] = {}
    for item, words in items:
        length = min(window_words, len(words))
        if length:
            # Equal words are one object, here and in the workers.
            by_length.setdefault(length, WindowSearch(length)).add(item, [once.setdefault(w, w) for w in words])
    return [by_length[length] for length in sorted(by_length)]


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list]:
    """The items (id, words) in blocks of about ``block_words`` words; one empty block if there are none."""
    block, size = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = words_of(text, LETTERS_AND_DIGITS)
        if size and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block


def _hit_words(spans: Column) -> Column:
    """Number of words inside any of the spans (first, last)."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("reached"))
    return F.aggregate(F.array_sort(spans), start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(a["reached"], s["first"] - 1))).alias("n"),
        F.greatest(a["reached"], s["last"]).alias("reached")), lambda a: a["n"].cast("long"))


def _scorer(searches: list[WindowSearch]):
    """Per text: the number of words, the merged spans of hit words and the ids of items found."""
    def score(texts: pa.Array) -> list[pa.Array]:
        counts, spans, ids = [], [], []
        for text in texts.to_pylist():
            words = words_of(text, LETTERS_AND_DIGITS)
            merged: list[dict[str, int]] = []
            owners: set[str | None] = set()
            for search in searches:
                for first, place in search.occurrences(words):
                    owners |= search.owners(place)
                    last = first + search.length - 1
                    if merged and merged[-1]["first"] <= first <= merged[-1]["last"] + 1:
                        merged[-1]["last"] = max(last, merged[-1]["last"])
                    else:
                        merged.append({"first": first, "last": last})
            counts.append(len(words))
            spans.append(merged)
            ids.append(sorted(owners - {None}))
        return [pa.array(counts, pa.int64()), pa.array(spans, to_arrow_type(SPANS)),
                pa.array(ids, pa.list_(pa.string()))]
    return score


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window_words: int = 13, min_percent: int = 5,
                       block_words: int = 500_000) -> DataFrame:
    """Add n_words, n_hit, hit_spans, hit_items and contaminated to every document.

    ``hit_spans`` are the first and last positions of words covered by benchmark windows,
    ``hit_items`` the distinct ids (as strings) of items with a window in the document, and a
    document is contaminated if at least ``min_percent`` of its words, and one, are hit.
    A null or empty text has no words and is clean. Items without words match nothing; an item
    without an id marks words but is not listed. Repeated items count once. Columns of
    ``docs`` with one of the added names are replaced.

    Search tables are broadcast for about ``block_words`` benchmark words at a time, which take about half a
    kilobyte each in every worker; a larger benchmark is searched in several passes over the documents.
    """
    out, spans, items = docs, [], []
    for k, block in enumerate(_item_blocks(benchmark, item_id, item_text, block_words)):
        if k:
            out = reliable_checkpoint(out)
        spans.append(f"_spans_{k}")
        items.append(f"_items_{k}")
        searches = build_searches(block, window_words)
        added = StructType([StructField("n_words", LongType()), StructField(spans[k], SPANS),
                            StructField(items[k], ArrayType(StringType()))])
        out = score_texts(out, text_col, added, partial(_scorer, searches))
    out = out.withColumns({"hit_spans": F.array_sort(F.flatten(F.array(*spans))),
                           "hit_items": F.array_sort(F.array_distinct(F.flatten(F.array(*items))))})
    out = out.withColumn("n_hit", _hit_words(F.col("hit_spans")))
    hit = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))
    return out.withColumn("contaminated", hit).drop(*spans, *items)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with the columns of ``docs`` as they were."""
    mark = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}
    text = mark[options.pop("text_col", "text")]
    found = find_contamination(docs.toDF(*mark.values()), benchmark, text_col=text, **options)
    return found.where(~F.col("contaminated")).select(*[F.col(m).alias(c) for c, m in mark.items()])
