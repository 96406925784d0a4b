"""Line dedup: delete later copies of runs of lines that repeat within or between documents.

Each document is a sequence of line ids. Prefix doubling ranks its suffixes by their first one,
two, four and so on lines: the ranks of two neighbouring halves give the rank of the whole.
Suffixes that agree in their first lines lie next to each other in the suffix array; such an interval is known
by the ranks of two blocks that together cover these lines. In every interval the first
occurrence stays. Lines and blocks that occur once can be in no repeated run and leave early,
so each round only sees text that does repeat.

A maximal repeated run is long enough if it has ``min_words`` words. It is the union of the
shortest runs of so many words that start or end at each of its lines, so only those are
compared, and the number of rounds is the logarithm of ``min_words`` at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from strata.llm.texts import score_texts, stored
from strata.operators.keys import add_gap_free_key

LINES = ArrayType(StructType([StructField("line", BinaryType()), StructField("lengths", ArrayType(IntegerType()))]))


def run_lengths(words: np.ndarray, min_words: int) -> list[set[int]]:
    """For each line the lengths, in lines, of the runs to compare that start there.

    These are the shortest run from the line with ``min_words`` words, and every run that is
    the shortest one with so many words up to its last line.
    """
    upto = np.concatenate([[0], np.cumsum(words)])
    out: list[set[int]] = [set() for _ in words]
    ends = np.searchsorted(upto, upto[:-1] + min_words, "left")
    for first in np.flatnonzero(ends < len(upto)).tolist():
        out[first].add(int(ends[first]) - first)
    starts = np.searchsorted(upto, upto[1:] - min_words, "right") - 1
    for last in np.flatnonzero(starts >= 0).tolist():
        out[int(starts[last])].add(last + 1 - int(starts[last]))
    return out


def _split(text: str | None) -> list[str]:
    """The lines of a text that have a word."""
    return [line for line in (text or "").split("\n") if line and not line.isspace()]


def _line_scorer(min_words: int):
    def score(texts: pa.Array) -> list[pa.Array]:
        out = []
        for value in texts:
            lines = _split(value.as_py())
            lengths = run_lengths(np.array([len(line.split()) for line in lines], np.int64), min_words)
            out.append([{"line": xxhash.xxh3_128_digest(line.encode()), "lengths": sorted(n)}
                        for line, n in zip(lines, lengths)])
        return [pa.array(out, pa.list_(pa.struct([("line", pa.binary()), ("lengths", pa.list_(pa.int32()))])))]
    return score


def _rank(rows: DataFrame, order: list[str]) -> DataFrame:
    """Replace the columns ``order`` by ``rank``, their place among the combinations that occur more than
    once; drop the other rows."""
    repeated = rows.groupBy(*order).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(add_gap_free_key(repeated, "rank", order), order).drop(*order)


def find_later_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50) -> DataFrame:
    """The lines to delete: doc (a struct of id and text hash) and later_lines, sorted positions among the
    lines with a word."""
    doc = F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"))
    split = score_texts(docs.select(doc.alias("doc"), docs[text_col].alias("text")), "text",
                        StructType([StructField("lines", LINES)]),
                        lambda: _line_scorer(min_words), ["doc"])
    lines = (split.dropDuplicates(["doc"]).select("doc", F.posexplode("lines").alias("at", "l"))
             .select("doc", "at", "l.line", "l.lengths"))
    level = stored(_rank(stored(lines, "lines"), ["line"]), "repeated-lines")
    runs = None
    size = 1
    while size <= min_words and not level.isEmpty():
        within = F.transform(F.filter("lengths", lambda n: (n >= size) & (n < 2 * size)), lambda n: n - size)
        offsets = F.explode(F.concat(within, F.array(F.lit(size))))
        blocks = level.withColumn("offset", offsets).withColumn("other", F.col("at") + F.col("offset"))
        follow = level.select("doc", F.col("at").alias("other"), F.col("rank").alias("next"))
        pairs = stored(blocks.join(follow, ["doc", "other"]).drop("other"), "line-blocks")
        found = pairs.where(F.col("offset") < size).select(
            F.lit(size).alias("size"), "rank", "next", "offset", "doc", "at")
        runs = found if runs is None else runs.unionByName(found)
        halves = pairs.where(F.col("offset") == size).withColumnRenamed("rank", "half").drop("offset")
        level = stored(_rank(halves, ["half", "next"]), "line-ranks")
        size *= 2
    if runs is None:
        return level.select("doc", F.array("at").alias("later_lines"))
    interval = ["size", "offset", "rank", "next"]
    first = (runs.groupBy(*interval).agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    later = runs.join(first, interval).where(F.struct("doc", "at") != F.col("first"))
    lines = F.sequence(F.col("at"), F.col("at") + F.col("size") + F.col("offset") - 1)
    covered = later.select("doc", F.explode(lines).alias("line"))
    return covered.groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("later_lines"))


def _without(text: str, later: list[int]) -> str:
    """The text without the lines at the given positions among those with a word."""
    gone, out, at = set(later), [], 0
    for line in text.split("\n"):
        if not line or line.isspace():
            out.append(line)
            continue
        if at not in gone:
            out.append(line)
        at += 1
    return "\n".join(out)


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                        removed_col: str = "n_removed") -> DataFrame:
    """Delete later copies of repeated runs of lines from every text and add how many lines went.

    A run counts if it has at least ``min_words`` words. Its first occurrence, by id and then by
    line, stays. Blank lines don't interrupt a run and are never deleted. Null and empty texts stay as they
    are. Rows that are equal in id and text count as one document and get the same result;
    documents without an id come first. A column called ``removed_col`` is replaced.
    """
    later = find_later_copies(docs, id_col=id_col, text_col=text_col, min_words=min_words)
    columns = [c for c in docs.columns if c.lower() != removed_col.lower()]
    doc = F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_hash"))
    keyed = docs.select(doc.alias("_doc"), *[docs[c] for c in columns])
    joined = keyed.join(later.toDF("_doc", "_later"), "_doc", "left").drop("_doc")
    schema = StructType([*joined.drop("_later").schema.fields, StructField(removed_col, IntegerType())])
    text_at, later_at = joined.columns.index(text_col), joined.columns.index("_later")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            later = batch.column(later_at).to_pylist()
            texts = [t.as_py() if not gone else _without(t.as_py(), gone)
                     for t, gone in zip(batch.column(text_at), later)]
            arrays = list(batch.columns[:later_at])
            arrays[text_at] = pa.array(texts, arrays[text_at].type)
            arrays.append(pa.array([len(gone or ()) for gone in later], pa.int32()))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return joined.mapInArrow(rebuild, schema)
