"""Quality rules whose limits adapt to each language and source.

Every text is measured once. The measures of all documents go into quantile sketches per
language and source: counts in bins whose width grows with the value, so that a quantile is
off by at most two per cent and sketches merge by adding counts. A document fails when one of its
measures lies far above the usual range of its group. Groups with few documents take the merged
sketch of their language, or of the whole corpus. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.texts import stored

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
# The least spread that a group's usual range is taken to have, by measure. Without it a
# group without symbols, say, would reject every text with one.
LEAST_SPREAD = {"symbol_share": 0.02, "capital_share": 0.05, "repeated_share": 0.05, "repeated_lines": 0.1,
                "word_length": 1.0}
BIN_GROWTH = math.log(1.04)
SMALLEST = 1e-4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur at least twice in the text."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        places = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = _let(places, lambda p: F.filter(p, lambda x, i: x["hash"].eqNullSafe(F.get(p, i - 1)["hash"])
                                                | x["hash"].eqNullSafe(F.get(p, i + 1)["hash"])))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(F.sort_array(F.transform(again, lambda x: x["at"])), start, lambda a, at: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), at - a["last"])).alias("n"), at.alias("last")), lambda a: a["n"])

    repeats = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) >= WINDOW, repeats).otherwise(0)


def measure_texts(docs: DataFrame, *, text_col: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct of counts: n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines, n_repeat_words.

    A null text counts as empty. Lines without a word are not counted.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    line_counts = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    found = F.struct(counts.alias("words"), line_counts.alias("lines"),
                     F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                     F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    return docs.withColumn(into, _let(found, lambda f: F.struct(
        f["words"]["n_words"].alias("n_words"), f["words"]["word_chars"].alias("word_chars"),
        f["n_symbols"].alias("n_symbols"),
        f["n_capitals"].alias("n_capitals"), f["lines"]["n_lines"].alias("n_lines"),
        f["lines"]["n_dup_lines"].alias("n_dup_lines"),
        f["words"]["n_repeat_words"].alias("n_repeat_words"))))


def _rates(m: Column) -> dict[str, Column]:
    """The measures that are compared between documents."""
    chars, words, lines = (F.greatest(m[c], F.lit(1)) for c in ("word_chars", "n_words", "n_lines"))
    return {"symbol_share": m["n_symbols"] / chars, "capital_share": m["n_capitals"] / chars,
            "repeated_share": m["n_repeat_words"] / words,
            "repeated_lines": m["n_dup_lines"] / lines, "word_length": chars / words}


def learn_limits(measured: DataFrame, groups: list[str], *, measures: str = "measures", reach: float = 4.0,
                 min_docs: int = 200) -> DataFrame:
    """The highest usual value of each rate for every group that occurs: a row with a column per rate.

    It is the upper quartile plus ``reach`` times the distance between the quartiles. A group of
    fewer than ``min_docs`` documents takes the limits of the groups that agree in one column
    less, the last first. Null is a value of its own.
    """
    rates = _rates(F.col(measures))
    bins = [F.struct(F.lit(name).alias("rate"),
                     F.ceil(F.log(F.greatest(rate / SMALLEST, F.lit(1))) / BIN_GROWTH).cast("int").alias("bin"))
            for name, rate in rates.items()]
    sketch = (measured.select(*groups, F.explode(F.array(*bins)).alias("b"))
              .groupBy(*groups, "b.rate", "b.bin").agg(F.count("*").alias("n")))
    limits = None
    for depth in range(len(groups), -1, -1):
        keys = groups[:depth]
        merged = sketch.groupBy(*keys, "rate", "bin").agg(F.sum("n").alias("n"))
        whole = Window.partitionBy(*keys, "rate")
        ranked = merged.withColumns({"total": F.sum("n").over(whole), "upto": F.sum("n").over(whole.orderBy("bin"))})
        value = F.when(F.col("bin") > 0, SMALLEST * F.exp(F.col("bin") * BIN_GROWTH)).otherwise(0.0)
        quartile = {q: F.min(F.when(F.col("upto") >= q * F.col("total"), value)) for q in (0.25, 0.75)}
        spread = F.create_map(*[F.lit(x) for pair in LEAST_SPREAD.items() for x in pair])[F.col("rate")]
        level = (ranked.groupBy(*keys, "rate").agg(F.max("total").alias("total"), quartile[0.25].alias("low"),
                                                   quartile[0.75].alias("high"))
                 .withColumn("limit", F.col("high") + reach * F.greatest(F.col("high") - F.col("low"), spread))
                 .groupBy(*keys).agg(F.max("total").alias("docs"),
                                     *[F.max(F.when(F.col("rate") == r, F.col("limit"))).alias(r) for r in rates]))
        if limits is None:
            limits = level
            continue
        wider = level.toDF(*[f"wider_{c}" for c in level.columns])
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"wider_{k}"))
        few = F.col("docs") < min_docs
        limits = limits.join(wider, same).select(*groups, *[
            F.when(few, F.col(f"wider_{c}")).otherwise(F.col(c)).alias(c) for c in ["docs", *rates]])
    return limits.drop("docs")


def judge_quality(docs: DataFrame, *, lang_col: str = "lang", source_col: str = "source", measures: str = "measures",
                  min_words: int = 10, max_repeated_percent: int = 20, **limits) -> DataFrame:
    """Add base_failed and kept to measured documents (see :func:`measure_texts`).

    Fixed rules come first: texts of fewer than ``min_words`` words, or with more than
    ``max_repeated_percent`` of their words in repeated windows, fail. Of the others those stay whose rates
    are within the limits of their language and source. The documents are stored once, since
    the limits need all of them before the first can be judged.
    """
    m = F.col(measures)
    base = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeated_percent * m["n_words"])
    measured = stored(docs.withColumn("base_failed", base), "measured-documents")
    keys = measured.select(F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"), measures)
    usual = learn_limits(keys, ["_lang", "_source"], measures=measures, **limits)
    rates = _rates(m)
    within = F.lit(True)
    for name, rate in rates.items():
        within = within & (rate <= F.col(f"_limit_{name}"))
    # Stored, its size is known, so Spark can broadcast it if it is small instead of moving the documents.
    usual = stored(usual.toDF(*["_lang", "_source"], *[f"_limit_{c}" for c in usual.columns[2:]]), "quality-limits")
    same = measured[lang_col].eqNullSafe(usual["_lang"]) & measured[source_col].eqNullSafe(usual["_source"])
    return (measured.join(usual, same, "left").withColumn("kept", ~F.col("base_failed") & within)
            .drop("_lang", "_source", *[f"_limit_{c}" for c in rates]))


def keep_good_texts(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                    **rules) -> DataFrame:
    """The documents that pass :func:`judge_quality`, with their columns as they were, whatever these are called."""
    mark = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}
    measured = measure_texts(docs.toDF(*mark.values()), text_col=mark[text_col])
    judged = judge_quality(measured, lang_col=mark[lang_col], source_col=mark[source_col], **rules)
    return judged.where("kept").select(*[F.col(m).alias(c) for c, m in mark.items()])
