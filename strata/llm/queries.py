"""Corpus queries: each operator over its whole table, with production parameters.

Every function takes the session and a folder of Parquet tables and returns one row per
input row, with long texts and lists reduced to counts and digests.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (byte_bpe, centroids, decontaminate, language_id, line_dedup, near_dedup,
                        ngram_join, quality_rules, sharding, toxicity, url_filter, whitening)
from strata.llm.texts import stored
from strata.sources.tables import read_input

# Verdicts by host and path start, as an editor keeps them.
CURATED_URLS = {
    ("org", "/"): url_filter.ALLOW,
    ("example.org", "/es/"): url_filter.BLOCK,
    ("example.org", "/en/1"): url_filter.BLOCK,
    ("com", "/fr/"): url_filter.ALLOW,
    ("com", "/de/"): url_filter.BLOCK,
}


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document's text occurs in the benchmark, and from which items."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, read_input(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), "contaminated")


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's expected severity, its grade and whether it is toxic."""
    docs = read_input(spark, sf_dir, "documents")
    model = toxicity.fit_severity(toxicity.labelled_sample(docs, read_input(spark, sf_dir, "labels")))
    return toxicity.grade_toxicity(docs, model, keep=["doc_id"])


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures and whether it passes the quality rules of its language and source."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    judged = quality_rules.judge_quality(quality_rules.measure_texts(docs).drop("text"))
    return judged.select("doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                               "n_repeat_words")],
                         "base_failed", "kept")


def gpt_vocabulary(folder: str | None = None) -> byte_bpe.Vocabulary:
    """The 50k byte-level vocabulary in ``folder``, by default that named by TOKENIZER_DIR."""
    return byte_bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the bytes they decode to."""
    vocabulary = gpt_vocabulary()
    docs = read_input(spark, sf_dir, "documents")
    decoded = byte_bpe.encode_and_decode(docs, vocabulary, keep=["doc_id"])
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A place for every document in 40 shards of near equal bytes, by language and length."""
    docs = read_input(spark, sf_dir, "documents")
    placed = sharding.shard_documents(docs, dims=["lang", "n_chars"], shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_input(spark, sf_dir, "documents")
    model = language_id.fit_languages(language_id.labelled_texts(docs, usable=~held_out))
    found = language_id.identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def texts_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without later copies of runs of lines that hold 50 words or more."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, min_words=50).select("doc_id", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies, linked from a similarity of 0.85, and whether it is the one to keep."""
    return near_dedup.find_near_duplicates(read_input(spark, sf_dir, "documents"), percent=85)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to crawl every page's address, by the curated list or by rules learned from it."""
    judged = url_filter.judge_urls(read_input(spark, sf_dir, "pages").select("page_id", "url"), CURATED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "learned")


def _picked(values: list, kind: str, at: Column) -> Column:
    """The entry at position ``at`` of a short list."""
    return F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), at)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every 64-component embedding's cluster among 40, its squared distance to the centroid, and the clusters' inertia.

    Components count in steps of 1/256. The embeddings with the smallest digests of their ids are the first centroids.
    """
    rows = whitening.usable_vectors(read_input(spark, sf_dir, "embeddings").select("vec_id", "embedding"), "embedding", 64)
    rows = rows.select("vec_id", centroids.whole_numbers("embedding", 256).alias("numbers"))
    digest = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    seeds = [r.numbers for r in rows.orderBy(digest.asc_nulls_last(), "numbers").limit(40).collect()]
    found, final = centroids.cluster_vectors(rows, "numbers", seeds, rounds=5)
    found = stored(found, "clustered-embeddings")
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in final.tolist()]
    return found.select("vec_id", "cluster", "distance",
                        _picked([sums.get(k) for k in range(len(final))], "bigint", F.col("cluster")).alias("cluster_inertia"),
                        F.lit(sum(sums.values())).cast("long").alias("inertia"),
                        _picked(digests, "string", F.col("cluster")).alias("centroid_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's projections on the first eight principal components, with variance 1: a row per component.

    Components count in steps of 1/1024. ``deviation`` is the squared distance from the mean times the squared
    number of embeddings, as a whole number (null beyond 64 bits).
    """
    rows = whitening.usable_vectors(read_input(spark, sf_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    numbers = F.transform(centroids.whole_numbers("embedding", 1024, limit=1 << 40), lambda x: x + 100_000)
    rows = rows.select("vec_id", numbers.alias("x"))
    model = whitening.fit_whitening(rows, "x")
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<decimal(24,0)>")
    offsets = F.zip_with("x", sums, lambda x, s: x.cast("decimal(13,0)") * F.lit(model.count).cast("decimal(11,0)") - s)
    squares = F.aggregate(offsets, F.lit(0).cast("decimal(38,0)"),
                          lambda total, d: F.try_add(total, F.try_multiply(d, d)).cast("decimal(38,0)"))
    rows = rows.withColumn("deviation", squares.try_cast("long"))
    found = stored(whitening.whiten(rows, "x", model, components=8, keep=["vec_id", "deviation"]), "whitened-embeddings")
    covariance = whitening.moments(found, "whitened")[2]
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    each = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                       "whitened", _picked(model.explained.tolist(), "double", F.col("at")).alias("explained"),
                       F.lit(error).alias("identity_error"))


def similar_text_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of texts that share 85% or more of their 4-word runs, directly or over others."""
    return ngram_join.join_similar_texts(read_input(spark, sf_dir, "documents"), words=4, percent=85)
