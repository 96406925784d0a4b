"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet and read
again as the next stage's documents. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import encode_and_decode
from strata.llm.decontaminate import drop_contaminated
from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.near_dedup import find_near_duplicates
from strata.llm.quality_rules import keep_good_texts
from strata.llm.queries import gpt_vocabulary
from strata.llm.texts import stored
from strata.sources.tables import read_input


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return keep_good_texts(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of long runs of lines; documents with nothing left go."""
    left = drop_repeated_lines(docs, min_words=50, removed_col="_removed")
    left = left.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, linked from a similarity of 0.8."""
    copies = stored(find_near_duplicates(docs, percent=80).where("NOT kept").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't contain passages of the benchmark."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, and whether they decode to its text again."""
    decoded = encode_and_decode(docs, gpt_vocabulary())
    return decoded.select("doc_id", "lang", "source",
                          (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                          (F.col("decoded") == F.col("text").cast("binary")).alias("intact"))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", delete_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
