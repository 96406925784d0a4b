"""Helpers shared by the corpus operators: words of a text, batch scoring, stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.session import scratch_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _fold_table(is_word: Callable[[int], bool]) -> bytes:
    """Byte translation: A-Z to lower case, every byte that is in no word to a space.

    Works on UTF-8 directly, since every byte of a non-ASCII character is 0x80 or more.
    """
    return bytes((b + 32 if 0x41 <= b <= 0x5A else b) if is_word(b) else 0x20 for b in range(256))


LETTERS_AND_DIGITS = _fold_table(lambda b: b >= 0x80 or chr(b).isalnum())
NOT_WHITE_SPACE = _fold_table(lambda b: b not in WHITE_SPACE)


def words_of(text: str | None, table: bytes) -> list[bytes]:
    """The folded words of a text in order; none for null."""
    return (text or "").encode().translate(table).split()


def score_texts(docs: DataFrame, text_col: str, added: StructType,
                scorer: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
                keep: Sequence[str] | None = None) -> DataFrame:
    """Add the columns ``added`` that a scorer computes from each Arrow batch of texts.

    ``scorer()`` is called once per task and returns the function that maps an array of
    texts to one array per added column. ``keep`` names the columns of ``docs`` that stay
    (all by default); one whose name an added column has is replaced by it.
    """
    new = {f.name.lower() for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    read = kept if text_col in kept else [*kept, text_col]
    schema = StructType([docs.schema[c] for c in kept] + added.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            columns = [*batch.columns[:len(kept)], *score(batch.column(read.index(text_col)))]
            yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(columns, arrow)], schema=arrow)

    return docs.select(*[docs[c] for c in read]).mapInArrow(run, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared scratch folder and read it back.

    The copy cuts the lineage, is computed once however often it is read, and survives the
    loss of any executor.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
