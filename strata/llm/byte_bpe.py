"""Byte-level BPE: encode texts into token ids and decode ids back, with DuckDB in each task.

A text is split into pieces by a pattern. The pieces that a task has not met yet become
rows of a table, one per byte, with its position. A recursive query joins neighbouring
rows with the merge table and contracts every piece's leftmost pair of the lowest rank, until
no pair can merge. Ids are decoded by joining them with the vocabulary and
concatenating each text's bytes in order.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from strata.llm.texts import score_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
IDS = np.dtype("<u4")
SLICE_CHARS = 1 << 21
KNOWN_PIECES = 600_000
LONG_PIECE = 64

# Each step looks up what every row and its next would merge into. In every piece the leftmost
# pair of the lowest rank merges: its row takes the merged token and the next row goes. A piece
# without pairs to merge is final; only the others go into the next step.
CONTRACT = """
WITH RECURSIVE step(piece, pos, token, final) AS (
    SELECT piece, pos, token, false FROM bytes_of_pieces
    UNION ALL
    (
        WITH pairs AS MATERIALIZED (
            SELECT piece, pos, next_pos, token, merged, merged::BIGINT << 32 | pos AS place
            FROM (
                SELECT piece, pos, token, lead(token) OVER w AS next, lead(pos) OVER w AS next_pos
                FROM step WHERE NOT final WINDOW w AS (PARTITION BY piece ORDER BY pos)
            ) LEFT JOIN merges ON first = token AND second = next
        ), lowest AS (
            SELECT piece, min(place) AS place, arg_min(next_pos, place) AS gone FROM pairs GROUP BY piece
        )
        SELECT piece, pos, CASE WHEN pairs.place = lowest.place THEN merged ELSE token END, lowest.place IS NULL
        FROM pairs JOIN lowest USING (piece)
        WHERE pos IS DISTINCT FROM gone
    )
)
SELECT piece, token FROM step WHERE final ORDER BY piece, pos
"""

# For long pieces, which may repeat one pair thousands of times: all pairs of the lowest rank merge
# in one step, of overlapping ones (as in "aaa") every other, counted from the left.
CONTRACT_LONG = """
WITH RECURSIVE step(piece, pos, token, final) AS (
    SELECT piece, pos, token, false FROM bytes_of_pieces
    UNION ALL
    SELECT piece, pos, CASE WHEN merges THEN lowest ELSE token END, lowest IS NULL
    FROM (
        SELECT *, lag(merges, 1, false) OVER (PARTITION BY piece ORDER BY pos) AS merged_into_previous
        FROM (
            SELECT *, coalesce(merged = lowest, false) AND
                (n - coalesce(max(CASE WHEN merged IS DISTINCT FROM lowest THEN n END)
                    OVER (PARTITION BY piece ORDER BY pos), 0)) % 2 = 1 AS merges
            FROM (
                SELECT p.piece, p.pos, p.token, p.n, m.merged, min(m.merged) OVER (PARTITION BY p.piece) AS lowest
                FROM (
                    SELECT piece, pos, token, row_number() OVER w AS n, lead(token) OVER w AS next
                    FROM step WHERE NOT final WINDOW w AS (PARTITION BY piece ORDER BY pos)
                ) p LEFT JOIN merges m ON m.first = p.token AND m.second = p.next
            )
        )
    )
    WHERE NOT merged_into_previous
)
SELECT piece, token FROM step WHERE final ORDER BY piece, pos
"""

DECODE = """
SELECT text, string_agg(hex, '' ORDER BY pos) AS hex
FROM tokens LEFT JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


class Vocabulary:
    """Token bytes by id, and every pair of tokens that makes a third."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        self.merges = np.array(merges, np.int32).reshape(-1, 3)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.spanned = np.zeros((256, 256), bool)
        for token in ranks:
            for a, b in zip(token, token[1:]):
                self.spanned[a, b] = True

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: a token in base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank)
                        for token, rank in map(bytes.split, filter(bytes.strip, lines))})


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "300MB"})


class Encoder:
    """Encodes texts and remembers the ids of the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.db = _connect()
        merges = pa.table(dict(zip(("first", "second", "merged"), vocabulary.merges.T.copy())))
        self.db.register("given", merges).execute("CREATE TABLE merges AS SELECT * FROM given").unregister("given")

    def learn(self, pieces: list[str], contract: str) -> None:
        """Look up new pieces, or contract them by the given query."""
        raw = [p.encode() for p in pieces]
        whole = [self.vocabulary.ranks.get(b) for b in raw]
        self.known.update((p, IDS.type(r).tobytes()) for p, r in zip(pieces, whole) if r is not None)
        pieces, raw = [p for p, r in zip(pieces, whole) if r is None], [b for b, r in zip(raw, whole) if r is None]
        if not pieces:
            return
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum([len(b) for b in raw])
        # Where no token holds two neighbouring bytes, a piece can be cut and its parts contracted separately.
        cut = np.append(~self.vocabulary.spanned[data[:-1], data[1:]], True)
        cut[ends - 1] = True
        part = np.concatenate([[0], np.cumsum(cut)[:-1]]).astype(np.int32)
        rows = pa.table({"piece": part, "pos": np.arange(len(data), dtype=np.int32),
                         "token": self.vocabulary.byte_ids[data]})
        done = self.db.register("bytes_of_pieces", rows).execute(contract).fetchnumpy()
        self.db.unregister("bytes_of_pieces")
        ids = done["token"].astype(IDS).tobytes()
        last = np.searchsorted(done["piece"], part[ends - 1], "right") * IDS.itemsize
        start = 0
        for piece, end in zip(pieces, last.tolist()):
            self.known[piece] = ids[start:end]
            start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.find(t) if t else [] for t in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known.clear()
            new = set().union(*split)
        self.learn([p for p in new if len(p) <= LONG_PIECE], CONTRACT)
        self.learn([p for p in new if len(p) > LONG_PIECE], CONTRACT_LONG)
        known = self.known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in split]


class Decoder:
    """Decodes ids into bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.db = _connect()
        ranks = vocabulary.ranks
        words = pa.table({"token": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]})
        self.db.register("given", words).execute("CREATE TABLE vocabulary AS SELECT * FROM given").unregister("given")

    def decode(self, texts: list[bytes | None]) -> list[bytes]:
        ids = [np.frombuffer(t or b"", IDS) for t in texts]
        lengths = [len(i) for i in ids]
        tokens = np.concatenate(ids).astype(np.int32)
        rows = pa.table({"text": np.repeat(np.arange(len(texts), dtype=np.int32), lengths),
                         "pos": np.arange(len(tokens), dtype=np.int32), "token": tokens})
        found = self.db.register("tokens", rows).execute(DECODE).fetchall()
        self.db.unregister("tokens")
        out = [b""] * len(texts)
        for text, digits in found:
            out[text] = bytes.fromhex(digits)
        return out


def _by_slices(make: Callable, values: pa.Array) -> pa.Array:
    """Apply ``make`` to lists of texts of about ``SLICE_CHARS`` in all, so that few pieces are held at once."""
    out, part, size = [], [], 0
    for value in values:
        part.append(value.as_py())
        size += len(part[-1] or "")
        if size >= SLICE_CHARS:
            out += make(part)
            part, size = [], 0
    return pa.array(out + (make(part) if part else []), pa.binary())


def _encoding(vocabulary: Vocabulary) -> Callable[[pa.Array], list[pa.Array]]:
    encoder = Encoder(vocabulary)
    return lambda texts: [_by_slices(encoder.encode, texts)]


def _decoding(vocabulary: Vocabulary) -> Callable[[pa.Array], list[pa.Array]]:
    decoder = Decoder(vocabulary)
    return lambda ids: [_by_slices(decoder.decode, ids)]


def _round_trip(vocabulary: Vocabulary) -> Callable[[pa.Array], list[pa.Array]]:
    encode, decode = _encoding(vocabulary), _decoding(vocabulary)

    def run(texts: pa.Array) -> list[pa.Array]:
        ids, = encode(texts)
        return [ids, *decode(ids)]
    return run


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text", ids_col: str = "token_ids",
                 keep: list[str] | None = None) -> DataFrame:
    """Add each text's token ids, packed as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. A null or empty text has no ids. ``keep`` names the
    columns to carry along (all by default); one called ``ids_col`` is replaced.
    """
    added = StructType([StructField(ids_col, BinaryType())])
    return score_texts(docs, text_col, added, partial(_encoding, vocabulary), keep)


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids",
                 bytes_col: str = "decoded",
                 keep: list[str] | None = None) -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes, an unknown id is an error."""
    added = StructType([StructField(bytes_col, BinaryType())])
    return score_texts(encoded, ids_col, added, partial(_decoding, vocabulary), keep)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text", ids_col: str = "token_ids",
                      bytes_col: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Add both the token ids and the bytes they decode to, with one worker process per task."""
    added = StructType([StructField(ids_col, BinaryType()), StructField(bytes_col, BinaryType())])
    return score_texts(docs, text_col, added, partial(_round_trip, vocabulary), keep)
