"""Ids against the tiktoken library, and the way back."""

import random

import numpy as np
import pytest
import tiktoken

from strata.llm.byte_bpe import PATTERN, Encoder, decode_texts, encode_and_decode, encode_texts
from strata.llm.queries import gpt_vocabulary
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def vocabulary():
    return gpt_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def packed(library, text):
    return np.array(library.encode_ordinary(text or ""), "<u4").tobytes()


def test_random_pieces_match_the_library(vocabulary, library):
    rng = random.Random(3)
    texts = ["".join(rng.choice(letters) for _ in range(n)) for letters in ("aab", "etaoinshr", "aé日😀 \n1'sd", "<|endoftext|>", "hHaA-=_ ")
             for n in (1, 5, 63, 64, 65, 300) for _ in range(20)]
    texts += ["a" * 70_000, "haha" * 999, " \n \n\n  x", "it's we'LL 'd"]
    assert Encoder(vocabulary).encode(texts) == [packed(library, t) for t in texts]


def test_odd_rows_and_round_trip(vocabulary, library, odd_docs, no_docs):
    texts = dict(ODD_TEXTS)
    decoded = decode_texts(encode_texts(odd_docs, vocabulary), vocabulary)
    assert decoded.columns == [*odd_docs.columns, "token_ids", "decoded"]
    for r in decoded.collect():
        assert bytes(r.token_ids) == packed(library, texts[r.doc_id])
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
    assert sorted(map(str, encode_and_decode(odd_docs, vocabulary).collect())) == sorted(map(str, decoded.collect()))
    assert decode_texts(encode_texts(no_docs, vocabulary), vocabulary).count() == 0
