"""Tests for byte-level BPE, using the pretokenization regex and tiktoken as references."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from mainbank.llm.blocks import TextBlock
from mainbank.llm.bpe import Encoder, decode_documents, encode_documents
from mainbank.llm.pretokenizer import Pretokenizer
from mainbank.llm.recipe import load_production_vocabulary
from mainbank.operators.combine import create_literal_df
from tests.llm.corpus import (
    documents,
    generate_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)

# Pretokenization regex for the production vocabulary.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRETOKENIZER = Pretokenizer.build()


def build_tiktoken_encoding(vocabulary):
    ranks = {
        token: rank
        for rank, token in enumerate(vocabulary.tokens.to_pylist())
        if token is not None
    }
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_production_vocabulary(spark)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text("''  \n\t 　strevmldSé日1½.!😀́", max_size=24), min_size=1, max_size=6
    )
)
def test_pretokenizer_matches_regex(texts):
    pieces = PRETOKENIZER.pieces(TextBlock.of(pa.array(texts)))
    values = [piece.decode() for piece in pieces.values().to_pylist()]
    assert [values[start:end] for start, end in pairwise(pieces.bounds)] == [
        regex.findall(PATTERN, t) for t in texts
    ]


def test_code_point_encoding_matches_tiktoken(vocabulary):
    characters = [
        chr(code_point)
        for code_point in (
            *range(0xD800),
            *range(0xE000, 0x34000),
            *range(0xE0000, 0xE0200),
        )
    ]
    texts = [f"{character}'s" for character in characters]
    actual = (
        Encoder(vocabulary, PRETOKENIZER, 0)(TextBlock.of(pa.array(texts)))
        .field("token_ids")
        .to_pylist()
    )
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    assert [
        hex(ord(text[0])) for text, ids in zip(texts, actual) if ids != encode(text)
    ] == []


@pytest.mark.parametrize("cache_bytes", [0, 1 << 24])
def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary, cache_bytes):
    rng = random.Random(0)
    long_word = "".join(rng.choices("abcdeé", k=30_000))
    texts = [
        long_word,
        " " * 999 + "x",
        "<|endoftext|> we'll \x1c\x1f x",
        generate_prose(1, 200_000),
    ]
    rows = [*generate_edge_case_docs(), *enumerate(texts, 1000)]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary, cache_bytes
    )
    actual = decode_documents(encoded_df, vocabulary).collect()
    reference = build_tiktoken_encoding(vocabulary)
    assert len(actual) == len(rows)
    for row in actual:
        text_bytes = (row.text or "").encode()
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert (row.decoded, row.encoded) == (text_bytes, "clash")
        tokens = [
            text_bytes[start:end]
            for start, end in pairwise([*row.token_offsets, len(text_bytes)])
        ]
        assert tokens == reference.decode_tokens_bytes(row.token_ids)


def test_decode_returns_null_for_unknown_ids_and_skips_null_ids(spark, vocabulary):
    (token_id,) = build_tiktoken_encoding(vocabulary).encode_ordinary("a")
    rows = enumerate(
        [[token_id, token_id], None, [], [token_id, None], [token_id, -1], [10**6]]
    )
    decoded_df = decode_documents(
        create_literal_df(spark, rows, {"at": "int", "token_ids": "array<int>"}),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.orderBy("at").collect()] == [
        b"aa",
        b"",
        b"",
        b"a",
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
