"""Tests for exact deduplication against a brute-force comparison of full texts."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from mainbank.llm.exact_dedup import ChunkingConfig, find_exact_duplicates
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    sort_rows,
    generate_edge_case_docs,
    generate_prose,
    sha256,
    with_conflicting_columns,
    words,
)


def compute_expected(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        ids_by_text["".join(words(text))].append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text))
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    )


def run_exact_dedup(docs_df, **kwargs):
    return sort_rows(
        find_exact_duplicates(docs_df, **kwargs).drop("row_hash").collect()
    )


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(8, 3, 40),
        ChunkingConfig(64, 4, 200, hash_bits=1),
    ],
)
def test_edge_cases_match_brute_force_despite_hash_collisions(spark, chunking):
    texts = ["ab", "a b", "b a", "a b", "é b", "éb ", "\v\f\r"]
    rows = [*generate_edge_case_docs(), *enumerate(texts, 1000)]
    assert run_exact_dedup(
        with_conflicting_columns(documents(spark, rows)), chunking=chunking
    ) == compute_expected(rows)


def test_handles_long_texts_and_skewed_duplicate_group(spark, many_tasks):
    long_text = generate_prose(1, 200_000)
    rows = [
        (doc_id, generate_prose(doc_id % 3 and doc_id, 30) + " " * (doc_id % 5))
        for doc_id in range(900)
    ]
    rows += [
        (1000, long_text),
        (1001, long_text.replace(" ", "  ")),
        (1002, f"{long_text[:700_000]}!{long_text[700_001:]}"),
    ]
    assert run_exact_dedup(documents(spark, rows)) == compute_expected(rows)


def test_chunks_cover_text_and_realign_after_insertion(spark):
    text = generate_prose(1, 5000)
    chunking = ChunkingConfig(64, 7, 1000)
    docs_df = documents(spark, [(1, text), (2, f"A few more bytes. {text}")])
    chunks = dict(
        docs_df.select("doc_id", chunking.cut(col("text").cast("binary"))).collect()
    )
    assert b"".join(chunks[1]) == text.encode()
    assert all(64 <= len(chunk) <= 1000 for chunk in chunks[1][:-1])
    assert (
        len(set(chunks[1]) - set(chunks[2])) <= 3 and len(chunks[1]) > len(text) / 1000
    )


def test_empty_input_returns_no_rows(spark):
    result_df = find_exact_duplicates(documents(spark, []))
    assert result_df.collect() == []
    assert_no_python_udfs(result_df)
