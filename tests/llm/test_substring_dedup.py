"""Tests for substring deduplication against a brute-force reference that stores every token window."""

from __future__ import annotations

import numpy as np
import pytest

from mainbank.llm import blocks, exchange
from mainbank.llm.sieve import bitmap_filtered_left_join
from mainbank.llm.substring_dedup import remove_repeated_windows, rolling_hashes
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_edge_case_docs,
    generate_prose,
    find_marked_spans,
    with_conflicting_columns,
    words,
)


def compute_expected(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        tokens = words(text)
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed_mask[start : start + window] = [True] * window
            seen.add(ngram)
        kept_text = " ".join(
            token for token, removed in zip(tokens, removed_mask) if not removed
        )
        results[doc_id, text] = (
            doc_id,
            len(tokens),
            sum(removed_mask),
            find_marked_spans(removed_mask),
            kept_text,
        )
    return sort_rows(results[row] for row in rows)


def run_substring_dedup(docs_df, **options):
    result_rows = remove_repeated_windows(docs_df, **options).collect()
    return sort_rows(
        (*row[:3], list(map(tuple, row.removed)), row.kept_text) for row in result_rows
    )


@pytest.mark.parametrize(("window", "passes"), [(20, 2), (7, 1), (9, 3)])
def test_edge_cases_match_brute_force(spark, window, passes):
    rows = generate_edge_case_docs(seed=window)
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert run_substring_dedup(
        docs_df, window=window, passes=passes
    ) == compute_expected(rows, window)


def test_keeps_first_occurrence_and_matches_shorter_than_window(spark):
    shared_tokens = [f"w{i}" for i in range(20)]
    rows = [
        (5, " ".join(["a", *shared_tokens, "b"])),
        (2, "\n".join(shared_tokens)),
        (9, " ".join(shared_tokens[:19])),
    ]
    assert run_substring_dedup(documents(spark, rows)) == [
        (2, 20, 0, [], " ".join(shared_tokens)),
        (5, 22, 20, [(1, 21)], "a b"),
        (9, 19, 0, [], " ".join(shared_tokens[:19])),
    ]


def test_deduplicates_passage_across_texts_with_same_id(spark):
    passage = generate_prose(1, 30)
    actual = run_substring_dedup(
        documents(spark, [(1, f"{passage} a"), (1, f"b {passage}")])
    )
    assert sorted(row[2] for row in actual) == [0, 30]


def test_handles_long_document_and_skewed_passage_in_small_batches(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(exchange, "LOT_BYTES", 40_000)
    passage = generate_prose(1, 55)
    rows = [
        (doc_id, f"{generate_prose(doc_id + 2, 15)} {passage}") for doc_id in range(600)
    ]
    rows.append(
        (600, f"{generate_prose(700, 200_000)} {passage} {generate_prose(700, 48)}")
    )
    assert run_substring_dedup(documents(spark, rows)) == compute_expected(rows, 20)


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(documents(spark, [])) == []


def test_rolling_hash_matches_polynomial_definition():
    symbols = [3, 2**64 - 1, 7, 3, 2**64 - 1, 7]
    base = 2**63 + 5
    expected = [
        sum(symbols[start + offset] * base**offset for offset in range(3)) % 2**64
        for start in range(4)
    ]
    assert rolling_hashes(np.array(symbols, np.uint64), 3, base).tolist() == expected


@pytest.mark.parametrize("bitmap_words", [1, 4, 1000])
def test_bitmap_filtered_join_matches_left_join_for_any_bitmap_size(
    spark, bitmap_words
):
    left_df = spark.range(-300, 300).selectExpr("nullif(id, 0) AS id")
    right_df = spark.range(0, 600, 3).selectExpr("id", "-id")
    result_df = bitmap_filtered_left_join(left_df, right_df, ["id"], bitmap_words)
    assert sort_rows(result_df.collect()) == sort_rows(
        left_df.join(right_df, "id", "left").collect()
    )
