"""Tests for suffix-array deduplication against a brute-force reference, and for incremental indexing."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mainbank.llm import blocks, exchange
from mainbank.llm.blocks import TextBlock
from mainbank.llm.suffix_dedup import remove_indexed_repeats, remove_repeated_bytes
from mainbank.llm.suffix_index import SuffixIndex
from mainbank.llm.suffix_sampling import SuffixSampling
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_edge_case_docs,
    generate_prose,
    find_marked_spans,
    with_conflicting_columns,
)
from tests.support import SimulatedCrash, inject_crash_once


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = [False] * len(text)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = [True] * length
        kept_bytes = bytes(
            byte for byte, removed in zip(text, removed_mask) if not removed
        )
        expected.append(
            (
                doc_id,
                len(text),
                sum(removed_mask),
                find_marked_spans(removed_mask),
                kept_bytes,
            )
        )
    return sort_rows(expected)


def collect_results(result_df):
    return sort_rows(
        (*row[:3], list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result_df.collect()
    )


def test_edge_cases_match_brute_force(spark):
    rows = generate_edge_case_docs()
    assert collect_results(
        remove_repeated_bytes(with_conflicting_columns(documents(spark, rows)))
    ) == brute_force(rows, 200)


@pytest.mark.parametrize(("batches", "crowd_limit"), [(1, 10**6), (3, 12), (2, 0)])
def test_binary_alphabet_matches_brute_force_for_any_partitioning(
    spark, batches, crowd_limit
):
    rng = random.Random(batches)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randint(0, 160))))
        for doc_id in range(60)
    ]
    result_df = remove_repeated_bytes(
        documents(spark, rows), SuffixSampling(17, 8), batches, crowd_limit
    )
    assert collect_results(result_df) == brute_force(rows, 17)


def test_match_requires_minimum_length_within_one_document(spark):
    rng = random.Random(0)
    exact, short, split = (rng.randbytes(100).hex() for _ in range(3))
    texts = [
        f"<{exact}>",
        f"[{exact}]",
        f"<{short[1:]}>",
        f"[{short[1:]}]",
        split,
        split[:100],
        split[100:],
    ]
    actual = collect_results(
        remove_repeated_bytes(documents(spark, enumerate(texts), tasks=1), batches=1)
    )
    assert [row[3] for row in actual] == [[(1, 201)], [(1, 201)], [], [], [], [], []]


def test_handles_long_document_and_skewed_passage_in_small_batches(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(exchange, "LOT_BYTES", 20_000)
    passage = generate_prose(1, 55)
    rows = [
        (doc_id, f"{generate_prose(doc_id + 2, 15)} {passage} {doc_id}")
        for doc_id in range(300)
    ]
    rows.append(
        (300, f"{generate_prose(700, 60_000)} {passage} {generate_prose(700, 48)}")
    )
    assert collect_results(
        remove_repeated_bytes(documents(spark, rows), batches=2, crowd_limit=100)
    ) == brute_force(rows, 200)


def test_empty_input_returns_no_rows(spark):
    assert collect_results(remove_repeated_bytes(documents(spark, []), batches=2)) == []


def test_index_merges_equal_rank_levels_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    rows = generate_edge_case_docs(seed=1)
    index_dir = str(tmp_path)
    batches = [documents(spark, rows[i::5]) for i in range(5)]
    index = SuffixIndex(spark, index_dir, shards=5)
    rank_history = []
    for batch_df in batches[:3]:
        index.add(batch_df)
        rank_history.append(index.ranks)
    num_manifests = 1
    num_levels = 2
    num_seed_tables = 3
    assert len(list(tmp_path.iterdir())) == num_manifests + num_levels + num_seed_tables

    inject_crash_once(monkeypatch, SuffixIndex, "_commit", after=False)
    with pytest.raises(SimulatedCrash):
        index.add(batches[3])
    paths_before_restart = set(tmp_path.iterdir())
    index = SuffixIndex(spark, index_dir, shards=5)
    for batch_df in batches[3:]:
        index.add(batch_df)
        rank_history.append(index.ranks)

    assert rank_history == [[0], [1], [1, 0], [2], [2, 0]]
    assert paths_before_restart < set(tmp_path.iterdir())
    assert collect_results(
        remove_indexed_repeats(documents(spark, rows), index)
    ) == brute_force(rows, 200)
    with pytest.raises(ValueError, match="was built with"):
        SuffixIndex(spark, index_dir, shards=6)


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60), max_size=6))
def test_each_window_selects_one_content_defined_anchor(texts):
    sampling = SuffixSampling(12, 8)
    block = TextBlock.of(pa.array(texts, pa.string()))
    anchors = sampling.anchors(block)
    offsets = {}
    num_windows = 0
    for position, first, last in zip(
        anchors.positions, anchors.first_windows, anchors.last_windows
    ):
        for start in range(first, last + 1):
            assert 0 <= position - start <= sampling.reach
            assert (
                offsets.setdefault(
                    block.data[start : start + 12].tobytes(), position - start
                )
                == position - start
            )
            num_windows += 1
    assert num_windows == sum(max(len(text) - 11, 0) for text in texts)
