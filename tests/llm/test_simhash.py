"""Tests for SimHash fingerprints and near-duplicate clusters against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from mainbank.llm.covering import contract_edges, link_near_fingerprints
from mainbank.llm.simhash import find_near_duplicates
from mainbank.operators.combine import create_literal_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
    words,
)


def fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        b" ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def cluster_by_hamming_distance(fingerprints, max_distance):
    return find_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def brute_force(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = cluster_by_hamming_distance({fp for _, fp in doc_fingerprints}, 4)
    return sort_rows(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_id is not None and other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


def assert_links_match_all_pairs(spark, fingerprints, max_distance, **kwargs):
    signed_fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = create_literal_df(
        spark, [(fp,) for fp in signed_fingerprints], {"fingerprint": "bigint"}
    )
    edges = link_near_fingerprints(fingerprints_df, max_distance, **kwargs).collect()
    assert set(find_components(signed_fingerprints, edges).values()) == set(
        cluster_by_hamming_distance(signed_fingerprints, max_distance).values()
    )


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    text = generate_prose(7, 3000)
    texts = [
        text,
        text.upper(),
        f"{text} more",
        text[40:],
        "A b",
        "a B",
        "É",
        "é",
        generate_prose(1, 200_000),
    ]
    rows = [*generate_edge_case_docs(), *enumerate(texts, 1000)]
    actual = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == brute_force(rows)
    assert {row.doc_id: row.kept for row in actual if row.component_id == 1000} == {
        1000: True,
        1002: False,
        1003: False,
    }


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5])
def test_links_pairs_at_but_not_beyond_max_hamming_distance(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = []
    for _ in range(400):
        flipped_bits = rng.sample(
            rng.choice([range(64), range(32), range(32, 64)]),
            max_distance + rng.randint(0, 1),
        )
        fingerprints += [
            fp := rng.getrandbits(64),
            fp ^ sum(1 << bit for bit in flipped_bits),
        ]
    assert_links_match_all_pairs(spark, fingerprints, max_distance)


def test_tiling_skewed_bucket_preserves_connected_components(spark, many_tasks):
    rng = random.Random(0)
    fingerprints = [
        rng.getrandbits(26) << 32 | 0xC0FFEE ^ 1 << rng.randrange(3) for _ in range(500)
    ]
    assert_links_match_all_pairs(spark, fingerprints, 4, tile=64)


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_edge_contraction_preserves_connected_components(spark, links_per_task):
    rng, nodes = random.Random(0), range(-200, 200)
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(250)]
    contracted_edges = contract_edges(
        create_literal_df(spark, edges, {"one": "bigint", "other": "bigint"}),
        links_per_task,
    ).collect()
    assert find_components(nodes, contracted_edges) == find_components(
        nodes, edges
    ) and len(contracted_edges) <= len(edges)


def test_handles_skewed_duplicate_group(spark, many_tasks):
    rows = [
        (doc_id, generate_prose(doc_id % 3 and doc_id, 30)) for doc_id in range(900)
    ]
    duplicates_df = (
        find_near_duplicates(documents(spark, rows))
        .filter("group_size > 1")
        .select("doc_id", "component_id", "group_size")
    )
    assert sorted(duplicates_df.collect()) == [
        (doc_id, 0, 300) for doc_id in range(0, 900, 3)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, " ")]])
def test_handles_empty_input_and_null_or_blank_text(spark, rows):
    result_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert sort_rows(result_df.collect()) == brute_force(rows)
