"""Tests for secret scanning. All keys and passwords in this file are fake."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from mainbank.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    run_randomness_tests,
    two_sided_normal_tail,
)
from mainbank.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    sort_rows,
    generate_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
ALPHABETS = {encoding.name: encoding.alphabet for encoding in ENCODINGS}


def find_expected_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, min_length)) in enumerate(SECRET_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def keys(encoding, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(count)]


def evaluate_randomness(spark, values):
    return (
        documents(spark, enumerate(values))
        .select(run_randomness_tests(col("text")).alias("r"))
        .select("r.*")
        .collect()
    )


def test_known_patterns_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "toKen",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "😀é",
        "AKIA",
        "Z9" * 8,
        "0a" * 6,
        "x.",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts += [
        f"{generate_prose(1, 150_000)} secret='abcdef'",
        "f" * 100_000,
        "token=12345 token=123456",
        "token=abcdef " * 3000,
    ]
    rows = [*generate_edge_case_docs(), *enumerate(texts, 1000)]
    scanned_df = scan_secrets(with_conflicting_columns(documents(spark, rows)))
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "random"])
        for row in scanned_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_expected_spans(text)) for doc_id, text in rows
    )
    assert_no_python_udfs(scanned_df)


def test_detects_random_keys_without_pattern_and_ignores_long_identifiers(spark):
    secrets = [
        *keys("base64", 40, 40),
        *keys("base62", 24, 40),
        *keys("base32", 32, 40),
        *keys("hex_upper", 64, 40),
    ]
    non_secrets = [
        "internationalization_settings",
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "usr/share/documents/annual-report",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "-" * 40,
        "xY7" * 12,
        *(
            generate_prose(seed, 8).replace(" ", "_").encode("ascii", "ignore").decode()
            for seed in range(100)
        ),
    ]
    rows = [
        (doc_id, f"é {value} end") for doc_id, value in enumerate(secrets + non_secrets)
    ]
    spans_by_id = {
        row.doc_id: row.spans
        for row in scan_secrets(documents(spark, rows)).collect()
        if row.spans
    }
    assert set(spans_by_id) <= set(range(len(secrets))) and len(
        spans_by_id
    ) >= 0.95 * len(secrets)
    assert all(
        [span[:3] for span in spans] == [("random", 2, 2 + len(secrets[doc_id]))]
        for doc_id, spans in spans_by_id.items()
    )


def test_random_key_inside_pattern_match_is_reported_once(spark):
    (actual,) = scan_secrets(
        documents(spark, [(1, f"token: {keys('base62', 30, 1)[0]}")])
    ).collect()
    assert [span[:3] for span in actual.spans] == [("assign", 0, 37)]


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    text = f"😀 API_KEY = '{'0a' * 12}' password=12345 token:123456"
    (actual,) = scan_secrets(documents(spark, [(1, text)])).collect()
    assert [span[:3] for span in actual.spans] == [
        ("assign", 2, 37),
        ("hex", 13, 37),
        ("assign", 54, 66),
    ]


@pytest.mark.parametrize(
    ("encoding", "length"), [("hex", 32), ("base36", 24), ("base64", 200)]
)
def test_random_string_rejection_rate_is_consistent_with_significance_level(
    spark, encoding, length
):
    results = evaluate_randomness(spark, keys(encoding, length, 1000))
    assert sum(row.encoding == encoding for row in results) > 950
    assert sum(row.p_value < 0.05 for row in results) < 75


@pytest.mark.parametrize(
    ("value", "test"),
    [
        ("a1" * 10 + "1a" * 10, "symbol_uniformity"),
        ("7305819264" "QWZXKDMBTA" "jqzkwmxbta", "runs"),
        ("00112233445566778899aabbccddeeff", "serial_correlation"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, value, test):
    assert evaluate_randomness(spark, [value])[0][test] < 1e-4


def test_tail_probabilities_match_reference_values(spark):
    tail_probabilities = two_sided_normal_tail(lit(-1.5)), chi_squared_tail(
        lit(24.996), lit(15)
    )
    assert spark.range(1).select(*tail_probabilities).first() == pytest.approx(
        (math.erfc(1.5 / math.sqrt(2)), 0.05), abs=5e-4
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
