"""Tests for text statistics against a pure-Python reference, and for the label model on votes of known accuracy."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from mainbank.llm.label_model import fit_label_model
from mainbank.llm.quality_rules import classify_by_rules
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_junk_text,
    generate_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected(rows):
    def compute_stats(text):
        tokens = words(text)
        lines = [line for line in text.split("\n") if words(line)]
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
        n_symbols = sum(map(text.count, "#*$%&|<>"))
        return (
            len(tokens),
            sum(map(len, tokens)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
            base_failed,
        )

    return sort_rows((doc_id, *compute_stats(text or "")) for doc_id, text in rows)


def test_edge_cases_match_brute_force(spark):
    texts = [
        "a b\n\n \n \na b\na b \na b\r\na b",
        "a a a a",
        "a a a",
        "<#> 1$    ",
        generate_prose(1, 200_000),
    ]
    rows = [*generate_edge_case_docs(), *enumerate(texts, 1000)]
    actual = classify_by_rules(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sort_rows(
        [row[name] for name in BASE_COLUMNS] for row in actual
    ) == compute_expected(rows)
    assert not any(row.kept for row in actual if row.base_failed)


@pytest.mark.parametrize("text", [None, "", " \n", "one", "one two"])
def test_handles_single_short_or_empty_document(spark, text):
    actual = (
        classify_by_rules(documents(spark, [(1, text)])).select(*BASE_COLUMNS).collect()
    )
    assert sort_rows(actual) == compute_expected([(1, text)])


def test_tolerates_single_rule_failure_and_rejects_junk(spark):
    rows = [(doc_id, generate_prose(doc_id, 150)) for doc_id in range(150)]
    rows += [(doc_id, generate_junk_text(doc_id, 120)) for doc_id in range(200, 250)]
    rows.append((150, generate_prose(150, 150).replace(".\n", "\n").rstrip(".")))
    results_by_id = {
        row.doc_id: row for row in classify_by_rules(documents(spark, rows)).collect()
    }
    assert results_by_id[150].votes.sentence_ends == -1
    assert not any(row.base_failed for row in results_by_id.values())
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == set(
        range(151)
    )


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.65, 0.6, 0.6]
    true_labels = np.array([1 if rng.random() < 0.7 else -1 for _ in range(20_000)])
    votes = np.array(
        [
            [
                (
                    0
                    if rng.random() < 0.3
                    else label if rng.random() < accuracy else -label
                )
                for accuracy in accuracies
            ]
            for label in true_labels
        ]
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )
    model_preds = model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (true_labels > 0))
        > np.mean(majority_preds == (true_labels > 0)) + 0.03
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_by_rules(documents(spark, [])).collect() == []
