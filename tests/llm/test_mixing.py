"""Tests for data mixing: raking to target marginal distributions, then sampling."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from mainbank.llm.mixing import Margin, Mixture, mix_documents, rake, vocabulary_topic
from mainbank.operators.combine import create_literal_df
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    sort_rows,
    generate_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
    words,
)


def make_skewed_corpus(spark, n_docs=30_000):
    """Build a corpus where one source holds half the documents and is skewed toward one language."""
    return spark.range(n_docs).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 17)) AS text",
        "if(id % 2 = 0, 'web', if(id % 3 = 0, 'books', 'news')) AS source",
        "if(id % 4 = 0 OR id % 5 < 3, 'en', 'de') AS lang",
        "nullif(id % 7 % 3, 2) AS topic",
    )


def shares(rows, group_col, weight_col):
    token_counts = Counter()
    for row in rows:
        token_counts[row[group_col]] += row.n_tokens * row[weight_col]
    return {
        value: total / token_counts.total() for value, total in token_counts.items()
    }


def test_probabilities_and_sample_match_all_target_margins(spark):
    targets = {
        "source": {"web": 0.3, "books": 0.3, "news": 0.4},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 1 / 3, 1: 1 / 3, None: 1 / 3},
    }
    margins = [
        Margin("source", targets["source"]),
        Margin("lang", {"de": 0.5}),
        Margin("topic", exponent=0),
    ]
    mixed_df = mix_documents(
        make_skewed_corpus(spark), Mixture(margins, token_share=0.25)
    )
    rows = mixed_df.collect()
    for column, target in targets.items():
        assert shares(rows, column, "probability") == pytest.approx(target, abs=1e-3)
        assert shares(rows, column, "sampled") == pytest.approx(target, abs=0.02)
    assert sum(row.n_tokens * row.probability for row in rows) == pytest.approx(
        sum(row.n_tokens for row in rows) / 4
    )
    assert_no_python_udfs(mixed_df)


@pytest.mark.parametrize("cells_in_one_task", [1000, 0])
def test_single_task_and_distributed_raking_match_reference(spark, cells_in_one_task):
    token_counts = np.array([[900, 50, 50], [100, 300, 200]])
    weights = np.full(token_counts.shape, 0.05)
    for _ in range(2):
        weights *= 80 / 3 / (weights * token_counts).sum(axis=0)
        weights *= 80 / 2 / (weights * token_counts).sum(axis=1, keepdims=True)

    rows = [
        (f"={row}", f"={column}", int(token_counts[row, column]))
        for row, column in product(range(2), range(3))
    ]
    cells_df = create_literal_df(
        spark, rows, {"margin_0": "string", "margin_1": "string", "tokens": "bigint"}
    )
    mixture = Mixture(
        [Margin("a", exponent=0), Margin("b", exponent=0)],
        token_share=0.05,
        max_sweeps=2,
    )
    raked_cells = sorted(
        rake(cells_df, replace(mixture, cells_in_one_task=cells_in_one_task)).collect()
    )
    assert [cell.probability for cell in raked_cells] == pytest.approx(weights.ravel())


def test_fully_samples_undersized_source_and_excludes_zero_share_source(spark, caplog):
    margin = Margin("source", {"books": 0.7, "web": 0.2, "news": 0, "absent": 0.1})
    rows = mix_documents(make_skewed_corpus(spark, 600), Mixture([margin])).collect()
    assert {(row.source, row.sampled) for row in rows if row.source != "web"} == {
        ("books", True),
        ("news", False),
    }
    assert "not all met" in caplog.text


def test_edge_cases_are_counted_and_sampling_is_independent_of_partitioning(spark):
    rows = [*generate_edge_case_docs(), (1000, generate_prose(1, 200_000))]

    def run_mixing(n_partitions):
        docs_df = with_conflicting_columns(
            documents(spark, rows, n_partitions)
        ).withColumn("source", col("doc_id") % 2)
        return mix_documents(docs_df, Mixture([Margin("source")])).collect()

    actual = run_mixing(1)
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.row) for row in actual
    ) == sort_rows((doc_id, len(words(text)) + 1, "clash") for doc_id, text in rows)
    assert [row.probability for row in actual] == pytest.approx([0.5] * len(rows))
    sampling_decisions = {(row.doc_id, row.text, row.sampled) for row in actual}
    assert sampling_decisions == {
        (row.doc_id, row.text, row.sampled) for row in run_mixing(5)
    } and len(sampling_decisions) == len(set(rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(
            make_skewed_corpus(spark, 0), Mixture([Margin("source")])
        ).collect()
        == []
    )


def test_vocabulary_topic_depends_only_on_long_words(spark):
    rows = [
        (1, "the photosynthesis of chloroplasts"),
        (2, "chloroplasts do photosynthesis"),
        (3, "a b"),
        (4, None),
    ]
    topics = dict(
        documents(spark, rows).select("doc_id", vocabulary_topic(col("text"))).collect()
    )
    assert (
        topics[1] == topics[2]
        and topics[1].startswith("topic_")
        and topics[3] is topics[4] is None
    )


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError, match="more than 1"):
        Margin("source", {"web": 0.7, "books": 0.7})
