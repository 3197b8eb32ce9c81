"""Tests for the ordinal quality classifier: parameter recovery, held-out accuracy and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from mainbank.llm import quality_classifier
from mainbank.llm.ordinal import SparseRows, fit_ordinal
from mainbank.llm.quality_classifier import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_model,
    grade_documents,
    ratings_from_labels,
)
from mainbank.llm.tables import read_table
from mainbank.operators.combine import create_literal_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_junk_text,
    generate_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_test_data_dir


def make_ratings(spark, rows):
    return create_literal_df(spark, rows, {"doc_id": "bigint", "grade": "int"})


def generate_text_for_grade(seed, grade):
    # The insults are made up for the test.
    insults = " ".join(
        random.Random(seed).choices(["grubnok", "vilesnot", "skarg"], k=4)
    )
    return {
        JUNK: generate_junk_text(seed, 80),
        TOXIC: f"{generate_prose(seed, 80)} {insults}",
        CLEAN: generate_prose(seed, 80),
    }[grade]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text_for_grade(doc_id, doc_id % 3))
            for doc_id in range(2000, 2300)
        ]
        + generate_edge_case_docs(),
    )
    ratings = [(doc_id, doc_id % 3) for doc_id in range(2000, 2300)] + [
        (None, 0),
        (900, None),
        (2000, 2),
        (5000, 1),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(make_ratings(spark, ratings)),
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -2, 0]
    thresholds = [-1, 0.5, 2]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    sparse_features = SparseRows(
        np.tile(np.arange(3), 20_000), features.ravel(), np.arange(20_001) * 3
    )
    fitted = fit_ordinal(sparse_features, 10 * grades, np.full(3, 10.0))
    assert fitted.grades == (0, 10, 20, 30)
    assert (*fitted.weights, *fitted.thresholds) == pytest.approx(
        (*weights, *thresholds), abs=0.08
    )


def test_predicts_grades_for_unseen_documents(spark, model):
    docs_df = documents(
        spark,
        [(doc_id, generate_text_for_grade(doc_id, doc_id % 3)) for doc_id in range(90)],
    )
    for row in grade_documents(docs_df, model).collect():
        assert (round(row.expected_grade), row.kept) == (
            row.doc_id % 3,
            row.doc_id % 3 == CLEAN,
        )
    assert all(
        row.kept == (row.doc_id % 3 != TOXIC)
        for row in grade_documents(docs_df, model, JUNK).collect()
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    docs_df = read_table(spark, get_test_data_dir("sf0.1"), "documents")
    ratings_df = ratings_from_labels(
        read_table(spark, get_test_data_dir("sf0.1"), "labels")
    )
    held_out_df = docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id")
    graded_df = grade_documents(
        held_out_df, fit_quality_model(docs_df, ratings_df.filter("doc_id % 4 != 0"))
    )
    keep_rates = dict(
        graded_df.selectExpr("grade", "int(kept) AS kept")
        .groupBy("grade")
        .avg("kept")
        .collect()
    )
    assert (
        keep_rates[CLEAN] > 0.98 and keep_rates[JUNK] < 0.02 and keep_rates[TOXIC] < 0.1
    ), keep_rates


def test_scores_all_edge_cases_using_only_text(spark, model):
    rows = [*generate_edge_case_docs(), (1000, generate_prose(1, 200_000))]
    actual = grade_documents(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(rows)
    assert all(
        0 <= row.tail_probability <= row.expected_grade / 2 <= 1 and row.doc == "clash"
        for row in actual
    )
    assert len({(row.text or "", row.quality_score) for row in actual}) == len(
        {text or "" for _, text in rows}
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "fit_ordinal",
        lambda features, grades, _: (len(grades), len(features.values)),
    )
    docs_df = documents(spark, [(i % 50, generate_prose(i, 30)) for i in range(200)])
    ratings_df = make_ratings(spark, [(doc_id, doc_id % 3) for doc_id in range(50)])
    assert fit_quality_model(docs_df, ratings_df, max_examples=20)[0] == 20
    assert (
        800 < fit_quality_model(docs_df, ratings_df, max_feature_values=1000)[1] <= 1000
    )


@pytest.mark.parametrize(
    ("rows", "rated"),
    [([], []), ([(1, None)], []), ([(1, "a"), (2, "")], [(1, 0), (2, 0)])],
)
def test_keeps_all_documents_when_trained_on_fewer_than_two_grades(spark, rows, rated):
    docs_df = documents(spark, rows)
    graded_df = grade_documents(
        docs_df, fit_quality_model(docs_df, make_ratings(spark, rated))
    ).select("expected_grade", "kept")
    assert graded_df.collect() == [(None, True)] * len(rows)


def test_maps_label_flags_to_grades(spark):
    flags = [(1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 1, None), (5, None, 0)]
    labels_df = create_literal_df(
        spark, flags, {"doc_id": "bigint", "quality": "int", "toxic": "int"}
    )
    assert dict(ratings_from_labels(labels_df).collect()) == {
        1: JUNK,
        2: TOXIC,
        3: CLEAN,
        4: CLEAN,
        5: None,
    }
