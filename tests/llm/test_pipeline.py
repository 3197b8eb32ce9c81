"""Per-stage tests on edge cases and end-to-end pipeline tests on the sample corpus."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from mainbank.llm import stages
from mainbank.llm.tables import read_table
from tests.llm import test_exact_dedup, test_simhash
from tests.llm.corpus import (
    documents,
    generate_edge_case_docs,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_test_data_dir

STAGES = dict(corpus_pipeline.STAGES)


def make_full_documents(spark, rows):
    metadata_cols = {
        "lang": lit(None).cast("string"),
        "source": (col("doc_id") % 2).cast("string"),
    }
    extra_cols = {
        name: lit("clash")
        for name in ("original", "sampled", "margin_0", "decoded", "a.b", "a`b")
    }
    return with_conflicting_columns(documents(spark, rows)).withColumns(
        metadata_cols | extra_cols
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stage_returns_unmodified_subset_of_input(spark, name):
    docs_df = make_full_documents(
        spark, [*generate_edge_case_docs(), (1000, generate_prose(1, 100_000))]
    )
    filtered_df = STAGES[name](spark, docs_df, get_test_data_dir("sf0.001"))
    assert filtered_df.dtypes == docs_df.dtypes
    row_counts = Counter(filtered_df.collect())
    assert row_counts and row_counts <= Counter(docs_df.collect())
    if "dedup" in name:
        assert Counter(
            row.doc_id for row in row_counts.elements() if row.doc_id in (900, 901)
        ) == {900: 1, 901: 2}


def test_tokenize_stage_encodes_all_edge_cases(spark):
    rows = [*generate_edge_case_docs(), (1000, generate_prose(1, 100_000))]
    actual = stages.tokenize(
        spark, make_full_documents(spark, rows), get_test_data_dir("sf0.001")
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        row.decodes_to_text
        and row.n_tokens == len(row.token_ids)
        and row.decoded == "clash"
        for row in actual
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, name):
    assert (
        STAGES[name](
            spark, make_full_documents(spark, []), get_test_data_dir("sf0.001")
        ).collect()
        == []
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(str(marker.parent / marker.read_text()))
        for marker in sorted(tmp_path.glob("*/finished"))
    ]
    raw, filtered, exact_deduped, near_deduped, sampled = (
        dict(df.select("doc_id", "text").collect())
        for df in (read_table(spark, data_dir, "documents"), *stage_outputs[:4])
    )
    assert (
        raw.items()
        > filtered.items()
        > exact_deduped.items()
        > near_deduped.items()
        > sampled.items()
    )
    labels = read_table(spark, data_dir, "labels").collect()
    assert sum(
        (row.doc_id in filtered) == (row.quality == 1 and row.toxic == 0)
        for row in labels
    ) > 0.98 * len(labels)
    assert set(exact_deduped) == {
        row[1] for row in test_exact_dedup.compute_expected(filtered.items())
    }
    assert set(near_deduped) == {
        row[2] for row in test_simhash.brute_force(exact_deduped.items())
    }
    assert dict(
        result_df.select("doc_id", "decodes_to_text").collect()
    ) == dict.fromkeys(sampled, True)


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    calls = []

    def keep_even_ids(spark, docs_df, data_dir):
        calls.append("halve")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_once(spark, docs_df, data_dir):
        calls.append("fail_once")
        return docs_df.withColumn("checked", assert_true(lit(len(calls) > 2)).isNull())

    run_args = (
        spark,
        [("halve", keep_even_ids), ("fail_once", fail_once)],
        get_test_data_dir("sf0.001"),
        str(tmp_path),
    )
    with pytest.raises(Exception, match="is not true"):
        stages.run_stages(*run_args)
    assert stages.run_stages(*run_args).count() == 100
    assert calls == ["halve", "fail_once", "fail_once"]
