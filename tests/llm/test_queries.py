"""Tests for query schemas and results on the sample corpus, using SQL or pure-Python references."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from mainbank.definitions import get_statement_sql
from mainbank.llm import queries
from mainbank.llm.recipe import load_production_vocabulary
from mainbank.llm.tables import read_table
from mainbank.sources import SchemaError
from tests.llm import (
    test_bpe,
    test_quality_rules,
    test_secret_scan,
    test_simhash,
    test_suffix_dedup,
)
from tests.llm.corpus import sort_rows, sha256
from tests.support import get_test_data_dir

COLUMNS = {
    "source_mixing": "doc_id:bigint,source:string,lang:string,topic:string,n_tokens:bigint,probability:double,"
    "sampled:boolean",
    "suffix_array_dedup": "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    "quality_rules": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,quality_probability:double",
    "chat_formatting": "conv_id:bigint,n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,"
    "formatted_chars:bigint",
    "byte_bpe": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "secret_scan": "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    "substring_dedup": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "simhash_dedup": "doc_id:bigint,fingerprint:string,component_id:bigint",
    "quality_classifier": "doc_id:bigint,expected_grade:double,tail_probability:double,kept:boolean",
    "exact_dedup": "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
}


@pytest.fixture(scope="module")
def corpus(spark):
    return [
        tuple(row)
        for row in read_table(spark, get_test_data_dir("sf0.01"), "documents")[
            "doc_id", "text"
        ].collect()
    ]


def collect_query_rows(spark, query_name):
    result_df = getattr(queries, query_name)(spark, get_test_data_dir("sf0.01"))
    assert result_df.schema.simpleString() == f"struct<{COLUMNS[query_name]}>"
    return sort_rows(result_df.collect())


@pytest.mark.parametrize("name", ["chat_formatting", "substring_dedup", "exact_dedup"])
def test_query_matches_reference_sql(spark, name):
    with duckdb.connect() as conn:
        for table in ("documents", "conversations"):
            conn.read_parquet(
                f"{get_test_data_dir('sf0.01')}/{table}.parquet"
            ).create_view(table)
        assert collect_query_rows(spark, name) == sort_rows(
            conn.sql(get_statement_sql(name)).fetchall()
        )


@pytest.mark.parametrize("name", ["source_mixing", "quality_classifier"])
def test_query_returns_keep_flag_for_every_document(spark, corpus, name):
    rows = collect_query_rows(spark, name)
    assert sorted(row[0] for row in rows) == sorted(dict(corpus))
    assert 0.3 < np.mean([row[-1] for row in rows]) < 0.9


def test_suffix_array_dedup_matches_brute_force(spark, corpus):
    expected = test_suffix_dedup.brute_force(corpus, 200)
    assert collect_query_rows(spark, "suffix_array_dedup") == sort_rows(
        (*row[:3], len(row[3]), sha256(row[4])) for row in expected
    )


def test_quality_rules_base_stats_match_brute_force(spark, corpus):
    assert sort_rows(
        row[:7] for row in collect_query_rows(spark, "quality_rules")
    ) == test_quality_rules.compute_expected(corpus)


def test_byte_bpe_matches_tiktoken(spark, corpus):
    encode = test_bpe.build_tiktoken_encoding(
        load_production_vocabulary(spark)
    ).encode_ordinary
    encoded = [(doc_id, np.array(encode(text), "<u4"), text) for doc_id, text in corpus]
    expected = [
        (doc_id, len(ids), sha256(ids.tobytes()), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_query_rows(spark, "byte_bpe") == sort_rows(expected)


def test_secret_scan_matches_reference_patterns(spark, corpus):
    def summarize_spans(spans):
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in test_secret_scan.SECRET_PATTERNS
        )
        return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))

    expected = [
        (doc_id, *summarize_spans(test_secret_scan.find_expected_spans(text)))
        for doc_id, text in corpus
    ]
    assert sort_rows(
        row[:5] for row in collect_query_rows(spark, "secret_scan")
    ) == sort_rows(expected)


def test_simhash_dedup_matches_brute_force(spark, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in test_simhash.brute_force(corpus)
    ]
    assert collect_query_rows(spark, "simhash_dedup") == sort_rows(expected)


def test_missing_required_column_raises_schema_error(spark, tmp_path):
    spark.range(1).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(SchemaError, match="documents lacks text"):
        queries.exact_dedup(spark, str(tmp_path))
