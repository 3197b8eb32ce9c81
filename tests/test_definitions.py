"""Tests for each named query against its expected schema and SQL definition, on supplied, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from mainbank.definitions import list_statement_names, get_statement_sql
from mainbank.registry import discover_queries
from tests.awkward import generate_edge_case_rows
from tests.support import assert_same_rows, run_sql, get_test_data_dir, write_tables

QUERIES = discover_queries()
DEFINED_QUERIES = [name for name in QUERIES if name in list_statement_names()]
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def run_and_check_columns(name, spark, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
    return result_df


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "supplied":
        return get_test_data_dir("sf0.01")
    rows_by_table = (
        generate_edge_case_rows(seed=1) if request.param == "awkward" else {}
    )
    return write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently because a single one leaves most cores idle."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        return run_and_check_columns(name, spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_query, name)
        for name in DEFINED_QUERIES
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(name, data_dir, results):
    assert_same_rows(results[name].result(), run_sql(data_dir, get_statement_sql(name)))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in DEFINED_QUERIES]
)
def test_query_without_sql_definition_has_expected_schema(name, spark):
    run_and_check_columns(name, spark, get_test_data_dir("sf0.001"))
