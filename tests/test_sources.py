"""Tests for source loading, schema validation and the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mainbank import SchemaError, Sources
from mainbank.registry import discover_queries
from mainbank.workspace import materialize, new_scratch_path, get_checkpoint_dir
from tests.support import JANUARY, to_sorted_tuples


def test_schema_validation_reports_every_missing_or_incompatible_column(spark, tables):
    data_dir = tables()
    pq.write_table(
        pa.table({"customer_id": ["1"], "income": [1.5]}), f"{data_dir}/income.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="income: .*customer_id is string.*month is missing.*income is double",
    ):
        Sources.from_checked_folder(spark, data_dir)


@pytest.mark.parametrize(
    "name", ["primacy_score", "debit_spend", "stream_debit_activity_spells"]
)
def test_renamed_column_raises_schema_error_instead_of_reading_nulls(
    spark, tables, name
):
    data_dir = tables(debit_txns=[{}])
    path = f"{data_dir}/debit_txns.parquet"
    pq.write_table(pq.read_table(path).rename_columns({"step": "stage"}), path)
    with pytest.raises(SchemaError, match="debit_txns: column step is missing"):
        discover_queries()[name](spark, data_dir)


def test_streaming_source_accepts_empty_directory(spark, tmp_path):
    (tmp_path / "debit_txns.parquet").mkdir()
    assert "step" in Sources.from_arrivals(spark, str(tmp_path))["debit_txns"].columns


def test_each_source_can_be_read_from_its_own_location(spark, sources, tables):
    sources(merchants=[{"name": "Kiosco"}])["merchants"].createOrReplaceGlobalTempView(
        "shops"
    )
    locations = {
        "merchants": "global_temp.shops",
        "category_map": f"{tables(category_map=[{}])}/category_map.parquet",
    }
    mapped_sources = Sources.from_places(spark, locations)
    assert to_sorted_tuples(mapped_sources["merchants"]) + to_sorted_tuples(
        mapped_sources["category_map"]
    ) == [(1, "Kiosco"), (1, "A")]
    with pytest.raises(ValueError, match="no place is given for the source income"):
        mapped_sources["income"]
    with pytest.raises(ValueError, match="there is no source incomes"):
        Sources.from_places(spark, {"incomes": "global_temp.shops"})


def test_timezone_aware_load_timestamps_match_with_and_without_validation(
    spark, tables
):
    data_dir = tables(debit_txns=[{}])
    arrow_table = pq.read_table(f"{data_dir}/debit_txns.parquet")
    loaded_at_utc = arrow_table["loaded_at"].cast(pa.timestamp("us", "UTC"))
    pq.write_table(
        arrow_table.drop("loaded_at").append_column("loaded_at", loaded_at_utc),
        f"{data_dir}/debit_txns.parquet",
    )
    for load_sources in (Sources.from_folder, Sources.from_checked_folder):
        assert to_sorted_tuples(
            load_sources(spark, data_dir)["debit_txns"]
        ) == to_sorted_tuples(arrow_table)


def test_columns_resolve_in_any_case_and_order_and_are_upcast(spark):
    raw_df = spark.sql(
        "SELECT 7 AS INCOME, 'x' AS extra, DATE '2024-01-01' AS Month, decimal(3) AS customer_id"
    )
    income_df = Sources.from_frames({"income": raw_df})["income"]
    assert income_df.dtypes == [
        ("customer_id", "bigint"),
        ("month", "date"),
        ("income", "decimal(18,2)"),
    ]
    assert to_sorted_tuples(income_df) == [(3, JANUARY, 7)]


def test_sources_can_be_catalog_views(spark, sources):
    sources(merchants=[{"name": "Kiosco"}])["merchants"].createOrReplaceGlobalTempView(
        "merchants"
    )
    assert to_sorted_tuples(
        Sources.from_catalog(spark, "global_temp")["merchants"]
    ) == [(1, "Kiosco")]


def test_load_date_filters_treat_midnight_as_start_of_day(sources):
    txns = [
        {"txn_id": 1, "loaded_at": "2023-12-31 23:59:59.999999"},
        {"txn_id": 2, "loaded_at": "2024-01-01"},
    ]
    unfiltered_sources = sources(debit_txns=txns)
    assert to_sorted_tuples(
        unfiltered_sources.loaded_before(JANUARY)["debit_txns"], "txn_id"
    ) == [(1,)]
    assert to_sorted_tuples(
        unfiltered_sources.loaded_since(JANUARY)["debit_txns"], "txn_id"
    ) == [(2,)]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)


def test_missing_checkpoint_dir_raises_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
