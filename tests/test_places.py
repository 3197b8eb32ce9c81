"""Tests for the monthly close with per-source locations and column mappings."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from mainbank import ScoreTable, Sources, close_mapped_month
from mainbank.cli import main
from mainbank.periods import month_span
from mainbank.sources.schemas import SCORING_SOURCES
from tests.support import JANUARY, get_parquet_mtimes, to_sorted_tuples

RUN_DATE = date(2024, 2, 4)


def build_source_paths(folder):
    return {name: f"{folder}/{name}.parquet" for name in SCORING_SOURCES}


def corrupt_parquet_files(folder):
    # Corrupt the files deliberately so that any attempt to read them fails.
    files = get_parquet_mtimes(folder)
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


@pytest.mark.parametrize(
    "month",
    [
        "trunc(txn_date, 'month')",
        "left(txn_date, 7)",
        "int(date_format(txn_date, 'yMM'))",
    ],
)
def test_partitions_of_other_months_are_pruned(spark, sources, tmp_path, month):
    txn_dates = {1: "2024-01-01", 2: "2024-01-31", 3: "2024-02-01", 4: None}
    txns_df = sources(
        debit_txns=[
            {"txn_id": txn_id, "txn_date": txn_date}
            for txn_id, txn_date in txn_dates.items()
        ]
    )["debit_txns"]
    txns_df.withColumn("mes", expr(month)).write.partitionBy("mes").parquet(
        str(tmp_path / "debit")
    )
    for partition in sorted(tmp_path.glob("debit/mes=*"))[1:]:
        corrupt_parquet_files(partition)
    mapped_sources = Sources.from_places(
        spark,
        {"debit_txns": {"path": f"{tmp_path}/debit", "columns": {"txn_month": "mes"}}},
    )
    january_df = (
        mapped_sources.replacing({})
        .loaded_before(RUN_DATE)
        .dated(month_span(JANUARY))["debit_txns"]
    )
    assert january_df.columns == txns_df.columns
    assert to_sorted_tuples(january_df, "txn_id") == [(1,), (2,)]


def test_cli_close_reads_from_source_map(spark, tables, tmp_path):
    folder = tables(
        holdings=[{"customer_id": 5, "savings": 1}, {"load_date": "2024-02-01"}],
        income=[{"month": None}],
    )
    input_sources = Sources.from_folder(spark, folder)
    holdings_df = (
        input_sources["holdings"]
        .withColumnRenamed("customer_id", "Holder")
        .withColumn("customer_id", lit("other"))
    )
    holdings_df.write.partitionBy("load_date").option(
        "path", f"{tmp_path}/products"
    ).saveAsTable("mapped_products")
    corrupt_parquet_files(f"{tmp_path}/products/load_date=2024-02-01")
    input_sources["income"].write.partitionBy("month").parquet(f"{tmp_path}/estimates")
    (tmp_path / "cards").mkdir()
    source_map_path = tmp_path / "map.json"
    source_map_path.write_text(
        json.dumps(
            build_source_paths(folder)
            | {
                "holdings": {
                    "table": "mapped_products",
                    "columns": {"customer_id": "holder"},
                },
                "income": {"path": f"{tmp_path}/estimates"},
                "credit_txns": {
                    "path": f"{tmp_path}/cards",
                    "columns": {"customer_id": "holder", "txn_month": "mes"},
                },
            }
        )
    )
    main(
        [
            "close",
            "--source-map",
            str(source_map_path),
            "--run-date",
            str(RUN_DATE),
            "--table",
            "mapped_scores",
        ]
    )
    assert to_sorted_tuples(
        spark.table("mapped_scores"), "customer_id", "primacy_score"
    ) == [(5, 10)]


@pytest.mark.parametrize(
    ("source", "setting", "message"),
    [
        ("merchants", None, "no place is given for the source merchants"),
        ("income", "nowhere.estimates", "income: cannot open nowhere.estimates"),
        ("own_debt", "/no/such/folder", "own_debt: cannot open"),
        (
            "accounts",
            {"columns": {"customer_id": "holder"}},
            r"accounts: column customer_id \(stored as holder\)",
        ),
        (
            "accounts",
            {"columns": {"holder": "customer_id"}},
            "accounts: there is no declared column holder",
        ),
        ("holdings", {"tabel": "x"}, "holdings: there is no setting tabel"),
    ],
)
def test_invalid_source_is_reported_before_any_write(
    spark, tables, tmp_path, source, setting, message
):
    source_map = build_source_paths(tables(holdings=[{}]))
    table = ScoreTable.at(spark, str(tmp_path / "scores"))
    path = source_map.pop(source)
    if setting:
        source_map[source] = (
            setting if isinstance(setting, str) else {"path": path, **setting}
        )
    with pytest.raises(ValueError, match=message):
        close_mapped_month(source_map, RUN_DATE, table)
    assert (
        not spark.catalog.tableExists(table.name) and not Path(table.location).exists()
    )
