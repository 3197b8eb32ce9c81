"""Tests for history queries and current-state tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from mainbank.definitions import get_statement_sql
from mainbank.history import queries
from mainbank.history.holdings import CurrentHoldings
from mainbank.history.ledger import CurrentLedger
from mainbank.sinks import MergeTable
from tests.support import (
    DECEMBER,
    JANUARY,
    NOVEMBER,
    SimulatedCrash,
    assert_same_rows,
    get_parquet_mtimes,
    run_sql,
    inject_crash_once,
    to_sorted_tuples,
)


def test_null_flags_and_missing_snapshots_emit_no_change_events(spark, tables):
    flags_by_day = {1: 0, 2: None, 3: 1, 4: 2, 9: 0}
    holdings = [
        {"load_date": date(2024, 1, day), "savings": flag}
        for day, flag in flags_by_day.items()
    ]
    assert to_sorted_tuples(
        queries.holdings_change_events(spark, tables(holdings=holdings))
    ) == [
        (1, "savings", date(2024, 1, 3), "opened", date(2024, 1, 1)),
        (1, "savings", date(2024, 1, 9), "closed", date(2024, 1, 4)),
    ]


def test_ownership_interval_ends_when_holder_is_missing_from_snapshot(spark, tables):
    accounts = [
        {"load_date": NOVEMBER},
        {"load_date": DECEMBER, "customer_id": None},
        {"account_no": "01"},
        {},
    ]
    assert set(
        to_sorted_tuples(
            queries.account_ownership_history(spark, tables(accounts=accounts))
        )
    ) == {
        ("1", 1, NOVEMBER, DECEMBER, 1),
        ("1", 1, JANUARY, None, 1),
    }


def test_income_is_forward_filled_for_three_months_including_from_before_range(
    spark, tables
):
    estimates = [
        {"month": "2023-08-01", "income": 5},
        {"month": DECEMBER, "income": 0},
        {"income": 7},
        {"income": 9},
    ]
    result_df = queries.income_carry_forward(
        spark, tables(income=estimates), NOVEMBER, JANUARY
    )
    assert to_sorted_tuples(result_df, "month", "income", "age_months") == [
        (NOVEMBER, 5, 3),
        (JANUARY, 9, 0),
    ]


def test_txns_are_attributed_to_holders_as_of_txn_date(spark, tables):
    data_dir = tables(
        accounts=[
            {"load_date": "2023-11-10"},
            {"customer_id": 2},
            {"customer_id": 2},
            {"customer_id": 3},
        ],
        account_txns=[
            {"txn_date": day} for day in ("2023-11-09", "2023-12-31", "2024-01-01")
        ],
    )
    assert to_sorted_tuples(
        queries.account_activity_as_of(spark, data_dir),
        "customer_id",
        "month",
        "txn_count",
    ) == [
        (None, NOVEMBER, 1),
        (1, DECEMBER, 1),
        (2, JANUARY, 1),
        (3, JANUARY, 1),
    ]


def test_as_of_join_handles_ownership_changes_and_snapshot_gaps(spark, tables):
    holders_by_load_date = {
        "2023-10-10": [1],
        "2023-10-20": [1, 2, 2],
        "2023-11-01": [None],
        "2023-11-15": [2],
        "2023-11-16": [],
        "2023-12-31": [1, 2],
        "2024-01-05": [1],
        "9999-12-31": [3],
        None: [4],
    }
    accounts = [
        {"load_date": day, "customer_id": holder}
        for day, holders in holders_by_load_date.items()
        for holder in holders
    ]
    accounts += [
        {"account_no": " 02", "customer_id": 5, "load_date": day}
        for day in holders_by_load_date
    ]
    accounts += [
        {"account_no": account_no, "customer_id": 6, "load_date": NOVEMBER}
        for account_no in (None, "S/N")
    ]
    txn_dates = [
        None,
        *(date(2023, 9, 28) + timedelta(offset) for offset in range(140)),
    ]
    txns = [
        {
            "txn_id": 1,
            "account_no": account_no,
            "txn_date": day,
            "amount": None if account_no == "2" else 10,
        }
        for account_no in ("1", "001", "2", "3", "S/N", None)
        for day in txn_dates
    ]
    for account_rows in (accounts, []):
        data_dir = tables(accounts=account_rows, account_txns=txns)
        result_df = queries.account_activity_as_of(spark, data_dir)
        assert_same_rows(
            result_df, run_sql(data_dir, get_statement_sql("account_activity_as_of"))
        )


def test_extra_txns_in_same_snapshot_interval_do_not_increase_shuffled_rows(
    spark, tables, shuffled_rows
):
    accounts = [
        {"account_no": str(n), "load_date": day}
        for n in range(50)
        for day in (DECEMBER, JANUARY)
    ]

    def count_shuffled_rows(day_offsets):
        txns = [
            {"account_no": str(n), "txn_date": JANUARY + timedelta(offset)}
            for n in range(50)
            for offset in day_offsets
        ]
        return shuffled_rows(
            queries.account_activity_as_of(
                spark, tables(accounts=accounts, account_txns=txns)
            )
        )

    assert count_shuffled_rows(range(31)) == count_shuffled_rows([0]) > 0


def test_unchanged_snapshots_add_no_per_account_lookup_rows(
    spark, tables, shuffled_rows
):
    def count_shuffled_rows(num_snapshots):
        load_dates = [NOVEMBER + timedelta(offset) for offset in range(num_snapshots)]
        accounts = [
            {"account_no": str(n), "load_date": day}
            for n in range(200)
            for day in load_dates
        ]
        return shuffled_rows(
            queries.account_activity_as_of(
                spark, tables(accounts=accounts, account_txns=[{}])
            )
        )

    assert count_shuffled_rows(20) - count_shuffled_rows(1) < 200


def test_stale_or_replayed_snapshot_does_not_overwrite_newer_data(
    spark, sources, tmp_path
):
    newer_batch = [{"load_date": JANUARY, "savings": None}]
    older_batch = [
        {"load_date": DECEMBER, "savings": 1},
        {"load_date": DECEMBER, "customer_id": 2},
    ]
    current_holdings = CurrentHoldings(spark, str(tmp_path / "current"))
    for batch in (newer_batch, older_batch, older_batch):
        current_holdings.merge(sources(holdings=batch)["holdings"])
    assert to_sorted_tuples(
        current_holdings.read(),
        "customer_id",
        "first_seen",
        "last_seen",
        "savings",
        "is_current",
    ) == [
        (1, DECEMBER, JANUARY, None, True),
        (2, DECEMBER, DECEMBER, 0, False),
    ]


def test_upsert_moves_corrections_across_partitions_and_recovers_from_crash(
    spark, sources, tmp_path, monkeypatch
):
    def make_batch(*rows):
        return sources(credit_txns=rows)["credit_txns"]

    path = str(tmp_path / "ledger")
    ledger = CurrentLedger(spark, path, "credit_txns")
    unchanged_row = {"txn_id": 1, "txn_date": NOVEMBER}
    ledger.merge(
        make_batch(
            unchanged_row,
            {"txn_id": 2, "txn_date": DECEMBER},
            {"txn_id": 3, "txn_date": JANUARY},
        )
    )
    november_mtimes = get_parquet_mtimes(f"{path}/month={NOVEMBER}")
    corrections_df = make_batch(
        unchanged_row,
        {"txn_id": 2, "txn_date": None, "amount": None, "loaded_at": "2024-02-01"},
        {"txn_id": 3, "txn_date": NOVEMBER, "amount": 5, "loaded_at": "2023-11-02"},
    )
    inject_crash_once(monkeypatch, MergeTable, "overwrite_partitions", after=True)
    with pytest.raises(SimulatedCrash):
        ledger.merge(corrections_df)
    ledger.merge(corrections_df)

    assert set(
        to_sorted_tuples(
            ledger.read(), "txn_id", "txn_date", "amount", "first_loaded_at"
        )
    ) == {
        (1, NOVEMBER, 100, datetime(2024, 1, 11)),
        (2, None, None, datetime(2024, 1, 11)),
        (3, JANUARY, 100, datetime(2023, 11, 2)),
    }
    assert (
        november_mtimes
        and get_parquet_mtimes(f"{path}/month={NOVEMBER}") == november_mtimes
    )
    all_mtimes = get_parquet_mtimes(path)
    ledger.merge(corrections_df)
    assert get_parquet_mtimes(path) == all_mtimes
