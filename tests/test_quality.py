"""Tests for the data quality checks."""

from __future__ import annotations

import json
from operator import itemgetter

from mainbank.definitions import get_statement_sql
from mainbank.quality import queries
from mainbank.sources.schemas import LEDGERS
from tests.awkward import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    run_sql,
    to_sorted_tuples,
)


def test_rejected_rows_are_quarantined_with_first_failure_reason(
    spark, tables, tmp_path
):
    folder = tables(
        account_txns=[
            {"txn_id": 1},
            {"txn_id": 1},
            {"txn_id": 2, "account_no": None, "txn_date": None},
            {"txn_id": 3, "txn_date": None, "txn_code": "T9"},
            {"txn_id": 4, "txn_code": ""},
            {"txn_code": None},
        ],
        wallet_txns=[
            {"void_amount": "N/D"},
            {"txn_id": 5, "void_amount": "N/D", "message_type": "5210"},
        ],
    )
    initial_mtimes = get_parquet_mtimes(folder)
    target = str(tmp_path / "quarantine")
    counts = {
        source: tuple(rest)
        for source, *rest in to_sorted_tuples(
            queries.source_validation(spark, folder, target)
        )
    }
    assert (counts.pop("account_txns"), counts.pop("wallet_txns")) == (
        (6, 1, 1, 1, 3, 1),
        (2, 0, 0, 1, 1, 0),
    )
    assert list(counts.values()) == [(0,) * 6] * 9
    quarantined = to_sorted_tuples(
        spark.read.parquet(target), "source", "reason", "record"
    )
    assert {
        json.loads(record)["txn_id"]: (source, reason)
        for source, reason, record in quarantined
    } == {
        2: ("account_txns", "missing_key"),
        3: ("account_txns", "bad_date"),
        4: ("account_txns", "bad_number"),
        5: ("wallet_txns", "bad_number"),
    }
    assert get_parquet_mtimes(folder) == initial_mtimes


def test_exclusion_funnel_counts_each_transaction_once_for_joint_accounts(
    spark, tables
):
    txns = [
        {},
        {"txn_date": None, "reversal": "S"},
        {"reversal": None},
        {"txn_code": "8"},
        {"txn_code": "139", "description": None},
        {"account_no": "2"},
        {"account_no": None},
    ]
    folder = tables(
        account_txns=txns, accounts=[{}, {"customer_id": 2}, {"account_no": None}]
    )
    assert dict(
        to_sorted_tuples(
            queries.ledger_exclusion_funnel(spark, folder), "outcome", "row_count"
        )
    ) == {
        "used": 1,
        "window": 1,
        "reversal": 1,
        "txn_code": 1,
        "description": 1,
        "owner": 2,
    }


def test_arrival_lag_uses_first_delivery(spark, tables):
    deliveries = [
        {"txn_id": 1, "loaded_at": "2024-01-09"},
        {"txn_id": 1, "loaded_at": "2024-03-01"},
        {"loaded_at": "2024-02-03 23:00"},
        {"loaded_at": "2024-02-04", "amount": 7},
        {"txn_id": 2, "txn_date": None},
        {"txn_id": 2, "loaded_at": "2024-03-01"},
    ]
    result = queries.late_arrival_profile(spark, tables(debit_txns=deliveries)).drop(
        "ledger", "month"
    )
    assert to_sorted_tuples(result) == [(3, 24, 25, 25, 1, 7)]


def test_corrected_score_matches_score_from_deduplicated_ledgers(spark, tables):
    rows = generate_edge_case_rows(seed=7)
    latest_rows = {
        name: list(
            {
                row["txn_id"]: row
                for row in sorted(rows[name], key=itemgetter("loaded_at"))
            }.values()
        )
        for name in LEDGERS
    }
    raw_folder = tables(**rows)
    deduplicated_folder = tables(**(rows | latest_rows))
    result = queries.redelivery_score_impact(spark, raw_folder).toArrow()
    for folder, score_col, tier_col in [
        (raw_folder, "primacy_score", "tier"),
        (deduplicated_folder, "corrected_score", "corrected_tier"),
    ]:
        reference_sql = f"SELECT customer_id, primacy_score AS {score_col}, tier AS {tier_col} FROM ({get_statement_sql('latest_panel')})"
        assert_same_rows(
            result.select(["customer_id", score_col, tier_col]),
            run_sql(folder, reference_sql),
        )
    differences = to_sorted_tuples(
        result, "overstated_by", "primacy_score", "corrected_score"
    )
    assert any(difference for difference, _, _ in differences)
    assert all(
        abs(published - corrected - difference) < 1e-9
        for difference, published, corrected in differences
    )


def test_load_is_incomplete_only_when_dropped_customer_share_exceeds_threshold(
    spark, tables
):
    loads = {
        "2023-01-31": [*range(10), 0, None],
        "2023-02-15": [None],
        "2023-06-30": [*range(9), 20],
        "2023-07-31": [*range(7), 9, 20],
        "2023-08-31": [*range(8), 9, 20],
        None: [1],
    }
    folder = tables(
        holdings=[
            {"load_date": load_date, "customer_id": customer_id}
            for load_date, customer_ids in loads.items()
            for customer_id in customer_ids
        ],
        income=[{}, {"month": "2024-01-15"}],
    )
    audit_df = (
        queries.snapshot_load_audit(spark, folder)
        .orderBy("source", "load_date")
        .drop("load_date")
    )
    assert list(map(tuple, audit_df.collect())) == [
        ("holdings", 10, None, None, None, False),
        ("holdings", 10, 1, 1, 1, False),
        ("holdings", 9, 1, 2, 1, True),
        ("holdings", 10, 1, 0, None, False),
        ("income", 1, None, None, None, False),
    ]
    assert (
        queries.snapshot_load_audit(spark, folder, max_dropped_share=0.2)
        .filter("incomplete")
        .isEmpty()
    )
