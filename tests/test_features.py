"""Tests for each feature's business rules, using inputs small enough to verify by hand."""

from __future__ import annotations

import pytest

from mainbank.plans import queries
from tests.support import to_sorted_tuples


def test_holdings_use_latest_snapshot_in_month_for_all_customers(spark, tables):
    holdings = [
        {"customer_id": 1, "load_date": "2024-01-15", "savings": 1},
        {"customer_id": 1, "savings": 2},
        {"customer_id": 1, "load_date": "2024-02-02", "savings": 3},
        {"customer_id": 2, "load_date": "2024-01-15"},
        {"customer_id": 3, "savings": None},
        {"customer_id": 3, "savings": 0},
        {"customer_id": None},
    ]
    result_df = queries.product_holdings(spark, tables(holdings=holdings))
    assert to_sorted_tuples(result_df, "customer_id", "savings") == [
        (None, 0),
        (1, 2),
        (3, 0),
    ]


def test_insurance_is_zero_when_any_flag_is_null(spark, tables):
    holdings = [
        {
            "customer_id": 1,
            "ins_protection": 1,
            "ins_unemployment": None,
            "autopay_count": None,
        },
        {"customer_id": 2, "ins_credit_life": 1, "autopay_count": 2},
        {"customer_id": 3, "ins_credit_life": 2**31 - 1, "ins_protection": 1},
    ]
    result_df = queries.product_holdings(spark, tables(holdings=holdings))
    assert to_sorted_tuples(
        result_df, "customer_id", "insurance", "account_autopay"
    ) == [(1, 0, 0), (2, 1, 1), (3, 1, 0)]


def test_market_debt_applies_threshold_to_total_and_uses_only_lagged_month(
    spark, tables
):
    debts = [(1, 4), (1, 5), (2, 4), (2, 6), (3, -20), (4, None)]
    debt_rows = [
        {"customer_id": customer_id, "debt_thousands": debt}
        for customer_id, debt in debts
    ]
    debt_rows += [
        {"customer_id": 5, "month": month}
        for month in ("2023-11-01", "2023-12-15", "2024-01-01")
    ]
    result_df = queries.market_debt_totals(spark, tables(market_debt=debt_rows))
    assert to_sorted_tuples(result_df, "customer_id", "market_debt") == [
        (1, 0),
        (2, 10_000),
        (3, 0),
        (4, 0),
    ]


def test_debt_share_counts_direct_consumer_debt_and_is_capped(spark, tables):
    own_debt = [
        {"amount": 25_000},
        {"entity": "CARD", "amount": 9},
        {"entity": "bank"},
        {"debtor_type": 2},
        {"credit_type": 3},
        {"customer_id": 2, "entity": "CARD", "amount": 999_999},
        {"customer_id": 3},
    ]
    result_df = queries.share_of_debt(
        spark, tables(own_debt=own_debt, market_debt=[{}, {"customer_id": 2}])
    )
    assert to_sorted_tuples(result_df) == [
        (1, 100_000, 25_000, 0, 0.25),
        (2, 100_000, 0, 999_999, 1),
        (3, 0, 100, 0, 0),
    ]


def test_excludes_deposits_with_salary_like_or_null_description(spark, tables):
    deposits = enumerate([None, "extension", "pensión", "", "x" * 9000 + "sueldo"])
    txns = [
        {"txn_id": txn_id, "txn_code": " 0139.0", "description": description}
        for txn_id, description in deposits
    ]
    txns += [
        {"txn_id": 5, "description": None},
        {"txn_code": "1390"},
        {"reversal": "n"},
        {"txn_code": "9.5"},
    ]
    result_df = queries.qualifying_account_txns(spark, tables(account_txns=txns))
    assert to_sorted_tuples(result_df, "txn_id", "code") == [(2, 139), (3, 139), (5, 9)]


@pytest.mark.parametrize(
    ("load_date", "usable"),
    [("2023-11-01", False), ("2023-11-02", True), ("2024-01-02", False)],
)
def test_accounts_snapshot_must_be_recent_and_not_after_period_start(
    spark, tables, load_date, usable
):
    result_df = queries.account_usage(
        spark, tables(account_txns=[{}], accounts=[{"load_date": load_date}])
    )
    assert result_df.count() == usable


def test_txns_fan_out_to_joint_and_duplicate_holders_and_skip_invalid_account_numbers(
    spark, tables
):
    accounts = [
        {},
        {},
        {"customer_id": 2, "account_no": "01 "},
        {"customer_id": 3, "account_no": "S/N"},
    ]
    txns = [{"account_no": " 00001"}, {"account_no": "S/N"}, {"account_no": None}]
    result_df = queries.monthly_account_activity(
        spark, tables(accounts=accounts, account_txns=txns)
    )
    assert to_sorted_tuples(result_df, "customer_id", "txn_count", "amount") == [
        (1, 2, 200),
        (2, 1, 100),
    ]


def test_averages_skip_inactive_months_and_only_account_usage_is_rounded_down(
    spark, tables
):
    base_txns = (
        [{"txn_date": "2023-11-01"}] * 3
        + [{"txn_date": "2024-01-31"}] * 4
        + [{"txn_date": "2023-10-31"}]
    )
    data_dir = tables(
        accounts=[{}, {"account_no": "2", "customer_id": None}],
        account_txns=base_txns + [{"account_no": "2"}] * 25,
        debit_txns=base_txns + [{"customer_id": None}] * 25,
    )
    assert [tuple(row) for row in queries.account_usage(spark, data_dir).collect()] == [
        (None, 1, 20),
        (1, 2, 3),
    ]
    assert to_sorted_tuples(
        queries.payment_profile(spark, data_dir), "customer_id", "payment_txns"
    ) == [(None, 12), (1, 3.5)]


def test_debit_lookup_uses_string_keys_and_override_uses_numeric_keys(spark, tables):
    data_dir = tables(
        debit_txns=[
            {"customer_id": n, "category_code": code}
            for n, code in enumerate([" 5\t", "005", "007", "8"])
        ],
        category_map=[
            {"category_code": code, "category": f"C{code}"} for code in (5, 7, 8)
        ],
        merchants=[
            {"category_code": 7, "name": "Zurbeko"},
            {"category_code": 8, "name": "Zurbeko Norte"},
        ],
    )
    actual = dict(
        to_sorted_tuples(
            queries.debit_spend(spark, data_dir), "customer_id", "category"
        )
    )
    assert actual == {0: "C5", 1: None, 2: "MEJORAMIENTO HOGAR", 3: "C8"}


def test_overridden_codes_form_one_group_and_duplicate_mappings_count_twice(
    spark, tables
):
    data_dir = tables(
        credit_txns=[{"category_code": 1}, {"category_code": 2}],
        category_map=[
            {"category": "A"},
            {"category": "B"},
            {"category_code": 2, "category": "C"},
        ],
        merchants=[
            {"category_code": code, "name": "ZURBEKO"} for code in (1, 2, 2, None)
        ],
    )
    result_df = queries.credit_spend(spark, data_dir)
    assert to_sorted_tuples(result_df, "category", "net_amount", "net_count") == [
        ("MEJORAMIENTO HOGAR", 300, 3)
    ]


def test_credit_spend_excludes_invalid_and_internal_merchant_codes(spark, tables):
    codes = [None, "abc", " 0090000001 ", "90000058.0", "90000059", "90000001.5"]
    data_dir = tables(
        credit_txns=[
            {"customer_id": n, "merchant_code": code} for n, code in enumerate(codes)
        ]
    )
    assert to_sorted_tuples(queries.credit_spend(spark, data_dir), "customer_id") == [
        (4,),
        (5,),
    ]


def test_void_subtracts_only_voided_amount(spark, tables):
    messages = [
        {},
        {"message_type": "0430", "amount": 30},
        {"message_type": "5210", "void_amount": "0020"},
        {"response_code": "051"},
        {"commerce_code": "1"},
        {"commerce_name": "VIAJES", "message_type": "5210", "void_amount": "N/D"},
    ]
    result_df = queries.wallet_spend(spark, tables(wallet_txns=messages))
    assert to_sorted_tuples(result_df, "category", "net_amount", "net_count") == [
        ("OTROS", None, -1),
        ("VIAJES", 50, -1),
    ]


def test_breadth_includes_net_zero_categories_and_excludes_unmapped_codes(
    spark, tables
):
    data_dir = tables(
        debit_txns=[{}, {"category_code": "99", "amount": 50}],
        credit_txns=[{"sign": "-"}],
        category_map=[{}],
    )
    assert to_sorted_tuples(
        queries.payment_profile(spark, data_dir), "categories", "spend", "payment_txns"
    ) == [(1, 50, 1)]


def test_wallet_share_has_one_row_per_distinct_income_and_no_lower_bound(spark, tables):
    data_dir = tables(
        income=[{"income": income} for income in (None, 0, -5, 20_000_000)]
        + [{"customer_id": 2}],
        debit_txns=[
            {"amount": 300_000},
            {"customer_id": 2, "step": "RV", "amount": 2000},
            {"customer_id": 3},
        ],
    )
    assert to_sorted_tuples(
        queries.share_of_wallet(spark, data_dir),
        "customer_id",
        "income",
        "wallet_share",
    ) == [
        (1, 0, 0),
        (1, 150_000, 1),
        (1, 15_000_000, 0.02),
        (2, 1_000_000, -0.002),
        (3, 0, 0),
    ]


@pytest.mark.parametrize("labels", [57, 58, 200])
def test_breadth_is_exact_for_any_number_of_categories(spark, tables, labels):
    # The labels deliberately contain special characters that would break if interpolated into SQL.
    lookup = [
        {"category_code": code, "category": f"l'${{env:HOME}}\\{code}"}
        for code in range(labels)
    ]
    purchases = [{"category_code": code} for code in range(labels + 1)] * 2
    data_dir = tables(
        category_map=lookup,
        credit_txns=purchases,
        wallet_txns=[{}, {"commerce_name": None}],
    )
    assert to_sorted_tuples(
        queries.monthly_payment_breadth(spark, data_dir), "categories"
    ) == [(labels + 2,)]
