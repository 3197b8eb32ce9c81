"""Tests for the primacy score: a worked example and invariants that hold for any input."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from mainbank import DEFAULT_MODEL, customer_panel, primacy_scores, stored_panel
from mainbank.plans.scenarios import compare_models
from mainbank.plans.scores import component_scores
from tests.awkward import generate_edge_case_rows
from tests.support import DECEMBER, JANUARY, assert_same_rows, to_sorted_tuples

SCORES = (
    "holdings_score",
    "debt_score",
    "account_score",
    "payments_score",
    "primacy_score",
)
OVERSPEND_PENALIZED = DEFAULT_MODEL.changed(
    {"income": {"overspend_share": 0}, "payments_score": {"wallet_share": 400}}
)


def make_holdings_row(customer_id, core=0, secondary=0, minor=0):
    products = [
        *("checking", "sight_account", "credit_card", "payroll")[:core],
        *("term_deposit", "autopay_count", "ins_protection")[:secondary],
        *("savings",)[:minor],
    ]
    return {"customer_id": customer_id, **dict.fromkeys(products, 1)}


def make_worked_example():
    return {
        "holdings": [
            make_holdings_row(1, 3, 3, 1),
            make_holdings_row(2, 1, 1),
            make_holdings_row(3, 1, 0, 1),
            make_holdings_row(4),
            make_holdings_row(5, 2),
            make_holdings_row(6, 4, 2, 1),
            make_holdings_row(7, 4, 2),
        ],
        "market_debt": [
            {"customer_id": customer_id, "debt_thousands": debt}
            for customer_id, debt in [(1, 100), (2, 10), (7, 10)]
        ],
        "own_debt": [
            {"customer_id": customer_id, "amount": debt}
            for customer_id, debt in [(1, 50_000), (2, 30_000), (3, 5000), (7, 10_000)]
        ],
        "accounts": [
            {"account_no": str(customer_id), "customer_id": customer_id}
            for customer_id in (1, 2, 3)
        ],
        "account_txns": [{"account_no": "1"}] * 20
        + [{"account_no": "2"}] * 10
        + [{"account_no": "3"}] * 2,
        "category_map": [
            {"category_code": code, "category": f"C{code}"} for code in range(4)
        ],
        "credit_txns": [
            *(
                {"customer_id": 1, "category_code": n % 4, "amount": 25_000}
                for n in range(12)
            ),
            *(
                {"customer_id": 2, "category_code": n % 2, "amount": 75_000}
                for n in range(4)
            ),
            {"customer_id": 3, "sign": "-", "amount": 30_000},
        ],
        "income": [
            {"customer_id": customer_id, "income": income}
            for customer_id, income in [(1, 1_000_000), (2, 1), (3, 10**8)]
        ],
    }


def test_scores_match_worked_example(sources):
    expected = {
        1: ((600, 500, 1000, 600, 668), "MUY ALTA"),
        2: ((190, 1000, 444.444444, 210.256410, 509.658120), "MUY ALTA"),
        3: ((160, 0, 0, 0, 59.68), "BAJA"),
        4: ((0, 0, 0, 0, 0), "BAJA"),
        5: ((260, 0, 0, 0, 100), "BAJA"),
        6: ((670, 0, 0, 0, 250), "MEDIA"),
        7: ((640, 1000, 0, 0, 400), "ALTA"),
    }
    actual = to_sorted_tuples(
        primacy_scores(sources(**make_worked_example()), [JANUARY]),
        "customer_id",
        "tier",
        *SCORES,
    )
    assert [customer_id for customer_id, *_ in actual] == list(expected)
    for customer_id, tier, *scores in actual:
        assert (scores, tier) == (
            pytest.approx(expected[customer_id][0], abs=1e-6),
            expected[customer_id][1],
        )


def test_min_max_scaling_includes_unscored_customers_and_maps_missing_activity_to_zero(
    sources,
):
    result_df = primacy_scores(
        sources(
            holdings=[
                make_holdings_row(1),
                make_holdings_row(2),
                make_holdings_row(4),
                make_holdings_row(None),
            ],
            accounts=[
                {},
                {"account_no": "2", "customer_id": 2},
                {"account_no": "3", "customer_id": None},
            ],
            account_txns=[{"account_no": "1"}] * 2
            + [{"account_no": "2"}] * 10
            + [{"account_no": "3"}] * 18,
            debit_txns=[{"customer_id": 1}, {"customer_id": 2}],
        ),
        [JANUARY],
    )
    assert to_sorted_tuples(
        result_df, "customer_id", "account_txns_norm", "payment_txns_norm"
    ) == [
        (None, 0, 0),
        (1, 0, 0),
        (2, 0.5, 0),
        (4, 0, 0),
    ]


def test_removes_only_exact_duplicates(sources):
    holdings = [
        make_holdings_row(1),
        make_holdings_row(1),
        make_holdings_row(1, minor=1),
    ]
    result_df = primacy_scores(
        sources(holdings=holdings, income=[{}, {}, {"income": 200_000}]), [JANUARY]
    )
    assert to_sorted_tuples(result_df, "savings", "income") == [
        (0, 200_000),
        (0, 1_000_000),
        (1, 200_000),
        (1, 1_000_000),
    ]


def test_weights_caps_code_lists_and_tiers_are_configurable(sources):
    custom_model = DEFAULT_MODEL.changed(
        {
            "accounts": {"txns_cap": 10},
            "payments": {"internal_merchants": [5]},
            "products": {"core": {"points": 1}},
            "primacy_score": {"debt_share": 0},
            "tiers": {"bounds": [101], "labels": ["LOW", "HIGH"]},
        }
    )
    comparison_df = compare_models(
        sources(**make_worked_example()),
        JANUARY,
        {"baseline": DEFAULT_MODEL, "changed": custom_model},
    )
    first_two_customers_df = comparison_df.filter(
        "scenario = 'changed' AND customer_id <= 2"
    )
    assert to_sorted_tuples(
        first_two_customers_df, "primacy_score", "tier", "tier_changed"
    ) == [
        (3 + 60 + 10 + 80, "HIGH", True),
        (1 + 20 + 80, "LOW", True),
    ]


def test_scores_are_independent_of_other_periods_row_order_and_spark_config(
    sources, setting
):
    rows = generate_edge_case_rows(seed=2)
    expected = to_sorted_tuples(primacy_scores(sources(**rows), [JANUARY]))
    setting("spark.sql.ansi.enabled", "false")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    reordered_sources = sources(
        **{name: Random(0).sample(table, len(table)) for name, table in rows.items()}
    )
    assert (
        to_sorted_tuples(
            primacy_scores(reordered_sources, [DECEMBER, JANUARY]).filter(
                col("period") == JANUARY
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "model",
    [DEFAULT_MODEL, OVERSPEND_PENALIZED],
    ids=["default", "overspend penalized"],
)
def test_panel_and_component_scores_match_published_rows(sources, model):
    edge_case_sources = sources(**generate_edge_case_rows(seed=3))
    published_df = primacy_scores(edge_case_sources, [JANUARY], model)
    assert_same_rows(
        customer_panel(edge_case_sources, [JANUARY], model),
        stored_panel(published_df, model),
    )
    components_df = component_scores(edge_case_sources, [JANUARY], model)
    assert_same_rows(
        components_df,
        published_df.filter("customer_id IS NOT NULL")
        .select(*components_df.columns)
        .distinct(),
    )
