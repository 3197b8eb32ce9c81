"""Tests that check reports with non-trivial algorithms against brute-force results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import median

import pytest

from mainbank import Sources
from mainbank.defaults import HISTORY_PERIODS, OPEN_PERIOD
from mainbank.definitions import get_statement_sql
from mainbank.functions.baskets import PRODUCT_BITS
from mainbank.model import DEFAULT_MODEL
from mainbank.operators.combine import create_literal_df
from mainbank.plans.payments import payment_lines
from mainbank.plans.points import CONTRIBUTIONS
from mainbank.reports import (
    movements,
    opportunities,
    population,
    products,
    queries,
    spending,
)
from tests.support import (
    DECEMBER,
    JANUARY,
    NOVEMBER,
    assert_same_rows,
    run_sql,
    get_test_data_dir,
    to_sorted_tuples,
)

PANEL_COLUMNS = {
    "period": "date",
    "customer_id": "bigint",
    "primacy_score": "double",
    "tier": "string",
}


def assert_near_quantile(estimate, values, quantile, relative_error):
    values = sorted(values)
    assert estimate in values
    assert (
        bisect_left(values, estimate) <= (quantile + relative_error) * len(values) + 1
    )
    assert (
        bisect_right(values, estimate) >= (quantile - relative_error) * len(values) - 1
    )


@pytest.mark.usefixtures("many_tasks")
def test_reversals_match_latest_unmatched_purchase_across_partitions(spark, tables):
    rng = Random(4)
    rows = [
        {
            "txn_id": txn_id,
            "customer_id": rng.choice([1] * 12 + [2, None]),
            "amount": rng.choice([100] * 12 + [5, None]),
            "txn_date": NOVEMBER + timedelta(rng.choice([0, 1, 45, 46, 47, 92, 200])),
            "step": rng.choice(["OK", "RV"] * 5 + ["PE"]),
        }
        for txn_id in range(900)
    ]
    unmatched_purchases = defaultdict(list)
    expected = {}
    for row in sorted(rows, key=lambda row: (row["txn_date"], row["txn_id"])):
        match_key = (row["customer_id"], row["amount"])
        if row["step"] == "OK" and None not in match_key:
            unmatched_purchases[match_key].append(row)
        elif row["step"] == "RV":
            in_window = (
                unmatched_purchases[match_key]
                and (
                    row["txn_date"] - unmatched_purchases[match_key][-1]["txn_date"]
                ).days
                <= 45
            )
            expected[row["txn_id"]] = (
                unmatched_purchases[match_key].pop()["txn_id"] if in_window else None
            )
    actual = to_sorted_tuples(
        queries.debit_reversal_matching(spark, tables(debit_txns=rows)),
        "txn_id",
        "purchase_txn_id",
    )
    assert len(actual) == len(expected)
    assert dict(actual) == expected


@pytest.mark.usefixtures("many_tasks")
def test_ranks_medians_cutoffs_and_drift_with_many_ties(spark):
    rng = Random(5)
    scores = {
        period: [
            rng.choice([0.0, 50.0, round(rng.uniform(-20, max_score), 2)])
            for _ in range(size)
        ]
        for period, max_score, size in [(DECEMBER, 400, 1500), (JANUARY, 600, 2001)]
    }
    rows = [
        (period, customer_id, score, "BAJA")
        for period, values in scores.items()
        for customer_id, score in enumerate(values)
    ]
    panel_df = create_literal_df(spark, rows, PANEL_COLUMNS).repartition(5)
    sorted_scores = {period: sorted(values) for period, values in scores.items()}

    for period, _, score, rank, percentile, decile in to_sorted_tuples(
        population.percentile_ranks(panel_df)
    ):
        size, cumulative_count = len(sorted_scores[period]), bisect_right(
            sorted_scores[period], score
        )
        assert (rank, percentile, decile) == (
            size - cumulative_count + 1,
            100 * cumulative_count / size,
            -(-10 * cumulative_count // size),
        )
    medians = to_sorted_tuples(
        population.tier_distribution(panel_df).filter("tier = 'ALL'"),
        "period",
        "median_score",
    )
    assert medians == [(period, median(values)) for period, values in scores.items()]
    cutoffs = to_sorted_tuples(population.score_cutoffs(panel_df))
    assert len(cutoffs) == 12
    for period, percent, customer_count, cutoff in cutoffs:
        assert customer_count == len(scores[period])
        assert_near_quantile(cutoff, scores[period], percent / 100, 0.001)
    baseline, current = sorted_scores.values()
    ks_statistic = max(
        abs(
            bisect_right(current, x) / len(current)
            - bisect_right(baseline, x) / len(baseline)
        )
        for x in baseline + current
    )
    drift_df = population.score_drift(
        panel_df.selectExpr("*", *(f"0D AS {name}" for name in CONTRIBUTIONS)),
        list(scores),
    )
    expected = {"primacy_score": ks_statistic, **dict.fromkeys(CONTRIBUTIONS, 0)}
    assert dict(to_sorted_tuples(drift_df, "measure", "ks")) == pytest.approx(expected)


def test_missing_month_splits_tier_spells_and_migrates_through_absent(spark):
    rows = [
        (NOVEMBER, 1, 0, "BAJA"),
        (JANUARY, 1, 0, "BAJA"),
        (NOVEMBER, 2, 0, "ALTA"),
        (DECEMBER, 2, 0, "MEDIA"),
    ]
    panel_df = create_literal_df(spark, rows, PANEL_COLUMNS)
    spells_df = movements.tier_spells(panel_df, JANUARY, DEFAULT_MODEL.tiers)
    assert to_sorted_tuples(spells_df, "customer_id", "first_period", "ended_by") == [
        (1, NOVEMBER, "absent"),
        (1, JANUARY, "open"),
        (2, NOVEMBER, "down"),
        (2, DECEMBER, "absent"),
    ]
    assert to_sorted_tuples(
        movements.tier_migration(panel_df, NOVEMBER, JANUARY),
        "period",
        "from_tier",
        "to_tier",
    ) == [
        (DECEMBER, "ALTA", "MEDIA"),
        (DECEMBER, "BAJA", "ABSENT"),
        (JANUARY, "ABSENT", "BAJA"),
        (JANUARY, "MEDIA", "ABSENT"),
    ]


def test_alert_requires_three_consecutive_declines_totaling_50_points(spark):
    histories = {
        1: [150.3, 130, 120, 100.3, 70],
        2: [150, 130, 120, 100.001],
        3: [300, 200, 200 - 1e-12, 100],
        4: [400, 300, None, 200, 100],
    }
    rows = [
        (period, customer_id, score, "MEDIA")
        for customer_id, scores in histories.items()
        for period, score in zip(HISTORY_PERIODS, scores)
        if score is not None
    ]
    alerts_df = movements.decline_alerts(create_literal_df(spark, rows, PANEL_COLUMNS))
    assert to_sorted_tuples(alerts_df, "period", "customer_id", "start_score") == [
        (NOVEMBER, 1, 150.3),
        (DECEMBER, 1, 130),
    ]


def test_largest_change_picks_first_contribution_on_tie_and_null_if_unchanged(spark):
    january_points = {1: (0, -20, 0, 20 + 1e-12, 0, 5), 2: (0, 0, 1e-12, 0, 0, 0)}
    rows = [
        (DECEMBER, customer_id, 0, "BAJA", *[0] * 6) for customer_id in january_points
    ]
    rows += [
        (JANUARY, customer_id, sum(points), "BAJA", *points)
        for customer_id, points in january_points.items()
    ]
    panel_df = create_literal_df(
        spark, rows, PANEL_COLUMNS | dict.fromkeys(CONTRIBUTIONS, "double")
    )
    result_df = movements.largest_changes(panel_df).drop(
        "period", "previous_score", "primacy_score"
    )
    assert set(to_sorted_tuples(result_df)) == {(1, "debt_points", -20), (2, None, 0)}


def test_product_lifts_tier_only_if_not_held_and_points_exceed_gap(spark):
    minor_products_mask = PRODUCT_BITS["savings"] | PRODUCT_BITS["transit_card"]
    customers = [
        (100, "BAJA", 0),
        (90, "BAJA", 0),
        (245, "MEDIA", minor_products_mask),
        (350, "ALTA", 0),
        (401, "MUY ALTA", 0),
    ]
    rows = [
        (JANUARY, customer_id, *customer)
        for customer_id, customer in enumerate(customers)
    ]
    result_df = opportunities.next_tier_gap(
        create_literal_df(spark, rows, PANEL_COLUMNS | {"basket": "int"})
    )
    assert set(
        to_sorted_tuples(result_df, "customer_id", "gap", "lifting_group", "options")
    ) == {
        (0, 0, "minor", 2),
        (1, 10, "secondary", 7),
        (2, 5, "secondary", 7),
        (3, 50, None, 0),
    }


@pytest.mark.parametrize(("customers", "rules"), [(700, 2), (701, 0)])
def test_bundle_requires_one_percent_support_including_empty_baskets(
    spark, customers, rules
):
    bundle_mask = PRODUCT_BITS["savings"] | PRODUCT_BITS["payroll"]
    baskets_df = spark.range(customers).selectExpr(
        f"if(id < 7, {bundle_mask}, 0) AS basket"
    )
    assert (
        to_sorted_tuples(
            products.bundle_rules(baskets_df), "customers", "confidence", "lift"
        )
        == [(7, 1, 100)] * rules
    )


def test_recurring_charges_require_one_charge_per_month_with_stable_amount(
    spark, tables
):
    amounts_by_month = {
        1: [[100], [110], [105], [], [100], [100]],
        2: [[100], [100], [100], ["110.01"]],
        3: [[100], [100], [100, 100], [100], [100]],
    }
    charges = [
        {
            "customer_id": customer_id,
            "txn_date": month,
            "amount": amount,
            "merchant_code": "5".zfill(month.month),
        }
        for customer_id, monthly_amounts in amounts_by_month.items()
        for month, amounts in zip(HISTORY_PERIODS, monthly_amounts)
        for amount in amounts
    ]
    charges[0]["txn_id"] = 1
    superseded = {**charges[0], "amount": 999, "loaded_at": "2023-08-02"}
    result_df = queries.recurring_card_charges(
        spark, tables(credit_txns=[*charges, superseded])
    )
    assert to_sorted_tuples(result_df) == [
        (1, "5", HISTORY_PERIODS[0], HISTORY_PERIODS[2], 3, 100, 110)
    ]


def test_unscored_holder_links_household_and_sets_its_id_without_affecting_metrics(
    spark, tables
):
    holders = [("7", 1), ("007", 2), ("8", 1), ("8 ", 3), ("S/N", 3), ("S/N", 4)]
    data_dir = tables(
        accounts=[
            {"account_no": account_no, "customer_id": customer_id}
            for account_no, customer_id in holders
        ],
        holdings=[
            {"customer_id": 2, "savings": 1},
            {"customer_id": 3, "savings": 1, "payroll": 1},
            {"customer_id": 4},
        ],
        market_debt=[{}, {"customer_id": 2}],
        own_debt=[{"customer_id": 3, "amount": 25_000}],
    )
    assert to_sorted_tuples(queries.household_primacy(spark, data_dir)) == [
        (1, 2, 60, "BAJA", 2, 0.25),
        (4, 1, 0, "BAJA", 0, 0),
    ]


def test_category_expires_from_rolling_window_after_exactly_90_days(spark, tables):
    category_by_day = {0: 1, 89: 2, 90: 2}
    purchases = [
        {"txn_date": NOVEMBER + timedelta(days), "category_code": code}
        for days, code in category_by_day.items()
    ]
    result_df = queries.rolling_spend_90_days(
        spark, tables(category_map=[{}], credit_txns=purchases)
    )
    windows = to_sorted_tuples(result_df, "txn_date", "amount_90d", "categories_90d")
    assert [row[1:] for row in windows] == [(100, 1), (200, 1), (200, 0)]


def test_rolling_spend_partition_size_stays_bounded_as_input_grows(spark):
    for line_count in (2_000, 20_000):
        lines_df = spark.range(line_count).selectExpr(
            "id DIV 2 AS customer_id",
            "'FOOD' AS category",
            f"DATE '{NOVEMBER}' + int(id % 2) AS txn_date",
            "1.5 AS amount",
            "1 AS units",
        )
        actual = (
            spending.rolling_spend(lines_df, lines_per_task=500)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
        assert max(Counter(row.task for row in actual).values()) < 750
        assert Counter(row[2:6] for row in actual) == {
            (1.5, 1.5, 1, 1): line_count // 2,
            (1.5, 3, 2, 1): line_count // 2,
        }


@pytest.mark.parametrize(
    "lines_per_task", [1, 1_000, 200_000], ids=["all busy", "one busy", "none busy"]
)
def test_rolling_spend_matches_sql_with_duplicates_and_nulls_at_any_skew_threshold(
    spark, tables, lines_per_task
):
    choice = Random(1).choice
    purchases = [
        {
            "txn_id": 1,
            "customer_id": choice([None, 1, 1, 1, 1, 1, 1, 2, 3]),
            "category_code": choice([None, 1, 2, 3]),
            "txn_date": choice(
                [
                    None,
                    *(
                        NOVEMBER + timedelta(days)
                        for days in (0, 1, 89, 90, 91, 180, 300)
                    ),
                ]
            ),
            "amount": choice([None, 0, 7, 100]),
            "sign": choice(["+", "-", None]),
        }
        for _ in range(200)
    ]
    category_rows = [
        {},
        {"category_code": 2, "category": "B"},
        {"category_code": 2, "category": "b"},
    ]
    data_dir = tables(
        category_map=category_rows, credit_txns=purchases + purchases[:20]
    )
    result_df = spending.rolling_spend(
        payment_lines(Sources.from_folder(spark, data_dir)),
        lines_per_task=lines_per_task,
    )
    assert_same_rows(
        result_df, run_sql(data_dir, get_statement_sql("rolling_spend_90_days"))
    )


def test_rolling_spend_shuffles_rows_once_and_preaggregates_skewed_customers(
    spark, shuffled_rows
):
    lines_df = spark.range(0, 10_000, 1, 2).selectExpr(
        "if(id < 8000, id, -1) AS customer_id",
        "'FOOD' AS category",
        f"DATE '{NOVEMBER}' AS txn_date",
        "1.5 AS amount",
        "1 AS units",
    )
    assert shuffled_rows(spending.rolling_spend(lines_df, lines_per_task=2_000)) < 8_100


def test_estimated_reach_is_within_five_percent(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.1")
    target = str(tmp_path / "sketches")
    buyers = defaultdict(list)
    windows = DEFAULT_MODEL.calendar.windows([*HISTORY_PERIODS, OPEN_PERIOD])
    purchases_sql = f"SELECT month, category, customer_id FROM ({get_statement_sql('payment_lines')}) WHERE units = 1"
    for month, category, customer_id in to_sorted_tuples(
        run_sql(data_dir, purchases_sql).drop_null()
    ):
        for period, window in windows.items():
            if window.holds(month):
                buyers[period, category].append(customer_id)
    actual = to_sorted_tuples(
        queries.approx_category_reach(spark, data_dir, target=target)
    )
    assert [row[:3] for row in actual] == sorted(
        (*key, len(customer_ids)) for key, customer_ids in buyers.items()
    )
    for period, category, _, estimated_reach in actual:
        assert estimated_reach == pytest.approx(
            len(set(buyers[period, category])), rel=0.05, abs=2
        )
    assert (
        max(
            len(sketch)
            for (sketch,) in to_sorted_tuples(spark.read.parquet(target), "buyers")
        )
        < 17_000
    )


def test_estimated_ticket_quantiles_are_observed_amounts_within_rank_tolerance(spark):
    data_dir = get_test_data_dir("sf0.1")
    amounts = defaultdict(list)
    purchases = run_sql(
        data_dir,
        f"FROM ({get_statement_sql('payment_lines')}) WHERE units = 1 AND amount IS NOT NULL",
    )
    for channel, category, amount in to_sorted_tuples(
        purchases, "channel", "category", "amount"
    ):
        amounts[channel, category].append(amount)
    actual = to_sorted_tuples(queries.approx_ticket_quantiles(spark, data_dir))
    assert {row[:3] for row in actual} == {
        (*key, len(values)) for key, values in amounts.items()
    }
    for channel, category, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(estimate, amounts[channel, category], quantile, 0.005)
