"""Month-over-month changes in customer scores and tiers. A customer's window partition has one row per month."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, when

from mainbank.functions.dates import month_number, in_date_spans
from mainbank.functions.numbers import round_for_comparison
from mainbank.functions.text import map_labels
from mainbank.model import Tiers
from mainbank.operators.combine import create_literal_df
from mainbank.operators.runs import group_consecutive_runs
from mainbank.periods import Span, shift_month
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.plans.points import CONTRIBUTIONS

ABSENT = "ABSENT"


def value_at_month_offset(column: str, months: int) -> Column:
    """Return the customer's value ``months`` later (earlier if negative), or null if any month up to it is unscored."""
    over_clause = "OVER (PARTITION BY customer_id ORDER BY period)"
    window_function = "lead" if months > 0 else "lag"
    is_consecutive = f"{window_function}(period, {abs(months)}) {over_clause} = add_months(period, {months})"
    return expr(
        f"if({is_consecutive}, {window_function}(`{column}`, {abs(months)}) {over_clause}, NULL)"
    )


def tier_level(column: str, tiers: Tiers) -> Column:
    """Map a tier label to its ordinal level, starting at 0 for the lowest tier."""
    return map_labels(
        column, ((label, level) for level, label in enumerate(tiers.labels))
    )


def tier_migration(
    panel: DataFrame, first_period: date, last_period: date
) -> DataFrame:
    """Count customers per monthly tier transition, from ``first_period`` (exclusive) to ``last_period`` (inclusive).

    Customers enter the panel from ``ABSENT`` and exit to it. ``share`` is relative to the period's transitions from
    the same tier.
    """
    transitions = _count_tier_transitions(panel).filter(
        in_date_spans("period", Span(shift_month(first_period, 1), last_period))
    )
    from_tier_total = F.sum("customers").over(Window.partitionBy("period", "from_tier"))
    return transitions.withColumn("share", col("customers") / from_tier_total)


def tier_outlook(
    panel: DataFrame, last_period: date, tiers: Tiers, months: int = 12
) -> DataFrame:
    """Forecast monthly tier counts for the customers in ``last_period``, using historical transition probabilities.

    Assumes no new or returning customers. Spark counts the transitions; the Markov chain itself runs on the driver,
    as its matrix has only one row per state.
    """
    states = [*tiers.labels, ABSENT]
    transition_totals = (
        _count_tier_transitions(panel)
        .filter(col("period") <= last_period)
        .groupBy("from_tier", "to_tier")
        .agg(
            F.sum("customers"),
            F.sum(when(col("period") == last_period, col("customers")).otherwise(0)),
        )
    )
    count_matrix = np.zeros((len(states), len(states)))
    initial_counts = np.zeros(len(states))
    for (
        from_tier,
        to_tier,
        total_count,
        last_period_count,
    ) in transition_totals.collect():
        if from_tier != ABSENT:
            count_matrix[states.index(from_tier), states.index(to_tier)] = total_count
        if to_tier != ABSENT:
            initial_counts[states.index(to_tier)] += last_period_count
    count_matrix += np.diag(count_matrix.sum(axis=1) == 0)
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    rows = [
        (step, state, expected)
        for step in range(months + 1)
        for state, expected in zip(
            states, initial_counts @ np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    return create_literal_df(
        panel.sparkSession,
        rows,
        {"step": "int", "state": "string", "expected_customers": "double"},
    )


def tier_spells(panel: DataFrame, last_period: date, tiers: Tiers) -> DataFrame:
    """Return each customer's spells (consecutive months in one tier) and how each ended.

    A spell that reaches ``last_period`` is marked as open.
    """
    level = tier_level("tier", tiers)
    next_level = tier_level("next_tier", tiers)
    ended_by = (
        when(col("last_period") == last_period, "open")
        .when(next_level > level, "up")
        .when(next_level < level, "down")
        .otherwise("absent")
    )
    customer_months = panel.withColumn("next_tier", value_at_month_offset("tier", 1))
    return (
        group_consecutive_runs(
            customer_months, ["customer_id", "tier"], month_number("period")
        )
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").alias("months"),
            max_by("next_tier", "period").alias("next_tier"),
        )
        .select(
            "customer_id",
            "first_period",
            "last_period",
            "tier",
            "months",
            ended_by.alias("ended_by"),
        )
    )


def largest_changes(panel: DataFrame) -> DataFrame:
    """Return the contribution with the largest absolute change for each score that has a previous month's score.

    Ties go to the earlier entry in ``CONTRIBUTIONS``.
    """
    changes = panel.select(
        *CUSTOMER_PERIOD,
        value_at_month_offset("primacy_score", -1).alias("previous_score"),
        "primacy_score",
        *(
            round_for_comparison(col(name) - value_at_month_offset(name, -1)).alias(
                name
            )
            for name in CONTRIBUTIONS
        ),
    ).filter("previous_score IS NOT NULL")
    candidates = (
        f"struct(abs({name}) AS size, {-index} AS precedence, '{name}' AS name, {name} AS change)"
        for index, name in enumerate(CONTRIBUTIONS)
    )
    return changes.withColumn(
        "largest", expr(f"greatest({', '.join(candidates)})")
    ).selectExpr(
        *CUSTOMER_PERIOD,
        "previous_score",
        "primacy_score",
        "if(largest.size > 0, largest.name, NULL) AS driver",
        "largest.change AS driver_change",
    )


def decline_alerts(
    panel: DataFrame, months: int = 3, min_decline: float = 50
) -> DataFrame:
    """Return scores that declined in each of the last ``months`` months, by at least ``min_decline`` points in total."""
    score_columns = ["primacy_score", *(f"score_{lag}" for lag in range(1, months + 1))]
    lagged_panel = panel.withColumns(
        {
            **{
                score_columns[lag]: value_at_month_offset("primacy_score", -lag)
                for lag in range(1, months + 1)
            },
            "start_tier": value_at_month_offset("tier", -months),
        }
    )
    is_declining = (
        round_for_comparison(col(score_columns[-1]) - col(score_columns[0]))
        >= min_decline
    )
    for later, earlier in zip(score_columns, score_columns[1:]):
        is_declining &= round_for_comparison(col(later) - col(earlier)) < 0
    return lagged_panel.filter(is_declining).selectExpr(
        *CUSTOMER_PERIOD,
        f"{score_columns[-1]} AS start_score",
        "start_tier",
        "primacy_score",
        "tier",
    )


def _count_tier_transitions(panel: DataFrame) -> DataFrame:
    """Count customers per period and tier transition.

    Each panel row emits a transition into its tier, plus one to ``ABSENT`` next month if that month has no row.
    """
    adjacent_tiers = panel.select(
        "period",
        "tier",
        value_at_month_offset("tier", -1).alias("before"),
        value_at_month_offset("tier", 1).alias("after"),
    )
    transitions = adjacent_tiers.selectExpr(
        f"stack(2, period, coalesce(before, '{ABSENT}'), tier, "
        f"if(after IS NULL, add_months(period, 1), NULL), tier, '{ABSENT}') AS (period, from_tier, to_tier)"
    )
    return (
        transitions.filter("period IS NOT NULL")
        .groupBy(*transitions.columns)
        .agg(count("*").alias("customers"))
    )
