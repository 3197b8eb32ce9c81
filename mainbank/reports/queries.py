"""Report queries over a directory of source tables.

When ``scores`` (the path or catalog name of a score table) is given, a query reads it instead of recomputing scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mainbank.defaults import HISTORY_PERIODS, OPEN_PERIOD, PERIOD
from mainbank.jobs.panels import load_panel
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.periods import month_end
from mainbank.plans.holdings import customer_baskets
from mainbank.plans.payments import payment_lines
from mainbank.reports import (
    cards,
    households,
    movements,
    opportunities,
    population,
    products,
    sketches,
    spending,
)
from mainbank.sinks import ParquetTable
from mainbank.sources import Sources
from mainbank.workspace import new_scratch_path


def tier_distribution(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Return the management report of customer counts and score statistics per month and tier."""
    return population.tier_distribution(
        load_panel(spark, data_dir, periods, model, scores)
    )


def tier_migration(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Count monthly tier transitions, including customers entering and leaving the panel."""
    return movements.tier_migration(
        load_panel(spark, data_dir, periods, model, scores), min(periods), max(periods)
    )


def tier_outlook(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Forecast the tier distribution of current customers for each of the next twelve months."""
    return movements.tier_outlook(
        load_panel(spark, data_dir, periods, model, scores), max(periods), model.tiers
    )


def tier_spells(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Return each customer's runs of consecutive months in the same tier."""
    return movements.tier_spells(
        load_panel(spark, data_dir, periods, model, scores), max(periods), model.tiers
    )


def score_change_drivers(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Return the score contribution with the largest month-over-month change per customer and period."""
    return movements.largest_changes(
        load_panel(spark, data_dir, periods, model, scores)
    )


def primacy_decline_alerts(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Find customers with a large score decline over three consecutive months."""
    return movements.decline_alerts(load_panel(spark, data_dir, periods, model, scores))


def score_drift(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Measure drift in the score and its contributions relative to the first month."""
    return population.score_drift(
        load_panel(spark, data_dir, periods, model, scores), periods
    )


def approx_score_cutoffs(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = HISTORY_PERIODS,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Return approximate monthly score percentiles for comparison with the fixed tier bounds."""
    return population.score_cutoffs(load_panel(spark, data_dir, periods, model, scores))


def score_percentile_ranks(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Return each customer's exact rank, percentile and decile."""
    return population.percentile_ranks(
        load_panel(spark, data_dir, [period], model, scores)
    ).drop("period")


def tier_review_sample(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Return a deterministic sample of each tier for manual review."""
    return population.review_sample(
        load_panel(spark, data_dir, [period], model, scores)
    ).drop("period")


def next_tier_gap(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Return each customer's score gap to the next tier and the product group that would close it."""
    return opportunities.next_tier_gap(
        load_panel(spark, data_dir, [period], model, scores), model
    ).drop("period")


def debt_capture_prospects(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Return the top 100 prospects per tier for refinancing debt owed to other lenders."""
    return opportunities.debt_prospects(
        load_panel(spark, data_dir, [period], model, scores)
    ).drop("period")


def product_penetration_cube(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Return product penetration by tier and income band."""
    return products.penetration_cube(
        load_panel(spark, data_dir, [period], model, scores)
    ).drop("period")


def product_bundle_rules(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return product association rules for cross-selling."""
    return products.bundle_rules(
        customer_baskets(
            Sources.from_folder(spark, data_dir)["holdings"], [period], model
        )
    )


def new_customer_cohorts(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return retention and purchase activity for each monthly cohort of new customers."""
    sources = Sources.from_folder(spark, data_dir)
    return products.customer_cohorts(
        sources["holdings"], payment_lines(sources, model.payments)
    )


def spend_rollup(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return net spend and customer counts by month, channel and category, with subtotals."""
    return spending.spend_rollup(_load_payment_lines(spark, data_dir, model))


def customer_top_categories(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return each customer's top three spend categories in the period's window."""
    return spending.top_categories(
        _load_window_payment_lines(spark, data_dir, period, model)
    )


def customer_channel_mix(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Return each customer's spend breakdown by channel in the period's window."""
    return spending.channel_mix(
        _load_window_payment_lines(spark, data_dir, period, model), month_end(period)
    )


def rolling_spend_90_days(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return daily payment features over a trailing 90-day window."""
    return spending.rolling_spend(_load_payment_lines(spark, data_dir, model), days=90)


def debit_reversal_matching(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return each debit reversal with its matching purchase, if any."""
    return cards.match_reversals(
        Sources.from_folder(spark, data_dir)["debit_txns"], model.payments
    )


def recurring_card_charges(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Detect credit card charges that recur monthly."""
    return cards.find_recurring_charges(
        Sources.from_folder(spark, data_dir)["credit_txns"], model.payments
    )


def approx_category_reach(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[date] = (*HISTORY_PERIODS, OPEN_PERIOD),
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Write monthly buyer sketches per category and use them to estimate each period's distinct buyers."""
    table = ParquetTable(
        spark,
        target or new_scratch_path(spark, "buyer_sketches"),
        sketches.SKETCH_COLUMNS,
    )
    table.overwrite(
        sketches.buyer_sketches(_load_payment_lines(spark, data_dir, model))
    )
    return sketches.category_reach(table.read(), model.calendar.windows(periods))


def approx_ticket_quantiles(
    spark: SparkSession, data_dir: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return approximate purchase amount quantiles per channel and category."""
    return sketches.ticket_quantiles(_load_payment_lines(spark, data_dir, model))


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts responsible for a large share of all account transactions."""
    return sketches.find_heavy_hitter_accounts(
        Sources.from_folder(spark, data_dir)["account_txns"]
    )


def joint_account_households(
    spark: SparkSession, data_dir: str, period: date = PERIOD
) -> DataFrame:
    """Return each account holder's household as of the start of the period."""
    return households.build_households(
        Sources.from_folder(spark, data_dir)["accounts"], period
    )


def household_primacy(
    spark: SparkSession,
    data_dir: str,
    period: date = PERIOD,
    model: Model = DEFAULT_MODEL,
    scores: str | None = None,
) -> DataFrame:
    """Return primacy metrics aggregated by household."""
    panel = load_panel(spark, data_dir, [period], model, scores)
    return households.household_primacy(
        panel, Sources.from_folder(spark, data_dir)["accounts"], period, model.tiers
    )


def _load_payment_lines(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    return payment_lines(Sources.from_folder(spark, data_dir), model.payments)


def _load_window_payment_lines(
    spark: SparkSession, data_dir: str, period: date, model: Model
) -> DataFrame:
    return payment_lines(
        Sources.from_folder(spark, data_dir).dated(model.calendar.window(period)),
        model.payments,
    )
