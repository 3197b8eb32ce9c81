"""What-if analysis: score one period under several models to assess a change before applying it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from mainbank.model import Model
from mainbank.operators.combine import union_by_name
from mainbank.periods import Calendar
from mainbank.plans.features import LedgerTotals, ledger_totals, scaled_activity
from mainbank.plans.panel import customer_panel
from mainbank.plans.points import behaviour_scores
from mainbank.sources import Sources
from mainbank.workspace import materialize

BASELINE = "baseline"

STANDARD_CHANGES = {
    BASELINE: {},
    "as_documented": {
        "income": {"overspend_share": 0.0},
        "payments_score": {"wallet_share": 400},
    },
    "debt_lag_2": {"calendar": {"debt_lag_months": 2}},
    "window_6": {"calendar": {"window_months": 6}},
}


def compare_models(
    sources: Sources, period: date, models: Mapping[str, Model]
) -> DataFrame:
    """Return each customer's highest scores and tier under each model, flagging tier changes from ``BASELINE``.

    Models with the same account and payment rules share one scan of the ledgers. If they also use the same scoring
    window, they reuse the activity features.
    """
    if BASELINE not in models:
        raise ValueError(f"one of the models must be named {BASELINE}")
    windows = [model.calendar.window(period) for model in models.values()]

    @cache
    def get_ledger_totals(rules: Model) -> LedgerTotals:
        return LedgerTotals(*map(materialize, ledger_totals(sources, windows, rules)))

    @cache
    def get_scaled_activity(rules: Model, calendar: Calendar) -> DataFrame:
        return scaled_activity(
            sources,
            [period],
            replace(rules, calendar=calendar),
            get_ledger_totals(rules),
        )

    def score_scenario(name: str, model: Model) -> DataFrame:
        ledger_rules = Model(accounts=model.accounts, payments=model.payments)
        ledger_calendar = replace(model.calendar, debt_lag_months=0)
        panel = customer_panel(
            sources, [period], model, get_scaled_activity(ledger_rules, ledger_calendar)
        )
        payments_score = behaviour_scores(model)["payments_score"].alias(
            "payments_score"
        )
        return panel.select(
            lit(name).alias("scenario"),
            "customer_id",
            "primacy_score",
            payments_score,
            "tier",
        )

    baseline_tier = F.max(when(col("scenario") == BASELINE, col("tier"))).over(
        Window.partitionBy("customer_id")
    )
    scenario_scores = union_by_name(
        score_scenario(name, model) for name, model in models.items()
    )
    return scenario_scores.withColumn("tier_changed", col("tier") != baseline_tier)
