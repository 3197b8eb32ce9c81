"""Predict which customers will drop a tier or churn by the next close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, log1p

from mainbank.functions.text import map_labels
from mainbank.learning.linear import fit_logistic
from mainbank.model import Tiers
from mainbank.plans.points import CONTRIBUTIONS
from mainbank.reports.movements import value_at_month_offset, tier_level
from mainbank.workspace import materialize


def predict_downgrade_risk(
    panel: DataFrame, period: date, tiers: Tiers, penalty: float = 0.01
) -> DataFrame:
    """Predict downgrade ``risk`` for customers above the lowest tier in ``period``, training on earlier periods.

    ``downgraded`` is the actual outcome from the panel's next period, which is excluded from training. The model is
    a logistic regression on the score's margin above its tier threshold, its contributions and its latest change.
    """
    margin = col("primacy_score") - map_labels(
        "tier", zip(tiers.labels[1:], tiers.bounds)
    )
    behaviour_points = (
        greatest(col("primacy_score") - col("product_points"), lit(0)) + 1
    )
    derived_features = {
        "margin": margin,
        "log_margin": log1p(margin),
        "margin_to_behaviour": least(margin / behaviour_points, lit(1)),
        "last_change": expr("coalesce(primacy_score - previous_score, 0)"),
    }
    feature_cols = [*derived_features, *CONTRIBUTIONS]
    retains_tier = tier_level("next_tier", tiers) >= tier_level("tier", tiers)
    labeled_df = materialize(
        panel.withColumns(
            {
                "next_tier": value_at_month_offset("tier", 1),
                "previous_score": value_at_month_offset("primacy_score", -1),
            }
        )
        .filter((col("tier") != tiers.labels[0]) & (col("period") <= period))
        .withColumns({**derived_features, "downgraded": ~retains_tier.eqNullSafe(True)})
        .select("period", "customer_id", "tier", "downgraded", *feature_cols)
    )
    train_df = labeled_df.filter(col("period") < period)
    num_examples, num_downgraded = train_df.selectExpr(
        "count(*)", "count_if(downgraded)"
    ).first()
    if 0 < num_downgraded < num_examples:
        risk = fit_logistic(
            train_df, feature_cols, col("downgraded"), penalty
        ).probability()
    else:
        risk = lit((num_downgraded + 1) / (num_examples + 2))
    return labeled_df.filter(col("period") == period).select(
        "customer_id", "tier", "downgraded", risk.alias("risk")
    )
