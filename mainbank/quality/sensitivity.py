"""Measure the sensitivity of scores to outlier customers and duplicate row deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from mainbank.functions.dates import in_date_spans
from mainbank.functions.numbers import round_for_comparison
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.operators.combine import union_by_name
from mainbank.operators.versions import get_latest_versions_where
from mainbank.plans.features import SCALED_ACTIVITY, activity_features
from mainbank.plans.panel import customer_panel
from mainbank.sources import Sources
from mainbank.sources.schemas import LEDGERS


def scale_bounds(
    sources: Sources, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return the minimum and maximum per period and scaled feature, with customer counts at each bound and in total.

    Net payments have no lower bound, so one customer with many refunds can inflate every other customer's points.
    This appears as a low ``minimum`` with ``at_minimum`` of 1. Rows with a null customer ID count as a single
    customer, as they do in scoring.
    """
    long_df = union_by_name(activity_features(sources, periods, model)).unpivot(
        "period", list(SCALED_ACTIVITY), "feature", "x"
    )
    return (
        long_df.dropna()
        .groupBy("period", "feature", "x")
        .count()
        .groupBy("period", "feature")
        .agg(
            F.min("x").alias("minimum"),
            min_by("count", "x").alias("at_minimum"),
            F.max("x").alias("maximum"),
            max_by("count", "x").alias("at_maximum"),
            F.sum("count").alias("customers"),
        )
    )


def redelivery_impact(
    sources: Sources, period: date, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compare each customer's score with the score computed from only the latest version of each transaction.

    The period close does not deduplicate, so a redelivered or corrected transaction is counted more than once.
    """
    in_window = in_date_spans("txn_date", model.calendar.window(period))
    deduped_sources = sources.replacing(
        {name: get_latest_versions_where(sources[name], in_window) for name in LEDGERS}
    )
    corrected_scores = customer_panel(deduped_sources, [period], model).selectExpr(
        "customer_id", "primacy_score AS corrected_score", "tier AS corrected_tier"
    )
    return (
        customer_panel(sources, [period], model)
        .join(corrected_scores, "customer_id")
        .select(
            "customer_id",
            "primacy_score",
            "tier",
            "corrected_score",
            "corrected_tier",
            round_for_comparison(col("primacy_score") - col("corrected_score")).alias(
                "overstated_by"
            ),
        )
    )
