"""Summarize stored score history and compare scores before and after a rerun."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, max_by

from mainbank.jobs.close import close_month
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.periods import Span
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.plans.points import assign_tier
from mainbank.sinks import ScoreTable
from mainbank.sources import Sources
from mainbank.workspace import materialize


def summarize_history(scores: DataFrame, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Return the scored periods, min/max/mean score and latest tier for each non-null customer ID.

    Statistics are based on the customer's highest score in each period.
    """
    return (
        _max_scores(scores, "score")
        .groupBy("customer_id")
        .agg(
            count("*").alias("periods"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            avg("score").alias("mean_score"),
            assign_tier(max_by("score", "period"), model.tiers).alias("last_tier"),
        )
    )


def rerun_close(
    sources: Sources,
    run_date: date,
    table: ScoreTable,
    report_span: Span,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Rerun the close for ``run_date`` and return the before and after scores for the periods in ``report_span``."""
    before = materialize(_max_scores(table.read(*report_span), "first_score"))
    close_month(sources, run_date, table, model)
    after = _max_scores(table.read(*report_span), "final_score")
    return (
        before.join(after, CUSTOMER_PERIOD, "full")
        .select(
            *CUSTOMER_PERIOD,
            "first_score",
            assign_tier("first_score", model.tiers).alias("first_tier"),
            "final_score",
            assign_tier("final_score", model.tiers).alias("final_tier"),
        )
        .withColumn("tier_changed", expr("first_tier IS DISTINCT FROM final_tier"))
    )


def _max_scores(scores: DataFrame, output_col: str) -> DataFrame:
    return (
        scores.filter("customer_id IS NOT NULL")
        .groupBy(*CUSTOMER_PERIOD)
        .agg(F.max("primacy_score").alias(output_col))
    )
