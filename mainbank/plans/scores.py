"""Build the published primacy score output: the feature columns, five scores and the tier."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from mainbank.model import DEFAULT_MODEL, Model
from mainbank.plans.features import (
    LedgerTotals,
    customer_features,
    join_debt_and_activity,
    scaled_activity,
)
from mainbank.plans.holdings import product_holdings
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.plans.points import (
    CONTRIBUTIONS,
    behaviour_points,
    behaviour_scores,
    holdings_score,
    product_points,
    assign_tier,
    total_points,
)
from mainbank.sources import Sources


def score_features(features: DataFrame, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Add the four reporting scores, ``primacy_score`` and ``tier`` to feature rows."""
    return (
        features.withColumns(
            {
                "holdings_score": holdings_score(model),
                **behaviour_scores(model),
                "product_points": product_points(model),
                **behaviour_points(model),
            }
        )
        .withColumn("primacy_score", total_points())
        .withColumn("tier", assign_tier("primacy_score", model.tiers))
        .drop(*CONTRIBUTIONS)
    )


def primacy_scores(
    sources: Sources,
    periods: Sequence[date],
    model: Model = DEFAULT_MODEL,
    totals: LedgerTotals | None = None,
) -> DataFrame:
    """Return the 34-column score rows for ``periods``. Each period's results are independent of the others."""
    return score_features(customer_features(sources, periods, model, totals), model)


def component_scores(
    sources: Sources, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return the distinct sets of the four reporting scores per customer and period, excluding null customer IDs."""
    scores = {"holdings_score": holdings_score(model), **behaviour_scores(model)}
    if any(
        weights.wallet_share
        for weights in (model.debt_score, model.account_score, model.payments_score)
    ):
        features = customer_features(sources, periods, model)
    else:
        holdings = product_holdings(sources["holdings"], periods, model)
        features = join_debt_and_activity(
            holdings, scaled_activity(sources, periods, model), sources, periods, model
        )
    return (
        features.filter("customer_id IS NOT NULL")
        .withColumns(scores)
        .select(*CUSTOMER_PERIOD, *scores)
        .distinct()
    )
