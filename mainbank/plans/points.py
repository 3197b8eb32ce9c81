"""Scoring formulas as column expressions over a feature row."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column

from mainbank.functions.numbers import assign_band, round_for_comparison, weighted_sum
from mainbank.model import Model, Tiers

# Maps each non-product contribution to the primacy score to its input feature.
FEATURE_BY_CONTRIBUTION = {
    "debt_points": "debt_share",
    "account_points": "account_txns_norm",
    "wallet_points": "wallet_share",
    "payment_points": "payment_txns_norm",
    "breadth_points": "categories_norm",
}
CONTRIBUTIONS = ("product_points", *FEATURE_BY_CONTRIBUTION)


def product_points(model: Model) -> Column:
    """Return the product contribution to the primacy score. Flag values above 1 are not capped."""
    groups = model.products.by_name().values()
    return weighted_sum(
        (product, group.points) for group in groups for product in group.products
    )


def holdings_score(model: Model) -> Column:
    """Return the reporting score based only on product holdings."""
    groups = model.products.by_name().values()
    return weighted_sum(
        (product, group.holdings_points)
        for group in groups
        for product in group.products
    )


def behaviour_points(model: Model) -> dict[str, Column]:
    """Return the contribution of each of the five behavioural features to the primacy score."""
    weights = asdict(model.primacy_score)
    return {
        name: weighted_sum([(feature, weights[feature])])
        for name, feature in FEATURE_BY_CONTRIBUTION.items()
    }


def behaviour_scores(model: Model) -> dict[str, Column]:
    """Return the reporting scores for share of debt, account usage and payments."""
    return {
        name: weighted_sum(asdict(getattr(model, name)).items())
        for name in ("debt_score", "account_score", "payments_score")
    }


def total_points() -> Column:
    """Sum the six contribution columns into the primacy score."""
    return weighted_sum((name, 1) for name in CONTRIBUTIONS)


def assign_tier(score: Column | str, tiers: Tiers) -> Column:
    """Map a primacy score to its tier."""
    return assign_band(round_for_comparison(score), tiers.bounds, tiers.labels)
