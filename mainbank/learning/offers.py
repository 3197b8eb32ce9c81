"""Recommend the products each customer is most likely to adopt next."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, posexplode

from mainbank.functions.baskets import PRODUCT_BITS, explode_products, holds
from mainbank.functions.text import map_labels
from mainbank.learning.linear import LinearModel
from mainbank.reports.movements import value_at_month_offset
from mainbank.workspace import materialize


def fit_uptake_models(
    baskets: DataFrame, smoothing: float = 20
) -> dict[str, LinearModel]:
    """Fit one model per product for the log probability of uptake within a month, given the other products held.

    Each is a naive Bayes model: the product's base rate times a factor for the presence or absence of each other
    product. ``smoothing`` is a pseudocount that shrinks factors estimated from small samples towards 1.
    """
    transitions = baskets.select(
        "basket", value_at_month_offset("basket", 1).alias("next_basket")
    ).dropna()
    transition_counts = transitions.groupBy("basket", "next_basket").count()
    opportunities = (
        transition_counts.select("*", explode_products())
        .filter("(basket & bit) = 0")
        .selectExpr(
            "product",
            "basket",
            "`count` AS chances",
            "if((next_basket & bit) != 0, `count`, 0) AS takers",
        )
    )
    totals = opportunities.groupBy("product").agg(
        F.sum("chances").alias("chances"),
        F.sum("takers").alias("takers"),
        *(
            expr(
                f"sum(if((basket & {bit}) != 0, {count_col}, 0)) AS {count_col}_with_{other_product}"
            )
            for other_product, bit in PRODUCT_BITS.items()
            for count_col in ("chances", "takers")
        ),
    )
    fitted_models = {
        row.product: _build_uptake_model(row, smoothing) for row in totals.collect()
    }
    fallback_model = LinearModel(
        min((model.intercept for model in fitted_models.values()), default=0.0)
    )
    return {
        product: fitted_models.get(product, fallback_model) for product in PRODUCT_BITS
    }


def recommend_offers(
    customers: DataFrame, models: dict[str, LinearModel], top_n: int = 3
) -> DataFrame:
    """Expand each customer row into up to ``top_n`` offers for products not in its ``basket``, ranked by propensity."""
    product_flags = {
        product: expr(f"int((basket & {bit}) != 0)")
        for product, bit in PRODUCT_BITS.items()
    }
    propensities = {
        f"{product}_chance": exp(model.value()) for product, model in models.items()
    }
    candidates_sql = ", ".join(
        f"if({product} = 0, struct(-{product}_chance AS rank, '{product}' AS product), NULL)"
        for product in models
    )
    top_offers = posexplode(
        expr(f"slice(sort_array(array_compact(array({candidates_sql}))), 1, {top_n})")
    )
    return (
        customers.withColumns(product_flags)
        .withColumns(propensities)
        .select(*customers.columns, top_offers.alias("index", "offer"))
        .selectExpr(
            *customers.columns,
            "index + 1 AS position",
            "offer.product",
            "-offer.rank AS propensity",
        )
    )


def backtest_offers(
    baskets: DataFrame, period: date, outcome_period: date
) -> DataFrame:
    """Generate offers using data through ``period`` and flag whether each was ``taken`` by ``outcome_period``.

    ``baskets`` is the output of ``customer_baskets`` for the training months and ``outcome_period``.
    """
    baskets = materialize(baskets.select("period", "customer_id", "basket"))
    models = fit_uptake_models(baskets.filter(col("period") <= period))
    outcomes = baskets.filter(col("period") == outcome_period).selectExpr(
        "customer_id", "basket AS outcome"
    )
    customers = baskets.filter(col("period") == period).join(
        outcomes, "customer_id", "left"
    )
    is_adopted = holds(
        "outcome", map_labels("product", PRODUCT_BITS.items())
    ).eqNullSafe(True)
    offers = recommend_offers(customers, models)
    return offers.select(
        "customer_id", "position", "product", "propensity", is_adopted.alias("taken")
    )


def _build_uptake_model(totals: Row, smoothing: float) -> LinearModel:
    base_rate = (totals.takers + 0.5) / (totals.chances + 1)

    def compute_log_lift(adoptions: int, opportunities: int) -> float:
        return math.log(
            (adoptions + smoothing) / (opportunities * base_rate + smoothing)
        )

    intercept, coefficients = math.log(base_rate), {}
    for other_product in PRODUCT_BITS:
        adoptions, opportunities = (
            totals[f"takers_with_{other_product}"],
            totals[f"chances_with_{other_product}"],
        )
        log_lift_if_absent = compute_log_lift(
            totals.takers - adoptions, totals.chances - opportunities
        )
        intercept += log_lift_if_absent
        coefficients[other_product] = (
            compute_log_lift(adoptions, opportunities) - log_lift_if_absent
        )
    return LinearModel(intercept, coefficients)
