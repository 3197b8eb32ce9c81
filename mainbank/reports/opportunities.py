"""Cross-sell and debt refinancing opportunity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from mainbank.functions.baskets import count_held_products
from mainbank.functions.numbers import MONEY_TOTAL_TYPE, round_for_comparison
from mainbank.functions.text import map_labels
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.operators.ordered import top_n_per_group
from mainbank.plans.debt import own_debt
from mainbank.plans.keys import CUSTOMER_PERIOD


def next_tier_gap(panel: DataFrame, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Return each customer's gap to their tier's upper bound and the lowest-scoring product group that exceeds it.

    Top-tier customers are excluded. ``options`` counts the group's products that the customer does not hold yet.
    """
    upper_bound = map_labels("tier", zip(model.tiers.labels, model.tiers.bounds))
    gaps = panel.filter(upper_bound.isNotNull()).withColumn(
        "gap", round_for_comparison(upper_bound - col("primacy_score"))
    )
    upgrade_group = lit(None)
    option_count = lit(0)
    for name, group in sorted(
        model.products.by_name().items(), key=lambda item: -item[1].points
    ):
        missing_count = len(group.products) - count_held_products(
            "basket", group.products
        )
        can_upgrade = (missing_count > 0) & (col("gap") < group.points)
        upgrade_group = when(can_upgrade, name).otherwise(upgrade_group)
        option_count = when(can_upgrade, missing_count).otherwise(option_count)
    return gaps.select(
        *CUSTOMER_PERIOD,
        "tier",
        "gap",
        upgrade_group.alias("lifting_group"),
        option_count.alias("options"),
    )


def debt_prospects(panel: DataFrame, per_tier: int = 100) -> DataFrame:
    """Return the top customers per period and tier by debt owed to other lenders."""
    outside_debt = (col("market_debt") - own_debt()).cast(MONEY_TOTAL_TYPE)
    prospects = panel.withColumn("outside_debt", outside_debt).filter(
        "outside_debt > 0"
    )
    top_prospects = top_n_per_group(
        prospects, ["period", "tier"], [desc("outside_debt"), "customer_id"], per_tier
    )
    return top_prospects.select(
        "period", "tier", "position", "customer_id", "outside_debt", "debt_share"
    )
