"""Product penetration, association rule and cohort retention reports.

The product reports pre-aggregate customers by basket. There are at most 2**13 baskets, so later stages do not grow
with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, lit, when

from mainbank.functions.baskets import (
    PRODUCT_BITS,
    explode_products,
    holds,
    product_names,
)
from mainbank.functions.dates import month_of, calendar_months_between
from mainbank.operators.combine import union_by_name, zero_fill
from mainbank.reports.population import ALL
from mainbank.workspace import materialize


def penetration_cube(
    panel: DataFrame, middle_income: int = 500_000, high_income: int = 1_500_000
) -> DataFrame:
    """Return the share of customers holding each product by period, tier and income band, with ``ALL`` subtotals."""
    income = col("income")
    income_band = (
        when(income == 0, "unknown")
        .when(income < middle_income, "low")
        .when(income < high_income, "middle")
        .otherwise("high")
    )
    basket_counts = panel.groupBy(
        "period", "tier", income_band.alias("income_band"), "basket"
    ).count()
    base_keys = ["period", "product"]
    grouping_sets = [
        [*base_keys, *dimensions]
        for dimensions in (["tier", "income_band"], ["tier"], ["income_band"], [])
    ]
    holder_count = when(holds("basket", col("bit")), col("count")).otherwise(0)
    return (
        basket_counts.select("*", explode_products())
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.sum("count").alias("customers"), F.sum(holder_count).alias("holders"))
        .fillna(ALL, ["tier", "income_band"])
        .withColumn("penetration", col("holders") / col("customers"))
    )


def bundle_rules(baskets: DataFrame, min_support_percent: int = 1) -> DataFrame:
    """Return association rules with a single-product consequent for itemsets that meet ``min_support_percent``."""
    bits = ", ".join(map(str, PRODUCT_BITS.values()))
    subsets = expr(
        f"aggregate(filter(array({bits}), bit -> (basket & bit) != 0), array(0), "
        "(found, bit) -> concat(found, transform(found, subset -> subset | bit)))"
    )
    # Every basket contains the empty itemset (bitmask 0), so its count is the total number of customers.
    itemset_counts = materialize(
        baskets.groupBy("basket")
        .count()
        .select(explode(subsets).alias("items"), "count")
        .groupBy("items")
        .agg(F.sum("count").alias("customers"))
    )
    total_customers = (
        itemset_counts.toDF("empty", "everyone")
        .filter("empty = 0")
        .select("everyone")
        .scalar()
    )
    return (
        itemset_counts.withColumn("everyone", total_customers)
        .filter(f"100 * customers >= {min_support_percent} * everyone")
        .select("*", explode_products())
        .filter("(items & bit) != 0 AND items != bit")
        .withColumn("given", expr("items ^ bit"))
        .join(itemset_counts.toDF("given", "with_given"), "given")
        .join(itemset_counts.toDF("bit", "with_product"), "bit")
        .select(
            product_names("given").alias("antecedent"),
            col("product").alias("consequent"),
            "customers",
            expr("customers / everyone AS support"),
            expr("customers / with_given AS confidence"),
            expr("(customers / with_given) / (with_product / everyone) AS lift"),
        )
    )


def customer_cohorts(holdings: DataFrame, lines: DataFrame) -> DataFrame:
    """Count listed and paying customers per loaded month and cohort (a customer's first month in ``holdings``)."""
    activity = union_by_name(
        [
            holdings.select(
                "customer_id",
                month_of("load_date").alias("month"),
                lit(1).alias("listed"),
            ),
            lines.filter("units = 1").select(
                "customer_id", "month", lit(1).alias("paying")
            ),
        ]
    )
    cohort = F.min(when(col("listed") == 1, col("month"))).over(
        Window.partitionBy("customer_id")
    )
    counts = materialize(
        activity.dropna(subset=["customer_id", "month"])
        .groupBy("customer_id", "month")
        .agg(F.max("listed").alias("listed"), F.max("paying").alias("paying"))
        .withColumn("cohort", cohort)
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(count("listed").alias("listed"), count("paying").alias("paying"))
    )
    loaded_months = counts.filter("listed > 0").agg(collect_set("month")).scalar()
    cohort_months = (
        counts.filter("month = cohort")
        .select(
            "cohort", col("listed").alias("cohort_size"), loaded_months.alias("months")
        )
        .select("cohort", "cohort_size", explode("months").alias("month"))
        .filter("month >= cohort")
    )
    return zero_fill(
        cohort_months.join(counts, ["cohort", "month"], "left"), ["listed", "paying"]
    ).select(
        "cohort",
        "month",
        calendar_months_between("cohort", "month").alias("age_months"),
        "cohort_size",
        "listed",
        "paying",
    )
