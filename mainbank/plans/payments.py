"""Build signed, categorized debit, credit and wallet payment lines and aggregate them into a monthly profile.

A *line* has ``channel``, ``txn_id``, ``customer_id``, ``txn_date``, ``month``, ``category``, a signed ``amount`` and
``units``, which is 1 for a purchase and -1 for a reversal. The line functions support batch and streaming DataFrames.

The two lookup tables have no broadcast hint: Spark broadcasts them when their measured size is below the broadcast
threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    upper,
    when,
)

from mainbank.functions.conditions import passes_all
from mainbank.functions.dates import month_of
from mainbank.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, cap, to_cents
from mainbank.functions.text import (
    as_code,
    as_decimal,
    code_in,
    is_number,
    map_labels,
    trim_whitespace,
)
from mainbank.model import DEFAULT_MODEL, Model, PaymentRules
from mainbank.operators.combine import union_by_name
from mainbank.operators.slices import assign_periods
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.sources import Sources

CHANNELS = ("debit", "credit", "wallet")
LINE_COLUMNS = {
    "channel": "string",
    "txn_id": "bigint",
    "customer_id": "bigint",
    "txn_date": "date",
    "month": "date",
    "category": "string",
    "amount": MONEY_TYPE,
    "units": "int",
}
_CATEGORY_MONTH = ("month", "customer_id", "category")
_NET = {"net_amount": MONEY_TOTAL_TYPE, "net_count": "bigint", "net_cents": "double"}
_CATEGORY_BITS = 64


def debit_filters(rules: PaymentRules) -> dict[str, Column]:
    """Return named filters that keep completed or reversed debit transactions."""
    return {"step": col("step").isin(rules.debit_purchase, rules.debit_reversal)}


def credit_filters(rules: PaymentRules) -> dict[str, Column]:
    """Return named filters that keep credit spend with a numeric, non-internal merchant code."""
    return {
        "merchant_code": is_number("merchant_code")
        & ~code_in("merchant_code", rules.internal_merchants),
        "txn_type": trim_whitespace("txn_type").isin(*rules.credit_types),
    }


def wallet_filters(rules: PaymentRules) -> dict[str, Column]:
    """Return named filters that keep approved wallet purchases, reversals and voids at the group's shops."""
    return {
        "response_code": col("response_code") == rules.wallet_approved,
        "message_type": col("message_type").isin(
            rules.wallet_purchase, rules.wallet_reversal, rules.wallet_void
        ),
        "commerce_code": col("commerce_code").isin(*rules.wallet_shops),
    }


def override_codes(merchants: DataFrame, rules: PaymentRules) -> DataFrame:
    """Return the non-null category codes of the override merchant."""
    matched = merchants.filter(upper("name").like(rules.override_merchant)).filter(
        "category_code IS NOT NULL"
    )
    return matched.selectExpr("category_code AS override_code")


def debit_lines(
    sources: Sources, rules: PaymentRules = DEFAULT_MODEL.payments
) -> DataFrame:
    """Build debit-card payment lines.

    The category lookup joins on strings, so ``'007'`` does not match code 7. The override compares codes numerically.
    """
    lookup = sources["category_map"].selectExpr(
        "category_code AS code", "string(category_code) AS text", "category"
    )
    txns = sources["debit_txns"].filter(passes_all(debit_filters(rules)))
    return _to_payment_lines(
        txns.join(lookup, trim_whitespace("category_code") == col("text"), "left"),
        channel="debit",
        category=_card_category(
            coalesce("code", as_code("category_code")), sources["merchants"], rules
        ),
        is_reversal=col("step") == rules.debit_reversal,
        amount=col("amount"),
    )


def credit_lines(
    sources: Sources, rules: PaymentRules = DEFAULT_MODEL.payments
) -> DataFrame:
    """Build credit-card payment lines, attributed to the primary cardholder."""
    txns = sources["credit_txns"].filter(passes_all(credit_filters(rules)))
    return _to_payment_lines(
        txns.join(sources["category_map"], "category_code", "left"),
        channel="credit",
        category=_card_category(col("category_code"), sources["merchants"], rules),
        is_reversal=col("sign") == rules.credit_reversal_sign,
        amount=col("amount"),
    )


def wallet_lines(
    sources: Sources, rules: PaymentRules = DEFAULT_MODEL.payments
) -> DataFrame:
    """Build wallet payment lines. A reversal negates the full purchase amount; a void only the voided amount."""
    is_void = col("message_type") == rules.wallet_void
    return _to_payment_lines(
        sources["wallet_txns"].filter(passes_all(wallet_filters(rules))),
        channel="wallet",
        category=map_labels(
            "commerce_name", rules.wallet_categories, rules.wallet_other_category
        ),
        is_reversal=col("message_type") != rules.wallet_purchase,
        amount=when(is_void, as_decimal("void_amount", MONEY_TYPE)).otherwise(
            col("amount")
        ),
    )


def payment_lines(
    sources: Sources, rules: PaymentRules = DEFAULT_MODEL.payments
) -> DataFrame:
    """Union the payment lines of all three channels.

    Redelivered rows are not deduplicated, and a category code that is mapped twice produces two lines.
    """
    return union_by_name(
        build_lines(sources, rules)
        for build_lines in (debit_lines, credit_lines, wallet_lines)
    )


def select_net_values(lines: DataFrame) -> DataFrame:
    """Select the grouping keys and net measures, using the same column names as the aggregated output.

    ``net_cents`` is ``net_amount`` in cents, as used for scoring. Spark prunes whichever column a plan does not read.
    """
    return lines.select(
        *_CATEGORY_MONTH,
        col("amount").alias("net_amount"),
        col("units").alias("net_count"),
        to_cents("amount").alias("net_cents"),
    )


def sum_by_category_month(net_values: DataFrame) -> DataFrame:
    """Sum ``select_net_values`` output by month, customer and category, keeping groups that net to zero."""
    return net_values.groupBy(*_CATEGORY_MONTH).agg(*_build_net_aggregates(net_values))


def common_categories(
    sources: Sources, rules: PaymentRules = DEFAULT_MODEL.payments
) -> list[str]:
    """Return the categories configured in ``rules``, followed by those with the most codes in the lookup table."""
    configured = [
        rules.override_category,
        rules.wallet_other_category,
        *dict(rules.wallet_categories).values(),
    ]
    code_counts = (
        sources["category_map"]
        .groupBy("category")
        .count()
        .orderBy(desc("count"), "category")
    )
    labels = dict.fromkeys(
        [*configured, *(row.category for row in code_counts.take(_CATEGORY_BITS))]
    )
    return [label for label in labels if label is not None]


def monthly_breadth(net_values: DataFrame, common: Sequence[str] = ()) -> DataFrame:
    """Sum ``select_net_values`` output by customer and month, and count the distinct ``categories``.

    Unmapped spend is included in the totals but not in the category count. A category that nets to zero still counts.

    ``common`` is an optimization and does not affect the result. Its first 64 categories are shuffled as a bitmask in
    one row per customer and month, while every other category needs a separate row.
    """
    position = array_position(
        lit(list(common[:_CATEGORY_BITS])).cast("array<string>"), col("category")
    )
    encoded = net_values.withColumn("place", position).withColumns(
        {
            "bits": expr("if(place > 0, shiftleft(1L, int(place) - 1), 0L)"),
            "category": expr("if(place > 0, NULL, category)"),
        }
    )
    subtotals = encoded.groupBy(*_CATEGORY_MONTH).agg(
        bit_or("bits").alias("bits"), *_build_net_aggregates(net_values)
    )
    category_count = expr(
        "count(category) + coalesce(bit_count(bit_or(bits)), 0) AS categories"
    )
    return subtotals.groupBy("customer_id", "month").agg(
        category_count, *_build_net_aggregates(net_values)
    )


def payment_profile(
    breadth: DataFrame, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute mean ``categories``, ``spend`` and capped ``payment_txns`` over the window's months with payments."""
    return (
        assign_periods(breadth, "month", model.calendar.windows(periods))
        .groupBy(*CUSTOMER_PERIOD)
        .agg(
            count("*").alias("active_months"),
            avg("categories").alias("categories"),
            (avg("net_cents") / 100).alias("spend"),
            cap(avg("net_count"), model.payments.txns_cap).alias("payment_txns"),
        )
    )


def _build_net_aggregates(df: DataFrame) -> list[Column]:
    return [
        expr(f"CAST(sum({name}) AS {_NET[name]}) AS {name}")
        for name in df.columns
        if name in _NET
    ]


def _card_category(code: Column, merchants: DataFrame, rules: PaymentRules) -> Column:
    return when(
        code.isin(override_codes(merchants, rules)), rules.override_category
    ).otherwise(col("category"))


def _to_payment_lines(
    txns: DataFrame, channel: str, category: Column, is_reversal: Column, amount: Column
) -> DataFrame:
    return txns.select(
        lit(channel).alias("channel"),
        "txn_id",
        "customer_id",
        "txn_date",
        month_of("txn_date").alias("month"),
        category.alias("category"),
        when(is_reversal, -amount).otherwise(amount).alias("amount"),
        when(is_reversal, -1).otherwise(1).alias("units"),
    ).filter("txn_date IS NOT NULL")
