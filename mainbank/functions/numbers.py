"""Numeric expressions for clamping, ratios, weighted sums and banding."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def zero_if_null(column: str) -> Column:
    """Replace nulls with 0, preserving the column's type."""
    return expr(f"coalesce(`{column}`, 0)")


def cap(value: Column, upper: float) -> Column:
    """Cap the value at ``upper``. Unlike ``least``, this preserves nulls."""
    return when(value > upper, upper).otherwise(value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value between ``lower`` and ``upper``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def zero_if_below(total: Column, threshold: float) -> Column:
    """Return the total if it is at least ``threshold``, or 0 if it is smaller, negative or null."""
    return when(total >= threshold, total).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if either is null or ``denominator`` is 0.

    Decimals are cast to double because Spark's decimal division can reduce the scale to as few as six digits.
    """
    return coalesce(
        try_divide(numerator.cast("double"), denominator.cast("double")), lit(0.0)
    )


def to_cents(amount_col: str) -> Column:
    """Convert a monetary column to whole cents, stored as a double.

    Sums are exact and order-independent up to 2**53 cents, do not overflow beyond that, and are much cheaper to
    compute than with a high-precision decimal.
    """
    return expr(f"rint(double(`{amount_col}`) * 100)")


def weighted_sum(weights: Iterable[tuple[str, float]]) -> Column:
    """Return the sum of ``weight * column`` as a double, adding the terms in the given order."""
    terms = [f"{float(weight)}D * `{column}`" for column, weight in weights if weight]
    return expr(" + ".join(terms) or "0D")


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so that floating-point error does not affect comparisons, ties or bands."""
    return F.round(value, 9)


def assign_band(
    value: Column, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first upper bound >= ``value``, or the last label if there is none. Preserves nulls."""
    result = when(value.isNotNull(), labels[-1])
    for bound, label in reversed(list(zip(upper_bounds, labels))):
        result = when(value <= bound, label).otherwise(result)
    return result
