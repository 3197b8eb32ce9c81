"""Month-end product holdings per customer. Only customers in the holdings snapshot are scored."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from mainbank.functions.baskets import basket_from_flags
from mainbank.model import DEFAULT_MODEL, PRODUCTS, Model
from mainbank.operators.slices import get_latest_snapshot
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.plans.points import product_points

# The insurance flags are summed before nulls are filled, so any null flag sets ``insurance`` to 0.
_DERIVED_FLAGS = {
    "account_autopay": "if(autopay_count >= 1, 1, 0)",
    "insurance": "if(bigint(ins_protection) + ins_unemployment + ins_credit_life >= 1, 1, 0)",
}


def product_holdings(
    holdings_df: DataFrame, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return the distinct rows of 13 product flags in each period's latest snapshot, keeping conflicting rows."""
    return _month_end_flags(holdings_df, periods, model).distinct()


def customer_baskets(
    holdings_df: DataFrame, periods: Sequence[date], model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Aggregate the latest snapshot to one row per period and non-null customer.

    ``basket`` is a bitmask of the products in any of the customer's rows; ``product_points`` is the max across rows.
    """
    return (
        _month_end_flags(holdings_df, periods, model)
        .filter("customer_id IS NOT NULL")
        .groupBy(*CUSTOMER_PERIOD)
        .agg(
            bit_or(basket_from_flags()).alias("basket"),
            F.max(product_points(model)).alias("product_points"),
        )
    )


def _month_end_flags(
    holdings_df: DataFrame, periods: Sequence[date], model: Model
) -> DataFrame:
    flag_exprs = {
        product: _DERIVED_FLAGS.get(product, f"coalesce({product}, 0)")
        for product in PRODUCTS
    }
    snapshot_df = get_latest_snapshot(
        holdings_df, "load_date", model.calendar.spans("holdings", periods)
    )
    return snapshot_df.selectExpr(
        *CUSTOMER_PERIOD,
        *(f"{expr} AS {product}" for product, expr in flag_exprs.items()),
    )
