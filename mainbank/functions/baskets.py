"""Encode a customer's product set as a *basket*: an integer bitmask with one bit per product.

Baskets are unioned with ``bit_or`` and compared with bitwise operations, so product sets aggregate in fixed-width rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, inline

from mainbank.model import PRODUCTS

PRODUCT_BITS = {
    product: 1 << position for position, product in enumerate(sorted(PRODUCTS))
}


def basket_from_flags() -> Column:
    """Build a basket bitmask from the product columns whose value is at least 1."""
    return expr(
        " | ".join(
            f"if({product} >= 1, {bit}, 0)" for product, bit in PRODUCT_BITS.items()
        )
    )


def holds(basket_col: str, bit: Column | int) -> Column:
    """Return whether the given product bit is set in the basket."""
    return col(basket_col).bitwiseAND(bit) != 0


def count_held_products(basket_col: str, products: Iterable[str] = PRODUCTS) -> Column:
    """Count how many of ``products`` are in the basket."""
    return expr(
        f"bit_count(`{basket_col}` & {sum(PRODUCT_BITS[product] for product in set(products))})"
    )


def explode_products() -> Column:
    """Explode each row into one row per product, with the ``product`` name and its ``bit``."""
    product_structs = ", ".join(
        f"struct('{product}' AS product, {bit} AS bit)"
        for product, bit in PRODUCT_BITS.items()
    )
    return inline(expr(f"array({product_structs})"))


def product_names(basket_col: str) -> Column:
    """Return the basket's product names as a comma-separated string, in alphabetical order."""
    names = ", ".join(
        f"if((`{basket_col}` & {bit}) != 0, '{product}', NULL)"
        for product, bit in PRODUCT_BITS.items()
    )
    return expr(f"concat_ws(',', {names})")
