"""Impute income for customers with no income estimate, who would otherwise get a wallet share of zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, lit, log, nullifzero, when

from mainbank.functions.baskets import PRODUCT_BITS, holds
from mainbank.functions.numbers import MONEY_TYPE, clamp
from mainbank.learning.linear import fit_ridge
from mainbank.model import IncomeRules
from mainbank.plans.debt import own_debt
from mainbank.workspace import materialize

_AMOUNT_FEATURES = ("market_debt", "own_debt", "spend")
_COUNT_FEATURES = ("account_txns", "payment_txns", "categories")


def impute_income(
    panel: DataFrame,
    rules: IncomeRules,
    holdout_modulus: int = 5,
    penalty: float = 0.001,
) -> DataFrame:
    """Compute ``predicted_income`` for each customer in a single-period panel using ridge regression on log income.

    Features cover products, debts and activity, excluding anything derived from income. Customers with a known
    income whose ID is a multiple of ``holdout_modulus`` are held out as the ``test`` split.
    """
    features = {
        **{
            f"has_{product}": holds("basket", bit).cast("int")
            for product, bit in PRODUCT_BITS.items()
        },
        **{f"has_{name}": expr(f"int({name} > 0)") for name in _AMOUNT_FEATURES},
        **{
            f"log_{name}": expr(f"log1p(greatest({name}, 0))")
            for name in (*_AMOUNT_FEATURES, *_COUNT_FEATURES)
        },
    }
    is_holdout = col("customer_id") % holdout_modulus == 0
    split = (
        when(col("income") == 0, "missing").when(is_holdout, "test").otherwise("train")
    )
    inputs = panel.withColumn("own_debt", own_debt()).select(
        "customer_id", "income", "basket", *_AMOUNT_FEATURES, *_COUNT_FEATURES
    )
    customers = materialize(inputs).withColumns({**features, "split": split})
    train_df = customers.filter("split = 'train'")
    prediction = lit(0.0)
    if not train_df.isEmpty():
        prediction = exp(
            fit_ridge(train_df, list(features), log("income"), penalty).value()
        )
    return customers.select(
        "customer_id",
        "split",
        nullifzero("income").cast(MONEY_TYPE).alias("income"),
        clamp(prediction, rules.lowest, rules.highest).alias("predicted_income"),
    )
