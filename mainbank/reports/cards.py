"""Transaction-level card reports, based on the latest version of each transaction."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    last,
    struct,
    when,
)

from mainbank.functions.dates import month_number, month_of
from mainbank.functions.text import (
    is_digits,
    normalize_digits,
    map_labels,
    trim_whitespace,
)
from mainbank.model import PaymentRules
from mainbank.operators.combine import union_by_name
from mainbank.operators.ordered import SLICE, running_totals
from mainbank.operators.runs import group_consecutive_runs
from mainbank.operators.versions import get_latest_versions
from mainbank.workspace import materialize

_REVERSAL_MATCH_KEYS = ["customer_id", "amount"]
_TXN_SORT_KEYS = ["txn_date", "txn_id"]


def match_reversals(
    debit_txns: DataFrame, rules: PaymentRules, max_age_days: int = 45
) -> DataFrame:
    """Return each debit reversal with its matching purchase, if any.

    In date and id order, each reversal matches the customer's latest unmatched purchase of the same amount that is at
    most ``max_age_days`` older. A purchase too old for one reversal is too old for all later ones, so this reduces to
    bracket (LIFO) matching, and the age limit can be applied afterwards.
    """
    direction = map_labels(
        "step", [(rules.debit_purchase, 1), (rules.debit_reversal, -1)]
    ).alias("direction")
    latest_txns = get_latest_versions(
        debit_txns.select(
            *_REVERSAL_MATCH_KEYS, *_TXN_SORT_KEYS, direction, "loaded_at"
        )
    ).drop("loaded_at")
    latest_txns = materialize(latest_txns.filter("direction IS NOT NULL"))
    is_matchable = expr(
        "customer_id IS NOT NULL AND amount IS NOT NULL AND txn_date IS NOT NULL"
    )
    # Most purchases have no reversal of the same amount, so filter them out before sorting. Spark can split a skewed
    # key in this join only if neither side is an aggregation in the same stage, hence the second checkpoint.
    reversal_keys = materialize(
        latest_txns.filter("direction = -1").select(*_REVERSAL_MATCH_KEYS).distinct()
    )
    candidates = latest_txns.filter(is_matchable).join(
        reversal_keys, _REVERSAL_MATCH_KEYS, "left_semi"
    )
    txns_with_matches = union_by_name(
        [_with_matching_purchase(candidates), latest_txns.filter(~is_matchable)]
    )
    age_days = datediff("txn_date", "opening.txn_date")
    return txns_with_matches.filter("direction = -1").select(
        "txn_id",
        "customer_id",
        "txn_date",
        "amount",
        when(age_days <= max_age_days, col("opening.txn_id")).alias("purchase_txn_id"),
        when(age_days <= max_age_days, age_days).alias("days_after"),
    )


def find_recurring_charges(
    credit_txns: DataFrame,
    rules: PaymentRules,
    min_months: int = 3,
    max_amount_ratio: Decimal = Decimal("1.1"),
) -> DataFrame:
    """Find runs of consecutive months in which a merchant charged a customer exactly once, for a similar amount.

    A run must span at least ``min_months``, and its highest amount must be at most ``max_amount_ratio`` times its lowest.
    """
    is_charge = (trim_whitespace("txn_type") == rules.credit_purchase) & ~col(
        "sign"
    ).eqNullSafe(rules.credit_reversal_sign)
    versions = credit_txns.select(
        "txn_id",
        "customer_id",
        "txn_date",
        "merchant_code",
        "amount",
        is_charge.alias("is_charge"),
        "loaded_at",
    )
    single_charge_months = (
        get_latest_versions(versions)
        .filter(
            "is_charge AND amount > 0 AND customer_id IS NOT NULL AND txn_date IS NOT NULL"
        )
        .filter(is_digits("merchant_code"))
        .groupBy(
            "customer_id",
            normalize_digits("merchant_code").alias("merchant"),
            month_of("txn_date").alias("month"),
        )
        .agg(count("*").alias("charges"), F.max("amount").alias("amount"))
        .filter("charges = 1")
    )
    runs = group_consecutive_runs(
        single_charge_months, ["customer_id", "merchant"], month_number("month")
    ).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        count("*").alias("months"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    has_stable_amount = col("max_amount") <= col("min_amount") * max_amount_ratio
    return runs.filter((col("months") >= min_months) & has_stable_amount).drop("run")


def _with_matching_purchase(txns: DataFrame) -> DataFrame:
    """Add ``opening``: the previous row at the same nesting depth, which for a reversal is its matching purchase.

    Rows are paired within each range partition of ``running_totals``. Only a partition's first row at each depth falls
    back to the last row at that depth in an earlier partition, so that step sends at most one row per range partition
    to a group's window, which limits skew.
    """
    txns_with_depth = running_totals(
        txns, _REVERSAL_MATCH_KEYS, _TXN_SORT_KEYS, ["direction"]
    ).selectExpr(
        *txns.columns, SLICE, "direction_so_far + if(direction = 1, 0, 1) AS depth"
    )
    txn_key = struct(*_TXN_SORT_KEYS)
    slice_window = Window.partitionBy(*_REVERSAL_MATCH_KEYS, SLICE, "depth").orderBy(
        *_TXN_SORT_KEYS
    )
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    paired = txns_with_depth.withColumns(
        {
            "opening": lag(txn_key).over(slice_window),
            "last": last(txn_key).over(full_slice_window),
        }
    )
    cross_slice_window = Window.partitionBy(
        *_REVERSAL_MATCH_KEYS, "depth", "opening.txn_id"
    ).orderBy(SLICE)
    return paired.withColumn(
        "opening", coalesce("opening", lag("last").over(cross_slice_window))
    )
