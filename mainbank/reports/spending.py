"""Customer spending reports by channel, category and date.

To limit skew, high-volume customers' payment lines are pre-aggregated by date and category before any window function.
The rows a task processes for such a customer are therefore bounded by the number of dates and categories.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    datediff,
    desc,
    expr,
    grouping_id,
    isnull,
    lag,
    lead,
    when,
)

from mainbank.functions.numbers import MONEY_TOTAL_TYPE
from mainbank.operators.ordered import top_n_per_group
from mainbank.plans.payments import CHANNELS
from mainbank.sinks.tables import assign_bucket

_CUSTOMER_BUCKETS = 4096


def spend_rollup(lines_df: DataFrame) -> DataFrame:
    """Roll up net spend and exact customer counts from month, channel and category (``level`` 3) down to level 0.

    Each customer is flagged only on their first row in each group. The flags are additive, like the amounts, which
    avoids a distinct count and its shuffle at every level.
    """
    dimensions = ["month", "channel", "category"]
    over_sql = "OVER (PARTITION BY customer_id ORDER BY month, channel)"
    flagged_df = (
        lines_df.groupBy("customer_id", *dimensions)
        .agg(F.sum("amount").alias("net_amount"), F.sum("units").alias("net_count"))
        .withColumn(
            "new_from_level",
            expr(
                f"CASE WHEN customer_id IS NULL THEN NULL WHEN lag(month) {over_sql} IS NULL THEN 0 "
                f"WHEN lag(month) {over_sql} != month THEN 1 WHEN lag(channel) {over_sql} != channel THEN 2 ELSE 3 END"
            ),
        )
    )
    totals = [
        F.sum("net_amount").cast(MONEY_TOTAL_TYPE).alias("net_amount"),
        F.sum("net_count").alias("net_count"),
    ]
    levels = range(len(dimensions) + 1)
    finest_grain_df = flagged_df.groupBy(*dimensions).agg(
        *totals,
        *(
            expr(f"count_if(new_from_level <= {level}) AS customers_{level}")
            for level in levels
        ),
    )
    return (
        finest_grain_df.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            *totals,
            array(*(F.sum(f"customers_{level}") for level in levels)).alias(
                "customers"
            ),
        )
        .selectExpr(
            "level",
            *dimensions,
            "net_amount",
            "net_count",
            "customers[level] AS customers",
        )
    )


def top_categories(lines_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return each customer's top categories by net spend, with shares computed over their net-positive categories."""
    totals_df = (
        lines_df.dropna(subset=["customer_id", "category"])
        .groupBy("customer_id", "category")
        .agg(F.sum("amount").alias("net_amount"))
        .filter("net_amount > 0")
        .withColumn(
            "share",
            expr(
                "double(net_amount) / double(sum(net_amount) OVER (PARTITION BY customer_id))"
            ),
        )
    )
    top_df = top_n_per_group(
        totals_df, ["customer_id"], [desc("net_amount"), "category"], limit
    )
    return top_df.select("customer_id", "position", "category", "net_amount", "share")


def channel_mix(lines_df: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's net spend per channel, top channel by purchase count and days since last purchase."""
    channel_totals_df = (
        lines_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *(
                expr(
                    f"coalesce(sum(amount) FILTER (WHERE channel = '{name}'), 0) AS {name}_amount"
                )
                for name in CHANNELS
            ),
            *(
                expr(f"count_if(units = 1 AND channel = '{name}') AS {name}")
                for name in CHANNELS
            ),
            expr("max(txn_date) FILTER (WHERE units = 1) AS last_purchase"),
        )
    )
    main_channel_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in CHANNELS)
    return channel_totals_df.selectExpr(
        "customer_id",
        *(f"{name}_amount" for name in CHANNELS),
        f"{' + '.join(CHANNELS)} AS purchases",
        f"{' + '.join(f'int({name} > 0)' for name in CHANNELS)} AS channels_used",
        f"CASE greatest({', '.join(CHANNELS)}, 1) {main_channel_cases} END AS main_channel",
        f"datediff(DATE '{as_of}', last_purchase) AS recency_days",
    )


def rolling_spend(
    lines_df: DataFrame, days: int = 90, lines_per_task: int = 200_000
) -> DataFrame:
    """Compute net spend, net count and exact category count over the trailing ``days`` per customer and payment date.

    The input is counted first so that the window stage gets one task per ``lines_per_task`` rows. Spark would size
    these tasks by their compressed input, which is about 30 times smaller than the data they sort and sum in memory.

    Few customers pay twice in one category on the same day, so pre-aggregating everyone would add a shuffle for little
    gain. Only high-volume customers are pre-aggregated. The initial count detects them using a fixed number of hash
    buckets: a bucket is skewed if its row count exceeds the mean by more than a tenth of ``lines_per_task``.
    """
    if lines_per_task < 1:
        raise ValueError("lines_per_task must be at least 1")
    keys = ["customer_id", "category", "txn_date"]
    spend_df = lines_df.filter("customer_id IS NOT NULL").selectExpr(
        *keys, "coalesce(amount, 0) AS amount", "units"
    )
    bucket = assign_bucket("customer_id", _CUSTOMER_BUCKETS)
    bucket_sizes = dict(spend_df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    skewed_buckets = {
        b: n
        for b, n in bucket_sizes.items()
        if n > total_rows / _CUSTOMER_BUCKETS + lines_per_task / 10
    }

    num_partitions = max(
        total_rows // lines_per_task + 1,
        lines_df.sparkSession.sparkContext.defaultParallelism,
    )
    non_skewed_df = spend_df.filter(~bucket.isin(list(skewed_buckets))).repartition(
        num_partitions, "customer_id"
    )
    preaggregated_df = (
        spend_df.filter(bucket.isin(list(skewed_buckets)))
        .groupBy(*keys)
        .agg(F.sum("amount").alias("amount"), F.sum("units").alias("units"))
        .repartition(sum(skewed_buckets.values()) // lines_per_task + 1, "customer_id")
    )
    return _trailing_totals(non_skewed_df, days).union(
        _trailing_totals(preaggregated_df, days)
    )


def _trailing_totals(spend_df: DataFrame, days: int) -> DataFrame:
    """Compute the ``rolling_spend`` output from raw or pre-aggregated lines that are partitioned by customer.

    Spend in a category enters the window on its transaction date and expires ``days`` later. Cumulative sums of these
    deltas give the rolling totals at a constant cost per row, regardless of the window length.
    """
    category_window = Window.partitionBy("customer_id", "category").orderBy("txn_date")

    def flag_boundary(gap_days: Column) -> Column:
        return when(isnull("category") | (gap_days < days), 0).otherwise(1)

    flagged_df = spend_df.withColumns(
        {
            "opens": flag_boundary(
                datediff("txn_date", lag("txn_date").over(category_window))
            ),
            "closes": flag_boundary(
                datediff(lead("txn_date").over(category_window), "txn_date")
            ),
        }
    )
    deltas_df = (
        flagged_df.selectExpr(
            "customer_id",
            f"stack(2, txn_date, amount, amount, units, opens, date_add(txn_date, {days}), NULL, -amount, -units, -closes) "
            "AS (txn_date, spent, amount, units, categories)",
        )
        .groupBy("customer_id", "txn_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("spent", "amount", "units", "categories")
            )
        )
    )
    cumulative_window = (
        Window.partitionBy("customer_id")
        .orderBy("txn_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return deltas_df.select(
        "customer_id",
        "txn_date",
        col("spent").cast(MONEY_TOTAL_TYPE).alias("day_amount"),
        F.sum("amount")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias(f"amount_{days}d"),
        F.sum("units").over(cumulative_window).alias(f"count_{days}d"),
        F.sum("categories").over(cumulative_window).alias(f"categories_{days}d"),
    ).filter("day_amount IS NOT NULL")
