"""Data timeliness checks: scheduled month-end closes, input readiness and late-arriving ledger rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    expr,
    last_day,
    lit,
    max_by,
    when,
    zeroifnull,
)

from mainbank.functions.dates import month_of, in_date_spans
from mainbank.functions.numbers import MONEY_TOTAL_TYPE
from mainbank.operators.combine import create_literal_df, union_by_name
from mainbank.operators.versions import get_first_versions
from mainbank.periods import Calendar
from mainbank.sources import Sources
from mainbank.sources.schemas import DATE_COLUMN, LEDGERS, SNAPSHOTS


def due_closes(run_dates: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the period and input date bounds for each distinct ``run_date`` on which a close is due."""
    period = add_months(month_of("run_date"), -1)
    return (
        run_dates.filter(dayofmonth("run_date") == calendar.close_day)
        .select("run_date")
        .distinct()
        .select(
            "run_date",
            period.alias("period"),
            last_day(period).alias("period_end"),
            add_months(period, -calendar.debt_lag_months).alias("debt_month"),
            add_months(period, 1 - calendar.window_months).alias("window_start"),
            date_sub(period, calendar.accounts_max_age_days).alias(
                "accounts_not_before"
            ),
        )
    )


def close_readiness(
    sources: Sources, periods: Sequence[date], calendar: Calendar
) -> DataFrame:
    """Return the row count and readiness of the close's input slice for each period and dated source.

    Only the date column of each source is read, and rows are pre-aggregated by day before the join to the periods.
    """
    spans = {source: calendar.spans(source, periods) for source in DATE_COLUMN}
    daily_counts = (
        union_by_name(
            sources[source]
            .filter(in_date_spans(column, *spans[source].values()))
            .selectExpr(f"'{source}' AS name", f"{column} AS day")
            for source, column in DATE_COLUMN.items()
        )
        .groupBy("name", "day")
        .agg(count("*").alias("rows"))
    )
    slices = create_literal_df(
        daily_counts.sparkSession,
        [
            (period, source, *span)
            for source in spans
            for period, span in spans[source].items()
        ],
        {"period": "date", "source": "string", "first": "date", "last": "date"},
    )
    use_latest_snapshot = col("source").isin(*SNAPSHOTS) & (count("day") > 0)
    return (
        slices.join(
            daily_counts, expr("source = name AND day BETWEEN first AND last"), "left"
        )
        .groupBy("period", "source")
        .agg(
            when(use_latest_snapshot, max_by("rows", "day"))
            .otherwise(zeroifnull(F.sum("rows")))
            .alias("row_count"),
            when(use_latest_snapshot, 1)
            .otherwise(count("day"))
            .alias("distinct_dates"),
            F.max("day").alias("last_date"),
        )
        .withColumn("ready", col("row_count") > 0)
    )


def profile_late_arrivals(sources: Sources, calendar: Calendar) -> DataFrame:
    """Return exact arrival delay quantiles and totals for transactions that missed the close, per ledger and month.

    The delay is the number of days until a transaction is first loaded. Quantiles are computed from a histogram with
    one row per day of delay, which avoids sorting a month's transactions.
    """
    required_columns = ("txn_id", "txn_date", "amount", "loaded_at")
    arrivals = union_by_name(
        get_first_versions(sources[name].select(*required_columns)).withColumn(
            "ledger", lit(name)
        )
        for name in LEDGERS
    )
    load_date = col("loaded_at").cast("date")
    missed_close = load_date >= date_add(last_day("txn_date"), calendar.close_day)
    histogram = (
        arrivals.filter("txn_date IS NOT NULL")
        .groupBy(
            "ledger",
            month_of("txn_date").alias("month"),
            datediff(load_date, "txn_date").alias("delay"),
        )
        .agg(
            count("*").alias("txns"),
            count_if(missed_close).alias("missed_close"),
            F.sum(when(missed_close, col("amount"))).alias("missed_amount"),
        )
    )
    month_window = Window.partitionBy("ledger", "month")
    cumulative = histogram.withColumns(
        {
            "arrived": F.sum("txns").over(month_window.orderBy("delay")),
            "expected": F.sum("txns").over(month_window),
        }
    )

    def delay_percentile(percent: int) -> Column:
        return expr(
            f"min(if(100 * arrived >= {percent} * expected, delay, NULL)) AS p{percent}_delay"
        )

    return cumulative.groupBy("ledger", "month").agg(
        F.sum("txns").alias("txns"),
        delay_percentile(50),
        delay_percentile(99),
        F.max("delay").alias("max_delay"),
        F.sum("missed_close").alias("missed_close"),
        zeroifnull(F.sum("missed_amount"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("missed_amount"),
    )
