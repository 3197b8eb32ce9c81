"""Forward-fill gaps in the monthly income estimates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lead, least, lit, sequence

from mainbank.functions.dates import calendar_months_between, in_date_spans
from mainbank.periods import Span, shift_month


def forward_fill_income(
    income: DataFrame, first: date, last: date, max_age_months: int = 3
) -> DataFrame:
    """Return monthly income per customer from ``first`` through ``last``, forward-filled up to ``max_age_months``.

    A month's estimate is its highest positive income. Estimates are never filled backward.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("source_month")
    estimates = (
        income.filter(
            in_date_spans("month", Span(shift_month(first, -max_age_months), last))
        )
        .filter("customer_id IS NOT NULL AND day(month) = 1 AND income > 0")
        .groupBy("customer_id", col("month").alias("source_month"))
        .agg(F.max("income").alias("income"))
        .withColumn("next_month", lead("source_month").over(customer_window))
    )
    months_to_fill = least(
        calendar_months_between("source_month", "next_month") - 1, lit(max_age_months)
    )
    return (
        estimates.withColumn("age_months", explode(sequence(lit(0), months_to_fill)))
        .withColumn("month", add_months("source_month", "age_months"))
        .filter(in_date_spans("month", Span(first, last)))
        .select("customer_id", "month", "income", "source_month", "age_months")
    )
