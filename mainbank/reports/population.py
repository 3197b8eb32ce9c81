"""Score distributions across all customers. Exact ranks and medians avoid shuffling a whole period to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    percentile_approx,
    when,
)

from mainbank.functions.numbers import round_for_comparison
from mainbank.operators.ordered import running_totals, top_n_per_group, value_counts
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.plans.points import CONTRIBUTIONS
from mainbank.workspace import materialize

ALL = "ALL"


def tier_distribution(panel: DataFrame) -> DataFrame:
    """Return customer counts, shares and score statistics per period and tier, plus an ``ALL`` total per period."""
    tier_scores = panel.select(
        "period", explode(array("tier", lit(ALL))).alias("tier"), "primacy_score"
    )

    def score_at_rank(rank_expr: str) -> Column:
        return expr(f"min(if(rows_so_far >= {rank_expr}, primacy_score, NULL))")

    summary = (
        value_counts(tier_scores, ["period", "tier"], "primacy_score")
        .groupBy("period", "tier")
        .agg(
            F.sum("rows").alias("customers"),
            expr("sum(primacy_score * rows) / sum(rows) AS mean_score"),
            F.min("primacy_score").alias("min_score"),
            F.max("primacy_score").alias("max_score"),
            (
                (
                    score_at_rank("(rows_total + 1) div 2")
                    + score_at_rank("rows_total div 2 + 1")
                )
                / 2
            ).alias("median_score"),
        )
    )
    share = col("customers") / F.max("customers").over(Window.partitionBy("period"))
    return summary.select(
        "period",
        "tier",
        "customers",
        share.alias("share"),
        "mean_score",
        "min_score",
        "max_score",
        "median_score",
    )


def percentile_ranks(panel: DataFrame) -> DataFrame:
    """Return each customer's exact rank (highest first), percentile and decile per period. Ties share all three."""
    scores = materialize(
        panel.select(
            *CUSTOMER_PERIOD,
            "primacy_score",
            round_for_comparison("primacy_score").alias("level"),
        )
    )
    return scores.join(
        value_counts(scores, ["period"], "level"), ["level", "period"]
    ).selectExpr(
        "period",
        "customer_id",
        "primacy_score",
        "rows_total - rows_so_far + 1 AS score_rank",
        "100 * rows_so_far / rows_total AS percentile",
        "int((10 * rows_so_far + rows_total - 1) div rows_total) AS decile",
    )


def score_cutoffs(
    panel: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return approximate score percentiles per period, with a relative rank error of at most 1/``accuracy``."""
    quantiles = percentile_approx(
        "primacy_score", [percent / 100 for percent in percents], accuracy
    )
    summary = panel.groupBy("period").agg(
        count("*").alias("customers"),
        lit(list(percents)).alias("percent"),
        quantiles.alias("cutoff"),
    )
    cutoffs = summary.select(
        "period", "customers", inline(arrays_zip("percent", "cutoff"))
    )
    return cutoffs.select("period", "percent", "customers", "cutoff")


def score_drift(
    panel: DataFrame,
    periods: Sequence[date],
    score_bin_width: float = 50,
    contribution_bin_width: float = 10,
) -> DataFrame:
    """Measure drift in the score and each contribution for every later period, against the first of ``periods``.

    ``psi`` is the population stability index over bins of the given widths, with additive smoothing of 0.5 per bin.
    ``ks`` is the exact Kolmogorov-Smirnov distance.
    """
    if len(periods) < 2:
        raise ValueError("drift needs a base period and a later one")
    measures = ("primacy_score", *CONTRIBUTIONS)
    period_by_column = {f"n{index}": period for index, period in enumerate(periods)}
    baseline_column, *comparison_columns = period_by_column
    frequencies = (
        panel.select(
            "period", *(round_for_comparison(name).alias(name) for name in measures)
        )
        .unpivot("period", None, "measure", "value")
        .groupBy("measure", "value")
        .agg(
            *(
                expr(f"count_if(period = DATE '{period}') AS {name}")
                for name, period in period_by_column.items()
            )
        )
    )
    bin_width = when(col("measure") == "primacy_score", score_bin_width).otherwise(
        contribution_bin_width
    )
    comparisons = (
        f"struct(DATE '{period_by_column[name]}' AS period, sum({name}) + 0.5D AS now, sum({baseline_column}) + 0.5D AS base, "
        f"max(abs(try_divide({name}_so_far, {name}_total) - try_divide({baseline_column}_so_far, {baseline_column}_total))) AS gap)"
        for name in comparison_columns
    )
    bins = (
        running_totals(frequencies, ["measure"], ["value"], list(period_by_column))
        .groupBy("measure", floor(col("value") / bin_width))
        .agg(expr(f"array({', '.join(comparisons)}) AS comparisons"))
        .select("measure", inline("comparisons"))
        .filter("gap IS NOT NULL AND now + base > 1")
    )
    measure_window = Window.partitionBy("period", "measure")
    shares = bins.withColumns(
        {name: col(name) / F.sum(name).over(measure_window) for name in ("now", "base")}
    )
    return shares.groupBy("period", "measure").agg(
        expr("sum((now - base) * ln(now / base)) AS psi"), F.max("gap").alias("ks")
    )


def review_sample(panel: DataFrame, per_tier: int = 50) -> DataFrame:
    """Return a deterministic sample stratified by period and tier.

    Selects the rows with the smallest SHA-256 digests of ``<period>:<customer>``. ``weight`` is the number of
    customers that each sampled row represents.
    """
    stratum_keys = ["period", "tier"]
    scores = materialize(panel.select(*CUSTOMER_PERIOD, "tier", "primacy_score"))
    hashed = scores.withColumn(
        "draw", expr("sha2(concat(string(period), ':', string(customer_id)), 256)")
    )
    weights = scores.groupBy(*stratum_keys).agg(
        expr(f"count(*) / least(count(*), {per_tier}) AS weight")
    )
    sample = top_n_per_group(
        hashed, stratum_keys, ["draw", "customer_id"], per_tier
    ).join(weights, stratum_keys)
    return sample.select(*scores.columns, "weight")
