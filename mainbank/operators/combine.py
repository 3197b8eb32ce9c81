"""Helpers for combining DataFrames: unions, multi-way joins and salted joins for skewed keys."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    from_json,
    inline,
    lit,
    xxhash64,
)

from mainbank.functions.numbers import zero_if_null

NUM_SALTS = 256

AggregateFunction = Callable[[Column | str], Column]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def left_join_all(
    base_df: DataFrame, dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join ``base_df`` with each of ``dfs``, which must have at most one row per key.

    A DataFrame aggregated by ``keys`` is already partitioned for the join and is not shuffled again.
    """
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), dfs, base_df)


def full_outer_join_all(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the null-safe full outer join of DataFrames that each have at most one row per key.

    Implemented as a single aggregation, because chained full outer joins would shuffle and sort at every step.
    """
    df = union_by_name(dfs)
    return df.groupBy(*keys).agg(
        *(expr(f"max(`{name}`) AS `{name}`") for name in df.columns if name not in keys)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    probe: bool = False,
) -> DataFrame:
    """Run a left or full outer join whose right side may be skewed, with many distinct rows for one key.

    Spark cannot split that side of such a join, so the right rows are salted here. Each left row is replicated only
    for the salts present for its key: once for a typical key, ``NUM_SALTS`` times for a hot key.

    Salting adds a second shuffle of the left side. If that side is wide, set ``probe`` to count the right rows per
    key first and skip salting unless some key has more than ``NUM_SALTS`` rows.
    """
    if (
        probe
        and right.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > NUM_SALTS)
        .count()
        == 0
    ):
        return left.join(right, list(keys), how)
    salted_df = right.withColumn("_salt", _compute_salt(*right.columns))
    # Collecting the salts per key (at most ``NUM_SALTS``) leaves them already partitioned for the next join.
    key_salts_df = salted_df.groupBy(*keys).agg(collect_set("_salt").alias("_salt"))
    replicated_df = left.join(key_salts_df, list(keys), "left").withColumn(
        "_salt", explode_outer("_salt")
    )
    return replicated_df.join(salted_df, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[AggregateFunction, Column | str]],
    spread_by: str,
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without sending a whole group to one task.

    ``aggs`` maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and its input. Groups are salted by
    ``spread_by``, which should vary within a group, so the final merge only reads one partial aggregate per salt.
    Keys must not be null.
    """
    salted_df = df.withColumn("_salt", _compute_salt(spread_by))
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(fn(value).alias(name) for name, (fn, value) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    totals_df = partial_df.withColumns(
        {name: fn(name).over(group_window) for name, (fn, _) in aggs.items()}
    )
    return salted_df.join(totals_df, [*keys, "_salt"]).drop("_salt")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of numbers, strings and dates as a plan literal, so no Python worker is needed."""
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows], default=str)
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in schema.items())
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"array<struct<{fields}>>"))
    )


def zero_fill(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in ``columns`` with 0."""
    return df.withColumns({name: zero_if_null(name) for name in columns})


def _compute_salt(*columns: str) -> Column:
    # Unlike modulo, a bitmask is non-nullable, so the join adds no null check that would recompute the hash.
    return xxhash64(*columns).bitwiseAND(NUM_SALTS - 1)
