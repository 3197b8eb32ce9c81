"""Reconcile two stored score tables to validate a migration or a rebuilt history.

A customer can have multiple rows per period, with no unique key to match them on. Each column's values are therefore
sorted on both sides (nulls first, duplicates retained) and compared by position. All rows with a null ``customer_id``
are treated as a single customer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    nanvl,
    when,
)

from mainbank.functions.numbers import MONEY_TOTAL_TYPE, zero_if_null
from mainbank.operators.combine import union_by_name, zero_fill
from mainbank.operators.ordered import running_totals
from mainbank.plans.keys import CUSTOMER_PERIOD
from mainbank.sinks import ParquetTable, ScoreTable
from mainbank.sinks.score_table import SCORE_TABLE_COLUMNS
from mainbank.sources.schemas import cast_to_schema
from mainbank.workspace import materialize_to_parquet

TOLERANCE = 1e-6
DIFFERENCE_COLUMNS = {
    "period": "date",
    "customer_id": "bigint",
    "column_name": "string",
    "position": "bigint",
    "kind": "string",
    "old_value": "string",
    "new_value": "string",
    "difference": "double",
}
_COMPARED_COLUMNS = {
    name: dtype
    for name, dtype in SCORE_TABLE_COLUMNS.items()
    if name not in CUSTOMER_PERIOD
}
_ROW_STRUCT_SQL = f"struct({', '.join(_COMPARED_COLUMNS)})"
# Non-null join keys, so null customer IDs also match. Customer comes first because sorts are fastest on their first key.
_KEY_COLUMNS = ["customer", "is_unknown", "period"]
_CUSTOMER_COLUMNS = [*_KEY_COLUMNS, "old_rows", "new_rows"]


def reconcile_scores(
    old: ScoreTable,
    new: ScoreTable,
    first: date,
    last: date,
    target: str,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Write all differences for periods ``first`` through ``last`` to ``target`` and return a summary.

    A difference's ``kind`` is ``only_old`` or ``only_new`` if the customer is in only one table, ``row_count`` if the
    row counts differ, and ``value`` otherwise. Doubles within ``tolerance`` are considered equal. Other values must
    match exactly, and comparisons are null-safe.

    The summary has one row per period and column, with counts of customers ``compared``, found in only one table, and
    compared but ``differing``, plus the ``max_difference`` among numeric mismatches. Neither input table is modified.
    """
    if not tolerance >= 0:
        raise ValueError("tolerance must not be negative")
    sides = [
        _with_comparison_keys(old.read(first, last), is_old=True),
        _with_comparison_keys(new.read(first, last), is_old=False),
    ]
    count_exprs = ("count_if(is_old) AS old_rows", "count_if(NOT is_old) AS new_rows")
    row_counts = materialize_to_parquet(
        union_by_name(sides).groupBy(*_KEY_COLUMNS).agg(*map(expr, count_exprs)),
        "reconciled_customers",
    )
    duplicate_keys = materialize_to_parquet(
        row_counts.filter("old_rows > 1 OR new_rows > 1"), "several_rows"
    )
    diff_table = ParquetTable(new.spark, target, DIFFERENCE_COLUMNS, "period")
    diff_table.overwrite(
        _find_mismatches(
            union_by_name(
                [
                    _pair_unique_key_values(sides, duplicate_keys),
                    _pair_duplicate_key_values(sides, duplicate_keys),
                ]
            ),
            tolerance,
        )
    )
    return _summarize_differences(row_counts, diff_table.read())


def _with_comparison_keys(scores: DataFrame, is_old: bool) -> DataFrame:
    return cast_to_schema(scores, SCORE_TABLE_COLUMNS).withColumns(
        {
            "customer": zero_if_null("customer_id"),
            "is_unknown": isnull("customer_id"),
            "is_old": lit(is_old),
        }
    )


def _comparable_value_sql(value_sql: str, kind: str) -> str:
    """Build SQL that wraps a value of data type ``kind`` in a common struct type, preserving its sort order."""
    exact_sql = value_sql if kind in ("int", MONEY_TOTAL_TYPE) else "NULL"
    inexact_sql = value_sql if kind == "double" else "NULL"
    return f"struct(CAST({exact_sql} AS {MONEY_TOTAL_TYPE}) AS exact, double({inexact_sql}) AS inexact, string({value_sql}) AS text)"


def _pair_unique_key_values(
    sides: Sequence[DataFrame], duplicate_keys: DataFrame
) -> DataFrame:
    """Pair old and new values for keys with at most one row per table. Only differing values are cast to string."""
    old_df, new_df = (
        side.join(duplicate_keys, _KEY_COLUMNS, "left_anti") for side in sides
    )
    joined = old_df.selectExpr(*_KEY_COLUMNS, f"{_ROW_STRUCT_SQL} AS old").join(
        new_df.selectExpr(*_KEY_COLUMNS, f"{_ROW_STRUCT_SQL} AS new"),
        _KEY_COLUMNS,
        "full",
    )
    with_counts = joined.selectExpr(
        "*",
        "bigint(old IS NOT NULL) AS old_rows",
        "bigint(new IS NOT NULL) AS new_rows",
    )
    changed_rows = materialize_to_parquet(
        with_counts.filter("old IS DISTINCT FROM new"), "changed_rows"
    )

    def unpivot_columns_of_type(kind: str) -> DataFrame:
        stack_args = [
            f"'{name}', old.{name}, new.{name}"
            for name in _COMPARED_COLUMNS
            if _COMPARED_COLUMNS[name] == kind
        ]
        unpivoted = changed_rows.selectExpr(
            *_CUSTOMER_COLUMNS,
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, old, new)",
        )
        return unpivoted.filter(
            "old_rows != new_rows OR old IS DISTINCT FROM new"
        ).selectExpr(
            *_CUSTOMER_COLUMNS,
            "column_name",
            "1L AS position",
            *(
                f"{_comparable_value_sql(side, kind)} AS {side}"
                for side in ("old", "new")
            ),
        )

    return union_by_name(
        map(unpivot_columns_of_type, sorted(set(_COMPARED_COLUMNS.values())))
    )


def _pair_duplicate_key_values(
    sides: Sequence[DataFrame], duplicate_keys: DataFrame
) -> DataFrame:
    """Pair values by sort position for duplicate keys, skipping keys with the same multiset of rows in both tables.

    Sorting for a skewed customer key is distributed across tasks.
    """
    rows = union_by_name(
        side.join(duplicate_keys, _KEY_COLUMNS).selectExpr(
            *_CUSTOMER_COLUMNS, "is_old", f"{_ROW_STRUCT_SQL} AS stored"
        )
        for side in sides
    )
    rows_with_id = materialize_to_parquet(
        rows.withColumn("row_id", monotonically_increasing_id()), "numbered_rows"
    )
    count_diffs = rows_with_id.groupBy(*_KEY_COLUMNS, "stored").agg(
        expr("sum(if(is_old, 1, -1)) AS surplus")
    )
    changed_keys = materialize_to_parquet(
        count_diffs.filter("surplus != 0").select(*_KEY_COLUMNS).distinct(),
        "changed_customers",
    )
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {_comparable_value_sql(f'stored.{name}', dtype)} AS value)"
        for name, dtype in _COMPARED_COLUMNS.items()
    )
    unpivoted = rows_with_id.join(changed_keys, _KEY_COLUMNS, "left_semi").selectExpr(
        "*", "1 AS cells", f"inline(array({structs_sql}))"
    )
    ranked = running_totals(
        unpivoted.drop("stored"),
        [*_KEY_COLUMNS, "column_name", "is_old"],
        ["value", "row_id"],
        ["cells"],
    )
    return ranked.groupBy(
        *_CUSTOMER_COLUMNS, "column_name", col("cells_so_far").alias("position")
    ).agg(
        expr("max(if(is_old, value, NULL)) AS old"),
        expr("max(if(is_old, NULL, value)) AS new"),
    )


def _find_mismatches(pairs: DataFrame, tolerance: float) -> DataFrame:
    abs_diff = expr("abs(old.inexact - new.inexact)")
    is_equal = expr("old.text <=> new.text") | coalesce(
        abs_diff <= tolerance, lit(False)
    )
    mismatch_kind = (
        when(col("new_rows") == 0, "only_old")
        .when(col("old_rows") == 0, "only_new")
        .when(col("old_rows") != col("new_rows"), "row_count")
        .when(~is_equal, "value")
    )
    difference = coalesce(
        expr("double(abs(old.exact - new.exact))"), nanvl(abs_diff, lit(None))
    )
    return (
        pairs.withColumn("kind", mismatch_kind)
        .filter("kind IS NOT NULL")
        .withColumns(
            {
                "customer_id": expr("if(is_unknown, NULL, customer)"),
                "old_value": col("old.text"),
                "new_value": col("new.text"),
                "difference": when(col("kind") == "value", difference),
            }
        )
    )


def _summarize_differences(row_counts: DataFrame, differences: DataFrame) -> DataFrame:
    customer_counts = row_counts.groupBy("period").agg(
        expr("count_if(old_rows > 0 AND new_rows > 0) AS compared"),
        expr("count_if(new_rows = 0) AS only_old"),
        expr("count_if(old_rows = 0) AS only_new"),
    )
    mismatch_stats = (
        differences.filter(col("kind").isin("row_count", "value"))
        .groupBy(*CUSTOMER_PERIOD, "column_name")
        .agg(F.max("difference").alias("difference"))
        .groupBy("period", "column_name")
        .agg(count("*").alias("differing"), F.max("difference").alias("max_difference"))
    )
    counts_by_column = customer_counts.withColumn(
        "column_name", explode(lit(list(_COMPARED_COLUMNS)))
    )
    return zero_fill(
        counts_by_column.join(mismatch_stats, ["period", "column_name"], "left"),
        ["differing"],
    )
