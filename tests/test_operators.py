"""Tests for the DataFrame operators against plain Python results, with groups that span multiple partitions."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, desc, lit, spark_partition_id

from mainbank.operators.combine import (
    create_literal_df,
    full_outer_join_all,
    salted_join,
    with_group_totals,
)
from mainbank.operators.components import connected_components
from mainbank.operators.ordered import SLICE, running_totals, top_n_per_group
from mainbank.operators.runs import group_consecutive_runs, group_nearby_intervals
from mainbank.operators.scaling import min_max_scale_per_period
from mainbank.operators.slices import get_latest_snapshot
from mainbank.periods import Span
from tests.support import DECEMBER, JANUARY, NOVEMBER, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_df(spark, column_names, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
    )


def largest_partition_share(df):
    sizes = Counter(
        partition_id
        for (partition_id,) in to_sorted_tuples(df.select(spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def test_running_totals_cross_partition_boundaries(spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", f"k{n}"]), n, rng.randint(-5, 5))
        for n in range(600)
    ]
    totals, cumulative_sums = Counter(), {}
    for key, position, value in rows:
        totals[key] += value
        cumulative_sums[position] = totals[key]
    result = running_totals(
        make_df(spark, "key position v", rng.sample(rows, len(rows))),
        ["key"],
        ["position"],
        ["v"],
    )
    assert to_sorted_tuples(result, "position", "v_so_far", "v_total") == [
        (n, cumulative_sums[n], totals[key]) for key, n, _ in rows
    ]
    assert result.filter("key = 'hot'").select(SLICE).distinct().count() > 4


def test_group_totals_distribute_hot_key_across_partitions(spark):
    df = make_df(
        spark,
        "key id",
        [("hot", n) for n in range(1, 1001)] + [("cold", 5), ("cold", 5)],
    )
    result = with_group_totals(
        df, ["key"], {"size": (F.sum, lit(1)), "least": (F.min, "id")}, "id"
    )
    assert Counter(to_sorted_tuples(result, "key", "size", "least")) == {
        ("hot", 1000, 1): 1000,
        ("cold", 2, 5): 2,
    }
    assert largest_partition_share(result) < 0.25


@pytest.mark.parametrize("how", ["left", "full"])
def test_salted_join_matches_plain_join_without_skew(spark, how):
    left = make_df(spark, "key a", [(1, 1), (1, 2), (2, 3), (3, 4), (None, 5)])
    right = make_df(
        spark,
        "key b",
        [(1, n) for n in range(800)] + [(2, 0), (2, 0), (2, None), (4, 0), (None, 0)],
    )
    result = salted_join(left, right, ["key"], how)
    assert to_sorted_tuples(result) == to_sorted_tuples(left.join(right, "key", how))
    assert largest_partition_share(result) < 0.25


def test_full_outer_join_all_matches_null_keys(spark):
    result = full_outer_join_all(
        [
            make_df(spark, "k a", [(None, 1), (1, 2)]),
            make_df(spark, "k b", [(None, 3), (2, 4)]),
        ],
        ["k"],
    )
    assert set(to_sorted_tuples(result)) == {(None, 1, 3), (1, 2, None), (2, None, 4)}


def test_create_literal_df_preserves_values(spark):
    schema = {"day": "date", "x": "double", "name": "string"}
    assert to_sorted_tuples(
        create_literal_df(spark, [(JANUARY, 0.1 + 0.2, 'ñ"')], schema)
    ) == [(JANUARY, 0.1 + 0.2, 'ñ"')]
    assert create_literal_df(spark, [], schema).isEmpty()


def test_latest_snapshot_can_be_shared_across_periods_or_missing(spark):
    snapshots_df = make_df(
        spark,
        "day id",
        [
            (date(2023, 11, 5), 1),
            (date(2023, 11, 20), 2),
            (date(2024, 2, 1), 3),
            (None, 4),
        ],
    )
    spans = {period: Span(NOVEMBER, period) for period in (NOVEMBER, DECEMBER, JANUARY)}
    assert to_sorted_tuples(
        get_latest_snapshot(snapshots_df, "day", spans), "period", "id"
    ) == [(DECEMBER, 2), (JANUARY, 2)]


def test_scaling_is_per_period_and_returns_zero_for_null_and_constant_values(spark):
    rows = [
        (JANUARY, 1, -2.0),
        (JANUARY, 2, 0.0),
        (JANUARY, 3, 6.0),
        (JANUARY, 4, None),
        (DECEMBER, 5, 9.0),
    ]
    result = min_max_scale_per_period(make_df(spark, "period id x", rows), ["x"])
    assert to_sorted_tuples(result, "id", "x_norm") == [
        (1, 0),
        (2, 0.25),
        (3, 1),
        (4, 0),
        (5, 0),
    ]


def test_top_n_keeps_all_rows_of_groups_smaller_than_n(spark):
    df = make_df(spark, "key x", [("a", n) for n in range(50)] + [("b", 7)])
    assert to_sorted_tuples(top_n_per_group(df, ["key"], [desc("x")], 2)) == [
        ("a", 48, 2),
        ("a", 49, 1),
        ("b", 7, 1),
    ]


def test_consecutive_runs_split_at_gaps(spark):
    df = make_df(spark, "key step", [("a", 1), ("a", 2), ("a", 4), ("b", 3)])
    runs_df = (
        group_consecutive_runs(df, ["key"], col("step"))
        .agg(F.min("step"), F.max("step"))
        .drop("run")
    )
    assert to_sorted_tuples(runs_df) == [("a", 1, 2), ("a", 4, 4), ("b", 3, 3)]


def test_group_nearby_intervals_handles_nested_intervals(spark):
    intervals = [(1, 20), (3, 4), (22, 22), (25, 26)]
    df = make_df(
        spark,
        "key first last",
        [(1, date(2024, 1, start), date(2024, 1, end)) for start, end in intervals],
    )
    runs_df = group_nearby_intervals(df, ["key"], "first", "last", 2).agg(
        day(F.min("first")), day(F.max("last"))
    )
    assert to_sorted_tuples(runs_df.drop("key", "run")) == [(1, 22), (25, 26)]


def test_connected_components_of_chains_hubs_and_cycles(spark):
    rng = Random(2)
    edges = [
        *pairwise(range(70)),
        *pairwise(rng.sample(range(100, 170), 70)),
        *((999, leaf) for leaf in range(200, 600)),
        *((rng.randrange(-90, -1), rng.randrange(-90, -1)) for _ in range(60)),
        (700, 700),
    ]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    result = connected_components(make_df(spark, "a b", edges), "a", "b")
    assert to_sorted_tuples(result) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
