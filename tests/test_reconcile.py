"""Tests for reconciling two stored score tables."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from mainbank import ScoreTable, reconcile_scores
from mainbank.cli import main
from mainbank.jobs import reconcile
from mainbank.operators.combine import create_literal_df
from mainbank.operators.ordered import running_totals
from mainbank.sinks.score_table import SCORE_TABLE_COLUMNS
from tests.support import (
    DECEMBER,
    JANUARY,
    NOVEMBER,
    get_parquet_mtimes,
    to_sorted_tuples,
)


@pytest.fixture
def stored(spark, tmp_path):
    def create_score_table(name, rows):
        values = [
            [{"period": JANUARY, **row}.get(column) for column in SCORE_TABLE_COLUMNS]
            for row in rows
        ]
        table = ScoreTable.at(spark, str(tmp_path / "tables" / name))
        table.replace(
            create_literal_df(spark, values, SCORE_TABLE_COLUMNS),
            [NOVEMBER, DECEMBER, JANUARY],
        )
        return table

    return create_score_table


def test_writes_every_difference_with_old_and_new_values(spark, stored, tmp_path):
    old_table = stored(
        "old",
        [
            {"customer_id": 1, "spend": 1.0, "bank_debt": 10**20, "tier": "BAJA"},
            {"customer_id": 2, "spend": 5.0},
            {"customer_id": None, "spend": 9.0},
            {"customer_id": None, "spend": 10.0},
            {"customer_id": 3, "spend": 1.0},
            {"period": NOVEMBER},
        ],
    )
    new_table = stored(
        "new",
        [
            {
                "customer_id": 1,
                "spend": 1.0000005,
                "bank_debt": 10**20 + 1,
                "tier": "ALTA",
            },
            {"customer_id": None, "spend": 12.5},
            {"customer_id": None, "spend": 9.0},
            *[{"customer_id": 3, "spend": 1.0}] * 2,
            {"period": DECEMBER, "customer_id": 2, "spend": 7.0},
        ],
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "tables")
    target = str(tmp_path / "differences")
    output = str(tmp_path / "summary")
    period_args = ["--first", str(DECEMBER), "--last", str(JANUARY)]
    main(
        [
            "reconcile",
            "--old",
            old_table.location,
            "--new",
            new_table.name,
            *period_args,
            "--target",
            target,
            "--output",
            output,
        ]
    )

    summary_df = spark.read.parquet(output)
    differences_df = spark.read.parquet(target)
    assert summary_df.count() == 2 * 32
    assert to_sorted_tuples(
        summary_df.filter("column_name IN ('bank_debt', 'income', 'spend', 'tier')")
    )[3:] == [
        (DECEMBER, "tier", 0, 0, 1, 0, None),
        (JANUARY, "income", 3, 1, 0, 1, None),
        (JANUARY, "tier", 3, 1, 0, 2, None),
        (JANUARY, "bank_debt", 3, 1, 0, 2, 1.0),
        (JANUARY, "spend", 3, 1, 0, 2, 2.5),
    ]
    diff_columns = ("customer_id", "position", "kind", "old_value", "new_value")
    assert set(
        to_sorted_tuples(differences_df.filter("column_name = 'spend'"), *diff_columns)
    ) == {
        (None, 2, "value", "10.0", "12.5"),
        (2, 1, "only_old", "5.0", None),
        (2, 1, "only_new", None, "7.0"),
        (3, 1, "row_count", "1.0", "1.0"),
        (3, 2, "row_count", None, "1.0"),
    }
    assert get_parquet_mtimes(tmp_path / "tables") == mtimes_before


@pytest.mark.usefixtures("many_tasks")
def test_compares_sorted_values_when_customer_spans_partitions(stored, tmp_path):
    rng = Random(3)
    columns = ("savings", "spend", "tier")

    def make_random_row(customer_id):
        choices = ((None, 0, 1), (None, -2.0, 9.0, 9.25, 10.0), (None, "ALTA", "BAJA"))
        return {
            "customer_id": customer_id,
            **dict(zip(columns, map(rng.choice, choices))),
        }

    shared_rows = [make_random_row(7) for _ in range(400)]
    rows_by_side = [
        [
            *rng.sample(shared_rows, len(shared_rows)),
            *map(make_random_row, [None] * 400 + rng.choices(range(10, 90), k=120)),
        ]
        for _ in range(2)
    ]

    def compute_expected_summary(column):
        values_by_customer = defaultdict(lambda: ([], []))
        for side, rows in enumerate(rows_by_side):
            for row in sorted(
                rows, key=lambda row: (row[column] is not None, row[column])
            ):
                values_by_customer[row["customer_id"]][side].append(row[column])
        compared = [pair for pair in values_by_customer.values() if all(pair)]
        differing_count = 0
        abs_diffs = []
        for old_values, new_values in compared:
            changed_pairs = [
                (a, b)
                for a, b in zip(old_values, new_values)
                if len(old_values) == len(new_values) and a != b
            ]
            mismatches = [
                (a, b)
                for a, b in changed_pairs
                if column != "spend" or None in (a, b) or abs(a - b) > 0.25
            ]
            abs_diffs += [
                abs(a - b)
                for a, b in mismatches
                if column != "tier" and None not in (a, b)
            ]
            differing_count += len(old_values) != len(new_values) or bool(mismatches)
        return column, len(compared), differing_count, max(abs_diffs, default=None)

    old_table = stored("old", rows_by_side[0])
    new_table = stored("new", rows_by_side[1])
    summary_df = reconcile_scores(
        old_table,
        new_table,
        JANUARY,
        JANUARY,
        str(tmp_path / "differences"),
        tolerance=0.25,
    )
    assert set(map(compute_expected_summary, columns)) <= set(
        to_sorted_tuples(
            summary_df, "column_name", "compared", "differing", "max_difference"
        )
    )


def test_sorts_values_only_for_changed_customers(spark, stored, tmp_path, monkeypatch):
    def create_spend_table(name, spends):
        return stored(
            name,
            [
                {"customer_id": customer_id, "spend": spend}
                for customer_id in spends
                for spend in spends[customer_id]
            ],
        )

    def running_totals_spy(df, *args):
        sorted_cell_counts.append(df.count())
        return running_totals(df, *args)

    sorted_cell_counts = []
    target = str(tmp_path / "differences")
    monkeypatch.setattr(reconcile, "running_totals", running_totals_spy)
    old_table = create_spend_table(
        "old", {None: [1.0], 0: [2.0], 1: [None, 3.0, 3.0], 2: [4.0, 4.0, 5.0]}
    )
    new_table = create_spend_table(
        "new", {None: [2.0], 0: [None], 1: [3.0, None, 3.0], 2: [4.0, 5.0, 5.0]}
    )
    reconcile_scores(old_table, new_table, JANUARY, JANUARY, target)
    assert set(
        to_sorted_tuples(
            spark.read.parquet(target),
            "customer_id",
            "column_name",
            "position",
            "old_value",
            "new_value",
        )
    ) == {
        (None, "spend", 1, "1.0", "2.0"),
        (0, "spend", 1, "2.0", None),
        (2, "spend", 2, "4.0", "5.0"),
    }
    assert sorted_cell_counts == [2 * 3 * 32]
