"""Tests for the physical plan properties needed to scale to large tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mainbank import Sources, primacy_scores
from mainbank.defaults import HISTORY_PERIODS
from mainbank.functions.dates import in_date_spans
from mainbank.history.ledger import CurrentLedger
from mainbank.operators.combine import NUM_SALTS, salted_join
from mainbank.operators.ordered import top_n_per_group
from mainbank.operators.versions import get_latest_versions_where
from mainbank.periods import month_span
from mainbank.plans import features
from mainbank.plans.holdings import product_holdings
from mainbank.plans.payments import monthly_breadth, payment_lines
from mainbank.sources.schemas import LEDGERS
from mainbank.workspace import materialize
from tests.support import JANUARY, get_test_data_dir, to_sorted_tuples


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def supplied(spark, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")
    return Sources.from_folder(spark, get_test_data_dir("sf0.001"))


def test_full_history_scans_each_ledger_once_with_date_predicate_pushdown(
    supplied, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        features,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    plans.append(get_query_plan(primacy_scores(supplied, HISTORY_PERIODS)))
    plan = "\n".join(plans)
    for ledger in LEDGERS:
        (scan,) = [line for line in plan.splitlines() if f"/{ledger}.parquet" in line]
        assert (
            "GreaterThanOrEqual(txn_date,2023-06-01), LessThanOrEqual(txn_date,2024-01-31)"
            in scan
        )
        assert not re.search("txn_id|loaded_at", scan.partition("ReadSchema")[2])
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Window", plan)


def test_lookups_are_broadcast_only_below_size_threshold(supplied, setting):
    assert "Exchange hashpartitioning" not in get_query_plan(payment_lines(supplied))
    setting("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in get_query_plan(payment_lines(supplied))


@pytest.mark.parametrize(
    "periods", [[JANUARY], HISTORY_PERIODS], ids=["one period", "several"]
)
def test_unselected_snapshot_partitions_are_pruned(spark, supplied, tmp_path, periods):
    supplied["holdings"].write.partitionBy("load_date").parquet(
        str(tmp_path / "holdings.parquet")
    )
    # Deliberately corrupt a snapshot that is in the target month but is not its latest: reading its rows would fail.
    corrupt_path = (
        tmp_path / "holdings.parquet" / "load_date=2024-01-15" / "damaged.parquet"
    )
    pq.write_table(pa.table({"customer_id": ["no number"]}), corrupt_path)
    partitioned_df = Sources.from_folder(spark, str(tmp_path))["holdings"]
    assert to_sorted_tuples(
        product_holdings(partitioned_df, periods)
    ) == to_sorted_tuples(product_holdings(supplied["holdings"], periods))


def test_salted_join_computes_salts_in_one_shuffle(supplied, many_tasks):
    plan = get_query_plan(
        salted_join(supplied["holdings"], supplied["income"], ["customer_id"], "left")
    )
    left_shuffles = 2
    right_shuffles = 1
    salt_shuffles = 1
    assert (
        plan.count("Exchange hashpartitioning")
        == left_shuffles + right_shuffles + salt_shuffles
    )


@pytest.mark.parametrize(
    ("rows_of_key", "shuffles"), [(NUM_SALTS, 2), (NUM_SALTS + 1, 4)]
)
def test_salted_join_with_probe_adds_shuffles_only_for_hot_keys(
    spark, many_tasks, rows_of_key, shuffles
):
    left = spark.range(3).selectExpr("nullif(id, 0) AS key")
    right = spark.range(rows_of_key + 1).selectExpr(
        "if(id = 0, 7L, 1L) AS key", "id AS value"
    )
    result = salted_join(left, right, ["key"], "left", probe=True)
    assert get_query_plan(result).count("Exchange hashpartitioning") == shuffles
    assert to_sorted_tuples(result) == to_sorted_tuples(left.join(right, "key", "left"))


@pytest.mark.parametrize("common", [0, 3, 64, 100])
def test_breadth_is_exact_for_any_number_of_bitmask_encoded_categories(spark, common):
    df = spark.range(2 * 2 * 71).selectExpr(
        f"DATE '{JANUARY}' AS month",
        "nullif(id % 2, 0) AS customer_id",
        "string(nullif(id % 71, 70)) AS category",
        "1 AS net_count",
    )
    result = monthly_breadth(df, [str(i) for i in range(common)])
    assert to_sorted_tuples(result, "customer_id", "categories", "net_count") == [
        (None, 70, 142),
        (1, 70, 142),
    ]


def test_top_n_applies_partial_limit_before_shuffle(supplied):
    plan = get_query_plan(
        top_n_per_group(supplied["income"], ["month"], ["income"], 100)
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_latest_versions_pushes_down_date_filter_and_handles_date_corrections(
    sources, setting
):
    setting("spark.sql.maxMetadataStringLength", "10000")
    inside, outside = "2024-01-10", "2023-06-10"
    dates_by_txn = {
        1: (inside, outside),
        2: (outside, inside),
        3: (inside, None),
        4: (inside, inside),
        5: (outside, outside),
    }
    deliveries = [
        {
            "txn_id": txn_id,
            "txn_date": txn_date,
            "amount": version,
            "loaded_at": f"2024-02-0{version}",
        }
        for txn_id, txn_dates in dates_by_txn.items()
        for version, txn_date in enumerate(txn_dates, 1)
    ]
    latest_df = get_latest_versions_where(
        sources(debit_txns=deliveries)["debit_txns"],
        in_date_spans("txn_date", month_span(JANUARY)),
    )
    payload_scan, version_scan = (
        line.partition("PushedFilters")[2]
        for line in get_query_plan(latest_df).splitlines()
        if "FileScan" in line
    )
    assert (
        "GreaterThanOrEqual(txn_date,2024-01-01)" in payload_scan
        and "amount" in payload_scan
    )
    assert "GreaterThan(loaded_at," in version_scan and "amount" not in version_scan
    assert to_sorted_tuples(latest_df, "txn_id", "amount") == [(2, 2), (4, 2)]


def test_merge_looks_up_only_batch_ids_without_shuffling_stored_rows(
    spark, sources, tmp_path
):
    ledger = CurrentLedger(spark, str(tmp_path / "ledger"), "debit_txns")
    ledger.merge(
        sources(debit_txns=[{"txn_id": txn_id} for txn_id in range(1000)])["debit_txns"]
    )
    existing_df = ledger.known(
        sources(debit_txns=[{"txn_id": txn_id} for txn_id in (3, 3, 998, 2000)])[
            "debit_txns"
        ]
    )
    assert "Exchange hashpartitioning" not in get_query_plan(existing_df)
    assert to_sorted_tuples(existing_df, "txn_id") == [(3,), (998,)]
