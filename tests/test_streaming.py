"""Test that each streaming query's final result matches its SQL definition across batches and restarts."""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import date, timedelta
from operator import itemgetter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mainbank import ScoreTable, Sources
from mainbank.defaults import RUN_DATE
from mainbank.definitions import get_statement_sql
from mainbank.session import session_for_state
from mainbank.sinks import BatchTable, MergeTable, ParquetTable
from mainbank.sources.schemas import COLUMNS, LEDGERS
from mainbank.streaming import queries
from mainbank.streaming.accounts import LedgerIngest
from mainbank.streaming.wallet import ApprovalWindows, ReversalPairs
from tests.awkward import generate_edge_case_rows
from tests.support import (
    DECEMBER,
    JANUARY,
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    get_parquet_mtimes,
    run_sql,
    inject_crash_once,
    to_sorted_tuples,
)

STREAMING_SOURCES = (*LEDGERS, "library_files")


class SourceFileFeed:
    """A directory of source tables where streaming sources receive data one Parquet file at a time."""

    def __init__(self, folder: Path, rows: dict) -> None:
        self.folder = str(folder)
        self._deliveries = 0
        self._started = time.time() - 100
        self.deliver(
            **{
                name: () if name in STREAMING_SOURCES else rows.get(name, ())
                for name in COLUMNS
            }
        )

    def deliver(self, **rows) -> None:
        self._deliveries += 1
        for name, table_rows in rows.items():
            folder = Path(self.folder, f"{name}.parquet")
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, table_rows),
                file := folder / f"{self._deliveries}.parquet",
            )
            # The file source orders files by modification time, so set distinct times to avoid ties.
            os.utime(file, (self._started + self._deliveries,) * 2)


@pytest.mark.parametrize(
    ("name", "sink", "write"),
    [
        ("stream_ledger_ingest", ParquetTable, "append"),
        ("stream_account_activity", ParquetTable, "append"),
        ("stream_payment_profile", BatchTable, "add"),
        ("stream_debit_activity_spells", BatchTable, "add"),
        ("stream_wallet_approval_windows", MergeTable, "upsert"),
        ("stream_library_catalog", MergeTable, "merge"),
    ],
)
def test_out_of_order_rows_are_counted_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, name, sink, write
):
    rows = generate_edge_case_rows(seed=6)
    shuffled = {
        table: Random(0).sample(rows[table], len(rows[table]))
        for table in STREAMING_SOURCES
    }
    feed = SourceFileFeed(tmp_path / "feed", rows)

    def run_stream():
        return getattr(queries, name)(spark, feed.folder, target=str(tmp_path / "job"))

    feed.deliver(**{table: shuffled[table][::2] for table in STREAMING_SOURCES})
    run_stream()
    feed.deliver(**{table: shuffled[table][1::2] for table in STREAMING_SOURCES})
    inject_crash_once(monkeypatch, sink, write, after=True)
    with pytest.raises(StreamingQueryException):
        run_stream()
    assert_same_rows(run_stream(), run_sql(feed.folder, get_statement_sql(name)))


@pytest.mark.parametrize(
    ("name", "rows_written"),
    [
        ("stream_account_activity", 1),
        ("stream_payment_profile", 2),
        ("stream_debit_activity_spells", 1),
    ],
)
def test_single_row_batch_does_not_rewrite_other_customers_files(
    spark, tmp_path, name, rows_written
):
    accounts = [
        {"account_no": str(customer_id), "customer_id": customer_id}
        for customer_id in range(500)
    ]
    feed = SourceFileFeed(tmp_path / "feed", {"accounts": accounts})
    target = tmp_path / "job"

    def run_batch_and_get_mtimes(customer_ids):
        feed.deliver(
            debit_txns=[{"customer_id": customer_id} for customer_id in customer_ids],
            account_txns=[
                {"account_no": str(customer_id)} for customer_id in customer_ids
            ],
        )
        result_df = getattr(queries, name)(spark, feed.folder, target=str(target))
        assert_same_rows(result_df, run_sql(feed.folder, get_statement_sql(name)))
        return get_parquet_mtimes(target)

    before = run_batch_and_get_mtimes(range(500))
    after = run_batch_and_get_mtimes([7])
    assert before.items() < after.items()
    assert (
        sum(pq.read_metadata(file).num_rows for file in after.keys() - before.keys())
        == rows_written
    )


def test_accepted_and_quarantined_transactions_go_to_separate_tables(
    spark, tables, tmp_path
):
    txns = [
        {"txn_id": 1},
        {"txn_id": 1},
        {"txn_id": 2, "txn_date": None},
        {"txn_id": 3, "account_no": "1.0"},
    ]
    job = LedgerIngest(spark, str(tmp_path / "job"))
    job.catch_up(Sources.from_arrivals(spark, tables(account_txns=txns)))
    assert to_sorted_tuples(job.accepted.read(), "txn_id", "month") == [(1, JANUARY)]
    assert to_sorted_tuples(job.quarantine.read(), "txn_id", "outcome") == [
        (2, "no_date"),
        (3, "bad_account"),
    ]


def test_deduplication_skips_unrelated_month_partitions(spark, tmp_path):
    feed = SourceFileFeed(tmp_path / "feed", {})
    job = LedgerIngest(spark, str(tmp_path / "job"))
    duplicates = [
        {"txn_id": 1},
        {"txn_id": 2, "txn_date": None},
        {"txn_id": 3, "account_no": "1.0"},
    ]
    feed.deliver(account_txns=[*duplicates, {"txn_id": 4, "txn_date": DECEMBER}])
    job.catch_up(Sources.from_arrivals(spark, feed.folder))
    # Add a corrupt file to a partition the next batch does not need, so that reading it would fail.
    Path(job.accepted.path, f"month={DECEMBER}", "damaged.parquet").write_text(
        "no Parquet"
    )
    feed.deliver(account_txns=[*duplicates, {"txn_id": 5}])
    job.catch_up(Sources.from_arrivals(spark, feed.folder))
    assert to_sorted_tuples(job.accepted.read_partitions([JANUARY]), "txn_id") == [
        (1,),
        (5,),
    ]
    assert to_sorted_tuples(job.quarantine.read(), "txn_id") == [(2,), (3,)]


def test_late_purchase_merges_two_activity_spells(spark, tmp_path):
    feed = SourceFileFeed(tmp_path / "feed", {})

    def run_and_get_purchase_counts(*day_offsets):
        feed.deliver(
            debit_txns=[
                {"txn_date": DECEMBER + timedelta(offset)} for offset in day_offsets
            ]
        )
        return to_sorted_tuples(
            queries.stream_debit_activity_spells(
                spark, feed.folder, str(tmp_path / "job")
            ),
            "purchases",
        )

    assert run_and_get_purchase_counts(0, 60, 91) == [(1,), (1,), (1,)]
    assert run_and_get_purchase_counts(30) == [(1,), (3,)]


def test_late_out_of_order_rows_update_scores_after_crash(spark, tmp_path, monkeypatch):
    rows = generate_edge_case_rows(seed=6)
    on_time = {
        name: [row for row in rows[name] if row["loaded_at"].date() < RUN_DATE]
        for name in LEDGERS
    }
    late = {
        name: [row for row in rows[name] if row["loaded_at"].date() >= RUN_DATE]
        for name in LEDGERS
    }
    feed = SourceFileFeed(tmp_path / "feed", rows)

    def run_stream():
        return queries.stream_period_reclose(
            spark, feed.folder, target=str(tmp_path / "job")
        )

    feed.deliver(**{name: on_time[name] + late[name][::2] for name in LEDGERS})
    run_stream()
    feed.deliver(**{name: late[name][1::2] for name in LEDGERS})
    inject_crash_once(monkeypatch, ScoreTable, "replace", after=False)
    with pytest.raises(StreamingQueryException):
        run_stream()
    assert_same_rows(
        run_stream(), run_sql(feed.folder, get_statement_sql("stream_period_reclose"))
    )


def test_reversals_match_purchases_across_batches_and_restarts(spark, tmp_path):
    def make_reversal(txn_id, original_txn_id, loaded_at):
        return {
            "txn_id": txn_id,
            "original_txn_id": original_txn_id,
            "loaded_at": loaded_at,
            "message_type": "0430",
        }

    # These messages span the start of daylight saving time in the session time zone (2023-09-03).
    messages = [
        make_reversal(11, 1, "2023-08-01 00:00"),
        make_reversal(12, 1, "2023-07-31 23:59"),
        {"txn_id": 1, "loaded_at": "2023-08-31"},
        {"txn_id": 1, "loaded_at": "2023-08-31"},
        {"txn_id": 1, "loaded_at": "2023-09-03 00:30", "amount": 7},
        make_reversal(13, 1, "2023-09-30 00:00"),
        make_reversal(14, 1, "2023-09-30 00:01"),
        make_reversal(14, 1, "2023-09-30 00:01"),
        make_reversal(15, None, "2023-10-01"),
        {"txn_id": 2, "loaded_at": "2024-01-01", "response_code": "051"},
        make_reversal(16, 2, "2024-01-02"),
        make_reversal(17, 1, "2024-01-02"),
    ]
    messages.sort(key=itemgetter("loaded_at"))
    feed = SourceFileFeed(tmp_path / "feed", {})
    job = ReversalPairs(spark, str(tmp_path / "job"), salts=3)
    sources = Sources.from_arrivals(spark, feed.folder)
    feed.deliver(wallet_txns=messages[:3])
    assert to_sorted_tuples(job.catch_up(sources), "txn_id", "purchase_txn_id") == [
        (11, 1)
    ]
    feed.deliver(wallet_txns=messages[3:])
    assert_same_rows(
        job.close(sources),
        run_sql(feed.folder, get_statement_sql("stream_wallet_reversal_pairs")),
    )


def test_resumed_stream_with_single_file_batches_emits_all_reversals(
    spark, tmp_path, caplog
):
    feed = SourceFileFeed(tmp_path / "feed", {})
    unmatched_reversal = {"message_type": "0430", "original_txn_id": 99}

    def run_and_get_txn_ids(*months, **options):
        for month in months:
            feed.deliver(
                wallet_txns=[
                    {
                        "txn_id": month,
                        "loaded_at": date(2024, month, 1),
                        **unmatched_reversal,
                    }
                ]
            )
        result_df = queries.stream_wallet_reversal_pairs(
            spark, feed.folder, str(tmp_path / "job"), **options
        )
        return [txn_id for (txn_id,) in to_sorted_tuples(result_df, "txn_id")]

    assert run_and_get_txn_ids(1, end_of_feed=False) == []
    assert run_and_get_txn_ids(2, 3, 4, files_per_batch=1) == [1, 2, 3, 4]
    assert "too late" not in caplog.text
    assert run_and_get_txn_ids(5) == [1, 2, 3, 4]
    assert "1 rows came too late" in caplog.text


def make_reversals(original_txn_id, txn_ids):
    return [
        {"txn_id": txn_id, "original_txn_id": original_txn_id, "message_type": "0430"}
        for txn_id in txn_ids
    ]


def test_complete_feed_replicates_only_purchases_with_skewed_keys(
    spark, tables, tmp_path
):
    purchases = [
        {"txn_id": 1},
        {"txn_id": 2},
        {"txn_id": 2},
        {"txn_id": 3, "amount": None, "customer_id": None},
    ]
    edge_cases = [
        *make_reversals(2, [10, 10]),
        *make_reversals(3, [11]),
        *make_reversals(99, [12]),
        {"message_type": None},
    ]
    skewed_reversals = [
        *make_reversals(1, range(100, 300)),
        *make_reversals(None, range(300, 500)),
    ]
    folder = tables(wallet_txns=purchases + edge_cases + skewed_reversals)
    result_df = queries.stream_wallet_reversal_pairs(
        spark, folder, str(tmp_path / "job")
    )
    assert_same_rows(
        result_df, run_sql(folder, get_statement_sql("stream_wallet_reversal_pairs"))
    )

    def read_first_batch_state(join_side):
        reader = spark.read.format("statestore").options(joinSide=join_side, batchId=0)
        return reader.load(str(tmp_path / "job" / "checkpoint")).select("value.*")

    assert Counter(
        to_sorted_tuples(read_first_batch_state("right"), "purchase_txn_id")
    ) == {(1,): 4, (2,): 1, (3,): 1}
    assert (
        read_first_batch_state("left")
        .filter("wanted = 1")
        .select("salt")
        .distinct()
        .count()
        == 4
    )


@pytest.mark.parametrize("began_as_complete", [False, True])
def test_resumed_job_keeps_salting_consistent_with_stored_purchases(
    spark, tmp_path, monkeypatch, began_as_complete
):
    feed = SourceFileFeed(tmp_path / "feed", {})

    def run_stream(**options):
        return queries.stream_wallet_reversal_pairs(
            spark, feed.folder, str(tmp_path / "job"), **options
        )

    feed.deliver(
        wallet_txns=[{"txn_id": 1}, {"txn_id": 2}, *make_reversals(2, range(10, 20))]
    )
    inject_crash_once(monkeypatch, ReversalPairs, "catch_up", after=True)
    with pytest.raises(SimulatedCrash):
        run_stream(end_of_feed=began_as_complete)
    feed.deliver(
        wallet_txns=[
            *make_reversals(1, range(100, 300)),
            {"txn_id": 2, "loaded_at": "2024-01-12"},
        ]
    )
    assert_same_rows(
        run_stream(),
        run_sql(feed.folder, get_statement_sql("stream_wallet_reversal_pairs")),
    )


def test_only_affected_periods_are_rescored(spark, tmp_path):
    feed = SourceFileFeed(
        tmp_path / "feed", {"holdings": [{"load_date": "2023-12-31"}, {}]}
    )
    target = tmp_path / "job"

    def run_stream():
        return queries.stream_period_reclose(
            spark, feed.folder, [DECEMBER, JANUARY], target=str(target)
        )

    run_stream()
    december_mtimes = get_parquet_mtimes(target / "scores" / f"period={DECEMBER}")
    feed.deliver(
        debit_txns=[
            {"loaded_at": "2024-02-10"},
            {"loaded_at": "2024-02-10", "txn_date": date(2023, 9, 30)},
        ]
    )
    assert to_sorted_tuples(run_stream(), "period", "spend") == [
        (DECEMBER, 0),
        (JANUARY, 100),
    ]
    assert (
        december_mtimes
        and get_parquet_mtimes(target / "scores" / f"period={DECEMBER}")
        == december_mtimes
    )

    # Simulate a new process, which starts with an empty catalog and may have no new input.
    spark.sql(f"DROP TABLE {ScoreTable.at(spark, str(target / 'scores')).name}")
    assert run_stream().count() == 2


def test_running_stream_picks_up_new_files(spark, tmp_path):
    feed = SourceFileFeed(tmp_path / "feed", {})
    job = ApprovalWindows(spark, str(tmp_path / "job"))
    query = job.start(
        Sources.from_arrivals(spark, feed.folder, files_per_batch=1),
        every="100 milliseconds",
    )
    try:
        feed.deliver(wallet_txns=[{}] * 3 + [{"response_code": None}] * 2)
        deadline = time.monotonic() + 60
        while (
            not any(progress.numInputRows for progress in query.recentProgress)
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        to_sorted_tuples(job.result(), "attempts", "approved", "alert")
        == [(5, 3, True)] * 4
    )


def test_local_mode_caps_state_partitions_at_core_count(spark, setting):
    setting("spark.sql.shuffle.partitions", "5000")
    state_session = session_for_state(spark)
    assert state_session.conf.get("spark.sql.shuffle.partitions") == str(
        spark.sparkContext.defaultParallelism
    )
    assert state_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
