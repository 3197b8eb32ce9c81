"""Tests for table sinks: overwrites, merges and crash recovery."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from mainbank import ScoreTable
from mainbank.filesystem import SharedPath
from mainbank.operators.combine import create_literal_df
from mainbank.sinks import BatchTable, MergeTable, ParquetTable
from mainbank.sinks.score_table import SCORE_TABLE_COLUMNS
from mainbank.sources.schemas import cast_to_schema
from tests.support import (
    DECEMBER,
    JANUARY,
    NOVEMBER,
    SimulatedCrash,
    get_parquet_mtimes,
    inject_crash_once,
    to_sorted_tuples,
)

COUNTER_COLUMNS = {"id": "bigint", "total": "bigint", "month": "date"}


def make_score_rows(spark, *keys):
    """Build a score DataFrame in reverse column order, with each non-key column set to its index in the table schema."""
    keys_df = create_literal_df(
        spark, keys, {"period": "date", "customer_id": "bigint"}
    )
    non_key_columns = {
        name: lit(position)
        for position, name in enumerate(SCORE_TABLE_COLUMNS)
        if name not in keys_df.columns
    }
    return keys_df.withColumns(non_key_columns).select(*reversed(SCORE_TABLE_COLUMNS))


def read_stored_keys(table):
    return to_sorted_tuples(table.read(NOVEMBER, JANUARY), "period", "customer_id")


@pytest.fixture
def scores(spark, tmp_path):
    table = ScoreTable.at(spark, str(tmp_path / "the bank's scores"))
    table.replace(
        make_score_rows(spark, (DECEMBER, 1), (JANUARY, 1), (JANUARY, 2)),
        [DECEMBER, JANUARY],
    )
    return table


def test_score_table_has_comments_is_partitioned_and_resolves_columns_by_name(
    spark, scores
):
    columns = spark.catalog.listColumns(scores.name)
    assert {column.name: column.dataType for column in columns} == SCORE_TABLE_COLUMNS
    assert all(column.description for column in columns)
    assert [column.name for column in columns if column.isPartition] == ["period"]
    assert spark.catalog.getTable(scores.name).description
    assert to_sorted_tuples(scores.read(DECEMBER, DECEMBER)) == [
        (DECEMBER, 1, *range(2, 33), "33")
    ]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_overwrites_only_target_periods_even_with_empty_input(
    spark, scores, setting, mode
):
    setting("spark.sql.sources.partitionOverwriteMode", mode)
    december_mtimes = get_parquet_mtimes(f"{scores.location}/period={DECEMBER}")
    scores.replace(make_score_rows(spark, (JANUARY, 3), (DECEMBER, 9)), [JANUARY])
    assert read_stored_keys(scores) == [(DECEMBER, 1), (JANUARY, 3)]
    scores.replace(make_score_rows(spark), [JANUARY, NOVEMBER])
    assert read_stored_keys(scores) == [(DECEMBER, 1)]
    assert (
        december_mtimes
        and get_parquet_mtimes(f"{scores.location}/period={DECEMBER}")
        == december_mtimes
    )


def test_failed_computation_preserves_existing_rows(spark, scores):
    failing_df = make_score_rows(spark, (JANUARY, 3)).withColumn(
        "tier", raise_error("stopped").cast("string")
    )
    with pytest.raises(PySparkException):
        scores.replace(failing_df, [JANUARY])
    assert read_stored_keys(scores) == [(DECEMBER, 1), (JANUARY, 1), (JANUARY, 2)]


def test_replace_accepts_dataframe_from_another_session(spark, scores):
    assert len(read_stored_keys(scores)) == 3
    scores.replace(make_score_rows(spark.newSession(), (JANUARY, 3)), [JANUARY])
    assert read_stored_keys(scores) == [(DECEMBER, 1), (JANUARY, 3)]


def test_recreated_catalog_table_recovers_existing_partitions(spark, scores):
    spark.sql(f"DROP TABLE {scores.name}")
    scores.replace(make_score_rows(spark), [JANUARY])
    assert read_stored_keys(scores) == [(DECEMBER, 1)]


def test_replace_preserves_other_periods_in_externally_created_table(spark, tmp_path):
    existing_df = cast_to_schema(
        make_score_rows(spark, (DECEMBER, 1)),
        dict(reversed(SCORE_TABLE_COLUMNS.items())),
    )
    existing_df.write.partitionBy("period").saveAsTable(
        "inherited_scores", path=str(tmp_path / "inherited")
    )
    table = ScoreTable(spark, "inherited_scores")
    assert read_stored_keys(table) == [(DECEMBER, 1)]
    table.replace(make_score_rows(spark, (JANUARY, 2)), [JANUARY])
    assert read_stored_keys(table) == [(DECEMBER, 1), (JANUARY, 2)]


def test_read_requires_period_range_and_prunes_partitions(scores):
    for first, last in [(None, None), (DECEMBER, None), (JANUARY, DECEMBER)]:
        with pytest.raises(ValueError, match="first and a last period"):
            scores.read(first, last)
    # Add a corrupt file so that any scan of the December partition fails.
    Path(scores.location, f"period={DECEMBER}", "damaged.parquet").write_text(
        "not Parquet"
    )
    assert to_sorted_tuples(scores.read(JANUARY, JANUARY), "customer_id") == [
        (1,),
        (2,),
    ]


def test_overwrite_drops_old_partitions_even_in_dynamic_mode(spark, tmp_path, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = ParquetTable(spark, str(tmp_path / "table"), COUNTER_COLUMNS, "month")
    assert table.read().isEmpty()
    for month in (DECEMBER, JANUARY):
        table.overwrite(create_literal_df(spark, [(1, 1, month)], COUNTER_COLUMNS))
    assert to_sorted_tuples(table.read()) == [(1, 1, JANUARY)]


def test_overwrite_rejects_directory_with_unrelated_data(spark, tmp_path):
    (tmp_path / "checkout" / ".git").mkdir(parents=True)
    spark.range(1).write.parquet(str(tmp_path / "other table"))
    for name in ("checkout", "other table"):
        table = ParquetTable(spark, str(tmp_path / name), COUNTER_COLUMNS)
        with pytest.raises(ValueError, match="holds other data"):
            table.overwrite(create_literal_df(spark, [], COUNTER_COLUMNS))


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = MergeTable(spark, str(tmp_path / "table"), COUNTER_COLUMNS, "month")
    table.upsert(
        create_literal_df(
            spark, [(1, 1, DECEMBER), (None, 1, None), (2, 1, None)], COUNTER_COLUMNS
        ),
        ["id"],
    )
    december_mtimes = get_parquet_mtimes(f"{table.path}/month={DECEMBER}")
    table.upsert(
        create_literal_df(spark, [(None, 5, None), (3, 5, JANUARY)], COUNTER_COLUMNS),
        ["id"],
    )
    assert set(to_sorted_tuples(table.read())) == {
        (1, 1, DECEMBER),
        (None, 5, None),
        (2, 1, None),
        (3, 5, JANUARY),
    }
    assert (
        december_mtimes
        and get_parquet_mtimes(f"{table.path}/month={DECEMBER}") == december_mtimes
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_large_partition_is_written_by_multiple_tasks(
    spark, tmp_path, setting, adaptive
):
    setting("spark.sql.adaptive.enabled", adaptive)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    table = MergeTable(spark, str(tmp_path / "table"), COUNTER_COLUMNS, "month")
    table.upsert(
        spark.range(0, 50_000, 1, 4).withColumns(
            {"total": lit(1), "month": lit(JANUARY)}
        ),
        ["id"],
    )
    assert len(get_parquet_mtimes(table.path)) > 1


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch, after):
    table = MergeTable(spark, str(tmp_path / "table"), COUNTER_COLUMNS, "month")

    def increment_total(batch_id):
        table.merge(
            create_literal_df(spark, [(1, 1, JANUARY)], COUNTER_COLUMNS),
            lambda existing_df, new_df: existing_df.union(new_df)
            .groupBy("id", "month")
            .agg(F.sum("total").alias("total")),
            batch_id,
        )

    increment_total(0)
    inject_crash_once(monkeypatch, MergeTable, "overwrite_partitions", after=after)
    with pytest.raises(SimulatedCrash):
        increment_total(1)
    increment_total(1)
    increment_total(1)
    assert to_sorted_tuples(table.read()) == [(1, 2, JANUARY)]


def test_batch_table_compacts_batches_and_recovers_from_truncated_commit(
    spark, tmp_path
):
    def sum_totals(df):
        return df.groupBy("id", "month").agg(F.sum("total").alias("total"))

    table = BatchTable(
        spark, str(tmp_path), COUNTER_COLUMNS, sum_totals, "month", fan_in=2
    )
    batch_df = create_literal_df(
        spark, [(1, 1, JANUARY), (None, 10, None)], COUNTER_COLUMNS
    )
    assert table.is_new() and table.read().isEmpty()
    for batch_id, expected_dir_count in enumerate([1, 1, 2, 1, 2]):
        table.add(batch_df, batch_id)
        table.add(batch_df, batch_id)
        assert sum(path.is_dir() for path in tmp_path.iterdir()) == expected_dir_count
    assert to_sorted_tuples(table.read()) == [(None, 50, None), (1, 5, JANUARY)]

    # Simulate a partial write by truncating the latest commit file.
    SharedPath(spark, f"{tmp_path}/_commit_0").write_text('{"batch_id": 4')
    assert to_sorted_tuples(table.read("id = 1"), "total") == [(4,)]
    table.add(batch_df, 4)
    assert to_sorted_tuples(table.read("id = 1"), "total") == [(5,)]
