"""Shared Spark session and factory fixtures for small source tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import DataFrame, SparkSession

from mainbank import Sources, build_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with midnight DST transitions to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Return a factory that writes source tables to a new directory. Tables with no rows given are empty."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"tables_{next(counter)}", **rows_by_table
    )


@pytest.fixture
def sources(spark, tables) -> Callable[..., Sources]:
    """Return a factory that writes source tables with ``tables`` and loads them as ``Sources``."""
    return lambda **rows_by_table: Sources.from_folder(spark, tables(**rows_by_table))


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(setting) -> None:
    """Disable partition coalescing and auto-broadcast so small inputs span many tasks, as large ones do."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def shuffled_rows(setting) -> Callable[[DataFrame], int]:
    """Return a function that runs a DataFrame and counts shuffle records written, with AQE and auto-broadcast off."""
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def count_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_records = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_records + (metric.get().value() if metric.isDefined() else 0)

    def measure_shuffle(df: DataFrame) -> int:
        df.collect()
        return count_shuffle_records(df._jdf.queryExecution().executedPlan())

    return measure_shuffle
