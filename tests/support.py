"""Helpers for building small test inputs and comparing Spark results with the SQL definitions."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from mainbank.sources.schemas import COLUMNS, HOLDINGS_FLAGS

NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}
_LEDGER_ROW_DEFAULTS = {
    "customer_id": 1,
    "txn_date": "2024-01-10",
    "amount": 100,
    "loaded_at": "2024-01-11",
}

# Default row per table, chosen to be included in the January 2024 close. Tests specify only overrides.
ROW_DEFAULTS = {
    "holdings": {
        "customer_id": 1,
        "load_date": "2024-01-30",
        **dict.fromkeys(HOLDINGS_FLAGS, 0),
    },
    "accounts": {"account_no": "1", "customer_id": 1, "load_date": "2024-01-01"},
    "market_debt": {"customer_id": 1, "month": "2023-12-01", "debt_thousands": 100},
    "own_debt": {
        "customer_id": 1,
        "month": "2023-12-01",
        "entity": "BANK",
        "debtor_type": 1,
        "credit_type": 2,
        "amount": 100,
    },
    "income": {"customer_id": 1, "month": "2024-01-01", "income": 1_000_000},
    "account_txns": {
        **_LEDGER_ROW_DEFAULTS,
        "account_no": "1",
        "txn_code": "9",
        "description": "giro",
        "reversal": "N",
    },
    "debit_txns": {**_LEDGER_ROW_DEFAULTS, "category_code": "1", "step": "OK"},
    "credit_txns": {
        **_LEDGER_ROW_DEFAULTS,
        "category_code": 1,
        "merchant_code": "5",
        "txn_type": "COMPRAS",
        "sign": "+",
    },
    "wallet_txns": {
        **_LEDGER_ROW_DEFAULTS,
        "commerce_code": "001",
        "commerce_name": "Viajes",
        "message_type": "0210",
        "response_code": "000",
        "void_amount": None,
        "original_txn_id": None,
    },
    "category_map": {"category_code": 1, "category": "A"},
    "merchants": {"category_code": 1, "name": "Tienda"},
    "library_files": {
        "path": "QUERIES/a.sql",
        "content": "",
        "modified_at": "2024-01-01",
    },
}
_txn_ids = count(1_000_000)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build the source table ``table_name``, filling omitted columns from ``ROW_DEFAULTS``."""
    columns = COLUMNS[table_name]

    def apply_defaults(row: Mapping) -> dict:
        assert set(row) <= set(
            columns
        ), f"{table_name} has no {set(row) - set(columns)}"
        values = {"txn_id": next(_txn_ids), **ROW_DEFAULTS[table_name], **row}
        return {
            column: _parse_value(values[column], dtype)
            for column, dtype in columns.items()
        }

    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    return pa.Table.from_pylist([apply_defaults(row) for row in rows], schema)


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write every source table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def get_test_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in COLUMNS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    tuples = zip(*(rows[name].to_pylist() for name in columns or rows.column_names))
    return sorted(tuples, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def get_parquet_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``folder`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def inject_crash_once(
    monkeypatch, target_class: type, method_name: str, after: bool, on_call: int = 1
) -> None:
    """Patch a method to raise ``SimulatedCrash`` on call number ``on_call``, before or ``after`` it runs."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(target_class, method_name, wrapper)


def _parse_value(value: object, dtype: str) -> object:
    return (
        _PARSERS[dtype](str(value))
        if dtype in _PARSERS and value is not None
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return (
        [(value is not None) for value in row],
        non_float_keys,
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=2e-9)
    return found == wanted
