"""Declared schemas for all input tables. Every column is nullable except a ledger's ID and load timestamp."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    TimestampNTZType,
    TimestampType,
)

from mainbank.functions.numbers import MONEY_TYPE

HOLDINGS_FLAGS = (
    "checking",
    "sight_account",
    "credit_card",
    "payroll",
    "term_deposit",
    "mutual_funds",
    "additional_card",
    "card_autopay",
    "mortgage",
    "transit_card",
    "savings",
    "autopay_count",
    "ins_protection",
    "ins_unemployment",
    "ins_credit_life",
)

COLUMNS: dict[str, dict[str, str]] = {
    "holdings": {
        "customer_id": "bigint",
        "load_date": "date",
        **dict.fromkeys(HOLDINGS_FLAGS, "int"),
    },
    "accounts": {"account_no": "string", "customer_id": "bigint", "load_date": "date"},
    "market_debt": {
        "customer_id": "bigint",
        "month": "date",
        "debt_thousands": MONEY_TYPE,
    },
    "own_debt": {
        "customer_id": "bigint",
        "month": "date",
        "entity": "string",
        "debtor_type": "int",
        "credit_type": "int",
        "amount": MONEY_TYPE,
    },
    "income": {"customer_id": "bigint", "month": "date", "income": MONEY_TYPE},
    "account_txns": {
        "txn_id": "bigint",
        "account_no": "string",
        "txn_date": "date",
        "txn_code": "string",
        "description": "string",
        "reversal": "string",
        "amount": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    },
    "debit_txns": {
        "txn_id": "bigint",
        "customer_id": "bigint",
        "txn_date": "date",
        "category_code": "string",
        "step": "string",
        "amount": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    },
    "credit_txns": {
        "txn_id": "bigint",
        "customer_id": "bigint",
        "txn_date": "date",
        "category_code": "bigint",
        "merchant_code": "string",
        "txn_type": "string",
        "sign": "string",
        "amount": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    },
    "wallet_txns": {
        "txn_id": "bigint",
        "customer_id": "bigint",
        "txn_date": "date",
        "commerce_code": "string",
        "commerce_name": "string",
        "message_type": "string",
        "response_code": "string",
        "amount": MONEY_TYPE,
        "void_amount": "string",
        "original_txn_id": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "category_map": {"category_code": "bigint", "category": "string"},
    "merchants": {"category_code": "bigint", "name": "string"},
    "library_files": {
        "path": "string",
        "content": "string",
        "modified_at": "timestamp_ntz",
    },
}

SNAPSHOTS = ("holdings", "accounts")
MONTHLY_REPORTS = ("market_debt", "own_debt", "income")
PAYMENT_LEDGERS = ("debit_txns", "credit_txns", "wallet_txns")
LEDGERS = ("account_txns", *PAYMENT_LEDGERS)
LOOKUPS = ("category_map", "merchants")
SCORING_SOURCES = (*SNAPSHOTS, *MONTHLY_REPORTS, *LEDGERS, *LOOKUPS)

# Business date column for each source that has one.
DATE_COLUMN = {
    **dict.fromkeys(SNAPSHOTS, "load_date"),
    **dict.fromkeys(MONTHLY_REPORTS, "month"),
    **dict.fromkeys(LEDGERS, "txn_date"),
}


class SchemaError(ValueError):
    """Raised when a source is missing, lacks a declared column or has an incompatible column type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def cast_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly ``columns`` by name, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def enforce_schema(df: DataFrame, source: str) -> DataFrame:
    """Validate and cast ``df`` to the schema of ``source``, raising a ``SchemaError`` that lists every mismatch."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for name, expected_type in COLUMNS[source].items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif not _is_compatible_type(actual_types[name], expected_type):
            errors.append(
                f"column {name} is {actual_types[name].simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return cast_to_schema(df, COLUMNS[source])


def _is_compatible_type(actual_type: DataType, expected_type: str) -> bool:
    """Check that types match, allowing zoned timestamps and exact numerics of any width if no fraction is lost."""
    # A partition column that contains only nulls is inferred as NullType.
    if isinstance(actual_type, NullType):
        return True
    if expected_type == "timestamp_ntz":
        return isinstance(actual_type, (TimestampNTZType, TimestampType))
    if expected_type not in ("int", "bigint", MONEY_TYPE):
        return actual_type.simpleString() == expected_type
    if isinstance(actual_type, DecimalType):
        return actual_type.scale <= (2 if expected_type == MONEY_TYPE else 0)
    return isinstance(actual_type, IntegralType)
