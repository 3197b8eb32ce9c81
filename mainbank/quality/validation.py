"""Row-level validation of the scoring sources. Sources are read-only; rejected rows are copied to a quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
)

from mainbank.functions.conditions import first_failed_check
from mainbank.functions.text import is_number
from mainbank.model import DEFAULT_MODEL, Model
from mainbank.operators.combine import create_literal_df, union_by_name
from mainbank.sinks import ParquetTable
from mainbank.sources import Sources
from mainbank.sources.schemas import (
    COLUMNS,
    DATE_COLUMN,
    LEDGERS,
    LOOKUPS,
    MONTHLY_REPORTS,
    SCORING_SOURCES,
)

REJECTION_REASONS = ("missing_key", "bad_date", "bad_number")
QUARANTINE_COLUMNS = {"source": "string", "reason": "string", "record": "string"}

# String columns that must always hold numeric values, by source.
_NUMERIC_STRING_COLUMNS = {
    "accounts": ("account_no",),
    "account_txns": ("account_no", "txn_code"),
    "debit_txns": ("category_code",),
    "credit_txns": ("merchant_code",),
}


def get_rejected_rows(
    df: DataFrame, source: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return a source's invalid rows as JSON, each with the first applicable reason in ``REJECTION_REASONS``."""
    checks = dict(
        zip(
            REJECTION_REASONS,
            (_has_keys(source), _has_date(source), _has_valid_numbers(source, model)),
        )
    )
    record = to_json(
        struct("*"),
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        },
    )
    return df.select(
        lit(source).alias("source"),
        first_failed_check(checks, None).alias("reason"),
        record.alias("record"),
    ).filter("reason IS NOT NULL")


def validate_sources(
    sources: Sources, quarantine_path: str, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Overwrite the quarantine table with the rejected rows and return one row of validation counts per source."""
    spark = sources["holdings"].sparkSession
    quarantine = ParquetTable(spark, quarantine_path, QUARANTINE_COLUMNS, "source")
    quarantine.overwrite(
        union_by_name(
            get_rejected_rows(sources[name], name, model) for name in SCORING_SOURCES
        )
    )

    metric_inputs = union_by_name(
        [
            *(_count_row_copies(sources[name], name) for name in SCORING_SOURCES),
            quarantine.read().select("source", "reason"),
            create_literal_df(
                spark, [(name,) for name in SCORING_SOURCES], {"source": "string"}
            ),
        ]
    )
    row_count = coalesce(F.sum("copies"), lit(0))
    return metric_inputs.groupBy("source").agg(
        row_count.alias("row_count"),
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ),
        (row_count - count("reason")).alias("valid"),
        (row_count - count("copies")).alias("repeated_rows"),
    )


def _count_row_copies(df: DataFrame, source: str) -> DataFrame:
    """Count the ``copies`` of each distinct row. Id and load time identify a ledger row, so only they are shuffled."""
    key_columns = ("txn_id", "loaded_at") if source in LEDGERS else df.columns
    return (
        df.groupBy(*key_columns)
        .count()
        .selectExpr(f"'{source}' AS source", "`count` AS copies")
    )


def _has_keys(source: str) -> Column:
    keys = ("category_code",) if source in LOOKUPS else ("account_no", "customer_id")
    return expr(
        " AND ".join(f"{key} IS NOT NULL" for key in keys if key in COLUMNS[source])
    )


def _has_date(source: str) -> Column:
    if source in MONTHLY_REPORTS:
        return expr("day(month) = 1")
    return isnotnull(DATE_COLUMN[source]) if source in DATE_COLUMN else lit(True)


def _has_valid_numbers(source: str, model: Model) -> Column:
    if source == "wallet_txns":
        is_void = col("message_type").eqNullSafe(model.payments.wallet_void)
        return ~is_void | _is_null_or_numeric("void_amount")
    is_valid = lit(True)
    for column in _NUMERIC_STRING_COLUMNS.get(source, ()):
        is_valid &= _is_null_or_numeric(column)
    return is_valid


def _is_null_or_numeric(column: str) -> Column:
    return isnull(column) | is_number(column)
