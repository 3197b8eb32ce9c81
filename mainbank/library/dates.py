"""Compare the manually entered last-change date in each header with the file's modification date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    datediff,
    expr,
    lit,
    lower,
    regexp_extract,
    when,
)

# Spanish month names.
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
_YEAR = "([1-9][0-9]{3})"
_NUMBER = "([0-9]{1,2})"
_NAME = f"({'|'.join(MONTH_NAMES)})"


def audit_dates(headers: DataFrame) -> DataFrame:
    """Report how many days ``stated_date`` lags ``modified_date`` for each well-formed query file."""
    days_behind = col("days_behind")
    status = (
        when(days_behind > 0, "outdated")
        .when(days_behind < 0, "ahead")
        .when(days_behind == 0, "current")
    )
    return (
        headers.filter(~col("malformed"))
        .select(
            "path",
            parse_header_date("date_text").alias("stated_date"),
            expr("date(modified_at) AS modified_date"),
        )
        .withColumn("days_behind", datediff("modified_date", "stated_date"))
        .withColumn("status", status.otherwise("unreadable"))
    )


def parse_header_date(text_col: str) -> Column:
    """Parse an entire string as a date in the form ``2023-3-31``, ``31/3/2023`` or ``31 de marzo de 2023``.

    Leading zeros, ASCII case and surrounding spaces, tabs and line feeds are ignored. Returns null for any other
    format, years before 1000 and invalid calendar dates.
    """

    def extract_parts(pattern: str) -> list[Column]:
        anchored_pattern = rf"(?i)\A[ \t\n]*+{pattern}[ \t\n]*+\z"
        return [
            regexp_extract(text_col, anchored_pattern, group) for group in (1, 2, 3)
        ]

    def try_make_date(year: Column, month: Column, day: Column) -> Column:
        return concat_ws("-", year, month, day).try_cast("date")

    day, month_name, year = extract_parts(f"{_NUMBER} de {_NAME} de {_YEAR}")
    return coalesce(
        try_make_date(*extract_parts(f"{_YEAR}-{_NUMBER}-{_NUMBER}")),
        try_make_date(*reversed(extract_parts(f"{_NUMBER}/{_NUMBER}/{_YEAR}"))),
        try_make_date(
            year, array_position(lit(list(MONTH_NAMES)), lower(month_name)), day
        ),
    )
