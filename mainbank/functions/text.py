"""Parse codes, numbers and labels from the source systems' padded strings."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    expr,
    greatest,
    lit,
    ltrim,
    map_from_arrays,
    try_element_at,
    upper,
)

_WHITE_SPACE = " \t\n\v\f\r"
_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*|\.\d+)\s*\z"
_WHOLE_NUMBER = r"^\s*[+-]?\d+(?:\.0*)?\s*\z"
_DIGITS = r"^\s*\d+\s*\z"
_SIGNIFICANT_DIGITS = r"^\s*\+?0*(\d{1,29})(?:\.0*)?\s*\z"


def trim_whitespace(column: str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` does not remove tabs."""
    return btrim(column, lit(_WHITE_SPACE))


def is_number(column: str) -> Column:
    """Return whether the string is a plain decimal number, ignoring surrounding whitespace."""
    return expr(_rlike_sql(column, _DECIMAL_NUMBER))


def is_digits(column: str) -> Column:
    """Return whether the string contains only digits, ignoring surrounding whitespace."""
    return expr(_rlike_sql(column, _DIGITS))


def as_decimal(column: str, data_type: str = "decimal(38,9)") -> Column:
    """Parse the string as a decimal; null if malformed or out of range. The default type holds 29 integer digits."""
    return expr(
        f"if({_rlike_sql(column, _DECIMAL_NUMBER)}, try_cast(`{column}` AS {data_type}), NULL)"
    )


def numeric_join_key(column: str) -> Column:
    """Normalize a numeric string of up to 29 digits to a canonical join key, or null if it is malformed.

    Strings are faster to hash and sort than decimals of this precision, and integers skip the decimal cast entirely.
    """
    integer_key = expr(
        f"nullif(regexp_extract(`{column}`, r'{_SIGNIFICANT_DIGITS}', 1), '')"
    )
    return coalesce(integer_key, as_decimal(column).cast("string"))


def as_code(column: str) -> Column:
    """Parse an integer code: ``' 9 '``, ``'0009'`` and ``'9.0'`` become 9; ``'9.5'`` and ``'T9'`` become null."""
    return expr(_as_code_sql(column))


def code_in(column: str, codes: Iterable[int]) -> Column:
    """Return whether the value parsed by ``as_code`` is in ``codes``. Never returns null."""
    codes_sql = ", ".join(str(int(code)) for code in codes) or "NULL"
    return expr(f"coalesce({_as_code_sql(column)} IN ({codes_sql}), false)")


def normalize_digits(column: str) -> Column:
    """Strip padding and leading zeros from a string of any length that passes ``is_digits``; all zeros give ``'0'``."""
    return greatest(ltrim(trim_whitespace(column), lit("0")), lit("0"))


def contains_any(column: str, substrings: Iterable[str]) -> Column:
    """Return whether the uppercased string contains any of ``substrings``. Accent-sensitive; preserves nulls."""
    return upper(column).rlike(
        "|".join(re.escape(substring) for substring in substrings) or "(?!)"
    )


def map_labels(
    column: str, labels: Iterable[tuple[str, object]], default: object = None
) -> Column:
    """Map the string to its label by exact match, returning ``default`` for unmatched or null values."""
    lookup = dict(labels)
    if not lookup:
        return lit(default)
    label_map = map_from_arrays(lit(list(lookup)), lit(list(lookup.values())))
    return coalesce(try_element_at(label_map, column), lit(default))


def _rlike_sql(column: str, pattern: str) -> str:
    return f"`{column}` RLIKE r'{pattern}'"


def _as_code_sql(column: str) -> str:
    return f"if({_rlike_sql(column, _WHOLE_NUMBER)}, try_cast(substring_index(`{column}`, '.', 1) AS BIGINT), NULL)"
