"""Named row-level checks. The same ordered checks filter a ledger and give the rejection reason for dropped rows."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def passes_all(checks: Mapping[str, Column]) -> Column:
    """Return whether the row passes every check."""
    return reduce(operator.and_, checks.values())


def first_failed_check(checks: Mapping[str, Column], default: str | None) -> Column:
    """Return the name of the first check that evaluates to false or null, or ``default`` if all pass."""
    result = lit(default)
    for name, condition in reversed(list(checks.items())):
        result = when(condition, result).otherwise(name)
    return result
