"""Helpers built on Spark's higher-order functions."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    floor,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark re-evaluates expressions in a lambda for every element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array, by default its cumulative sum.

    Doubling the offset takes ``n log n`` steps, whereas appending to an accumulator would copy ``n * n`` elements.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x))
        )

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(size(array) + 1)).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
