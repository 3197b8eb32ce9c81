"""Tests for column expressions on edge-case values."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql.functions import col, when

from mainbank.functions import baskets, numbers, text
from mainbank.functions.conditions import first_failed_check


def evaluate(spark, values, expression):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"x": values}))
        .select(expression)
        .collect()
    ]


def test_as_code_ignores_whitespace_leading_zeros_and_zero_fraction(spark):
    valid = ["9", " 9 ", "0009", "9.0", "9.", "\t9.00\n", "+9"]
    invalid = ["9.5", "9.0000000001", "T9", "", " ", "9 9", "9e0", "٩", "9" * 25, None]
    assert evaluate(spark, valid + invalid, text.as_code("x")) == [9] * len(valid) + [
        None
    ] * len(invalid)


def test_as_decimal_supports_up_to_29_integer_digits(spark):
    actual = evaluate(
        spark,
        ["1" * 29, "000" + "1" * 29, "1" * 30, "-.5", "1e2", "NaN"],
        text.as_decimal("x"),
    )
    assert actual == [
        Decimal("1" * 29),
        Decimal("1" * 29),
        None,
        Decimal("-0.5"),
        None,
        None,
    ]


def test_numeric_join_keys_match_iff_numbers_are_equal(spark):
    equivalent_groups = [
        ["120", " 00120\t", "+120.00"],
        ["12"],
        ["0", "000.0"],
        ["12.5", "012.50"],
        ["-12"],
        ["1" * 29],
    ]
    key_sets = [
        set(evaluate(spark, group, text.numeric_join_key("x")))
        for group in equivalent_groups
    ]
    assert [len(key_set) for key_set in key_sets] == [1] * len(equivalent_groups)
    assert len(set.union(*key_sets) - {None}) == len(equivalent_groups)
    assert (
        evaluate(spark, ["1" * 30, "S/N", "", None], text.numeric_join_key("x"))
        == [None] * 4
    )


def test_normalize_digits_strips_whitespace_and_leading_zeros_at_any_length(spark):
    digits = when(text.is_digits("x"), text.normalize_digits("x"))
    assert evaluate(spark, [" 0120\t", "000", "7" * 60, "1.0", ""], digits) == [
        "120",
        "0",
        "7" * 60,
        None,
        None,
    ]


def test_contains_any_matches_literal_substrings_and_is_accent_sensitive(spark):
    actual = evaluate(
        spark,
        ["extension", "pensión", "a.b", "axb", None],
        text.contains_any("x", ["ENSION", "A.B"]),
    )
    assert actual == [True, False, True, False, None]
    assert evaluate(spark, ["anything"], text.contains_any("x", [])) == [False]


def test_clamp_and_cap_preserve_null_but_zero_if_below_does_not(spark):
    values = [None, -5, 9, 10, 99]
    assert evaluate(spark, values, numbers.clamp(col("x"), 0, 20)) == [
        None,
        0,
        9,
        10,
        20,
    ]
    assert evaluate(spark, values, numbers.cap(col("x"), 20)) == [None, -5, 9, 10, 20]
    assert evaluate(spark, values, numbers.zero_if_below(col("x"), 10)) == [
        0,
        0,
        0,
        10,
        99,
    ]


def test_bands_include_upper_bound_despite_floating_point_error(spark):
    band = numbers.assign_band(
        numbers.round_for_comparison("x"), [100, 250], ["low", "middle", "high"]
    )
    actual = evaluate(
        spark, [-1.0, 100.0, 100.00000000000001, 100.001, 251.0, None], band
    )
    assert actual == ["low", "low", "low", "middle", "high", None]


def test_first_failed_check_treats_null_as_failure(spark):
    outcome = first_failed_check(
        {"positive": col("x") > 0, "even": col("x") % 2 == 0}, "fine"
    )
    assert evaluate(spark, [None, -1, 1, 2], outcome) == [
        "positive",
        "positive",
        "even",
        "fine",
    ]


def test_basket_bitmask_decodes_to_ordered_product_names_and_count(spark):
    bitmask = baskets.PRODUCT_BITS["savings"] | baskets.PRODUCT_BITS["checking"]
    assert evaluate(spark, [0, bitmask], baskets.product_names("x")) == [
        "",
        "checking,savings",
    ]
    assert evaluate(
        spark, [0, bitmask], baskets.count_held_products("x", ["savings", "payroll"])
    ) == [0, 1]
