"""Statistical randomness tests for encoded strings, implemented as Spark expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cbrt,
    coalesce,
    exp,
    least,
    lit,
    octet_length,
    position,
    regexp_count,
    replace,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from mainbank.llm.expressions import array_sum, let

_SYMBOL_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/")
# Abramowitz and Stegun 7.1.26: erfc(x) is approximately exp(-x^2) times this polynomial in 1 / (1 + scale * x).
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


@dataclass(frozen=True)
class Encoding:
    """A named alphabet. ``needs_digit`` requires at least one digit, so that plain words do not match."""

    name: str
    alphabet: str
    needs_digit: bool = False

    def fits(self, symbols: Column) -> Column:
        return symbols.rlike(
            f"^{'(?=.*[0-9])' if self.needs_digit else ''}[{self.alphabet}]+$"
        )

    def described(self) -> Column:
        class_probs = [
            len(set(chars) & set(self.alphabet)) / len(self.alphabet)
            for chars in _SYMBOL_CLASSES
        ]
        return struct(
            lit(self.name).alias("name"),
            lit(self.alphabet).alias("alphabet"),
            lit(class_probs).alias("class_shares"),
        )


# Order matters: a string's encoding is inferred from the first match. URL-safe base64 is treated as base64.
ENCODINGS = (
    Encoding("hex", digits + "abcdef"),
    Encoding("hex_upper", digits + "ABCDEF"),
    Encoding("base32", ascii_uppercase + "234567", needs_digit=True),
    Encoding("base36_upper", digits + ascii_uppercase, needs_digit=True),
    Encoding("base36", digits + ascii_lowercase, needs_digit=True),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase),
    Encoding("base64", ascii_uppercase + ascii_lowercase + digits + "+/"),
)


def run_randomness_tests(value: Column) -> Column:
    """Test whether the symbols of ``value`` are independent and uniformly distributed over its inferred encoding.

    ``value`` must consist of two or more characters from ``[A-Za-z0-9+/_-]``. Returns a struct with the ``encoding``,
    each test's p-value, and ``p_value``: the Bonferroni-corrected minimum, which is valid under any dependence between
    the tests. A small p-value indicates non-random structure.
    """

    def run_tests(symbols: Column, encoding: Column) -> Column:
        tests = {
            "symbol_uniformity": _symbol_uniformity_test(symbols, encoding["alphabet"]),
            "class_uniformity": _class_uniformity_test(
                symbols, encoding["class_shares"]
            ),
            "runs": _runs_test(symbols, encoding["class_shares"]),
            "serial_correlation": _serial_correlation_test(
                symbols, encoding["alphabet"]
            ),
        }

        def combine_p_values(results: Column) -> Column:
            return results.withField(
                "p_value",
                least(lit(1.0), *(results[name] * len(tests) for name in tests)),
            )

        return let(
            struct(
                encoding["name"].alias("encoding"),
                *(p.alias(name) for name, p in tests.items()),
            ),
            combine_p_values,
        )

    def infer_encoding_and_test(symbols: Column) -> Column:
        inferred = coalesce(
            *(
                when(encoding.fits(symbols), encoding.described())
                for encoding in ENCODINGS
            )
        )
        return let(inferred, lambda encoding: run_tests(symbols, encoding))

    return let(translate(value, "-_", "+/"), infer_encoding_and_test)


def two_sided_normal_tail(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""

    def erfc(x: Column) -> Column:
        polynomial = lit(0.0)
        for coefficient in reversed(_ERFC_COEFFICIENTS):
            polynomial = (polynomial + coefficient) / (1 + _ERFC_SCALE * x)
        return polynomial * exp(-x * x)

    return let(F.abs(z) / math.sqrt(2), erfc)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    z = (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    return let(
        z, lambda z: F.abs((z < 0).cast("double") - two_sided_normal_tail(z) / 2)
    )


def _length(symbols: Column) -> Column:
    return octet_length(symbols).cast("double")


def _symbol_uniformity_test(symbols: Column, alphabet: Column) -> Column:
    """Run a chi-squared test that all symbols of the alphabet are equally frequent."""
    n = _length(symbols)
    alphabet_size = _length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(n - _length(replace(symbols, symbol)), 2),
    )
    return chi_squared_tail(
        array_sum(squared_counts) * alphabet_size / n - n, alphabet_size - 1
    )


def _class_uniformity_test(symbols: Column, class_probs: Column) -> Column:
    """Run a chi-squared test on digit, uppercase, lowercase and ``+/`` counts. Pooling adds power on short strings."""
    n = _length(symbols)
    counts = array(
        *(n - _length(translate(symbols, chars, "")) for chars in _SYMBOL_CLASSES)
    )
    terms = zip_with(
        counts,
        class_probs,
        lambda count, prob: when(prob > 0, count * count / prob).otherwise(0.0),
    )
    return chi_squared_tail(
        array_sum(terms) / n - n,
        F.size(F.filter(class_probs, lambda prob: prob > 0)) - 1,
    )


def _runs_test(symbols: Column, class_probs: Column) -> Column:
    """Test whether the number of transitions between symbol classes is consistent with a random string."""
    n_pairs = _length(symbols) - 1
    n_transitions = (
        regexp_count(symbols, lit("|".join(f"[{chars}]+" for chars in _SYMBOL_CLASSES)))
        - 1
    )
    p_same_pair = array_sum(transform(class_probs, lambda prob: prob**2))
    p_same_triple = array_sum(transform(class_probs, lambda prob: prob**3))
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return two_sided_normal_tail(
        (n_transitions - n_pairs * (1 - p_same_pair)) / sqrt(variance)
    )


def _serial_correlation_test(symbols: Column, alphabet: Column) -> Column:
    """Test for lag-1 autocorrelation in the symbols' alphabet positions."""
    size = _length(alphabet)
    centred = transform(
        split(symbols, ""), lambda symbol: position(symbol, alphabet) - (size + 1) / 2
    )

    def sum_lag_products(values: Column) -> Column:
        return array_sum(
            transform(
                values,
                lambda value, i: when(i > 0, value * values[i - 1]).otherwise(0.0),
            )
        )

    return two_sided_normal_tail(
        let(centred, sum_lag_products) * 12 / (size**2 - 1) / sqrt(_length(symbols) - 1)
    )
