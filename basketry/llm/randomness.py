"""Statistical randomness tests for strings, implemented as column expressions.

A key is uniformly distributed over its encoding's alphabet, while a word, name or path is not. Each
string is assigned the narrowest matching encoding and given four tests: chi-squared over symbols,
chi-squared over character classes (digits, uppercase, lowercase and punctuation), a runs test over
the lower and upper halves of the alphabet, and lag-1 serial correlation.
"""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_size,
    cbrt,
    coalesce,
    exp,
    get,
    instr,
    least,
    lit,
    map_from_arrays,
    octet_length,
    replace,
    signum,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from basketry.llm.columns import bind

# The alphabets of the encodings, narrowest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

_CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")


def detect_encoding(string: Column) -> Column:
    """Return the name of the first encoding whose alphabet covers the string, or null."""
    matches = [
        when(string.rlike(rf"\A[{re.escape(alphabet)}]++\z"), name)
        for name, alphabet in ENCODINGS.items()
    ]
    return coalesce(*matches)


def p_values(string: Column, encoding_name: Column) -> Column:
    """Return the four tests' p-values under the null hypothesis that the string is random."""
    alphabets = map_from_arrays(lit(list(ENCODINGS)), lit(list(ENCODINGS.values())))

    def run_tests(alphabet: Column) -> Column:
        def compute_p_values(values: Column) -> Column:
            return array(
                _uniformity_test(string, alphabet),
                _class_balance_test(string, alphabet),
                _runs_test(values),
                _serial_correlation_test(values),
            )

        size = octet_length(alphabet)
        mean = (size + 1) / 2
        stddev = sqrt((size * size - 1) / 12)
        symbols = split(string, "")
        values = transform(
            symbols, lambda symbol: (instr(alphabet, symbol) - mean) / stddev
        )
        return bind(values, compute_p_values)

    return bind(alphabets[encoding_name], run_tests)


def combined_p_value(string: Column, encoding_name: Column) -> Column:
    """Combine ``p_values`` with the Bonferroni correction, which is valid for dependent tests."""
    return bind(
        p_values(string, encoding_name),
        lambda p_vals: least(array_min(p_vals) * array_size(p_vals), lit(1.0)),
    )


def _uniformity_test(string: Column, alphabet: Column) -> Column:
    length = octet_length(string)
    size = octet_length(alphabet)

    def add_square(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(length - octet_length(replace(string, symbol)), 2)

    statistic = (
        aggregate(split(alphabet, ""), lit(0.0), add_square) * size / length - length
    )
    # Continuity correction: subtract half a step, as the statistic is coarse for short strings.
    return _chi_squared_tail(statistic - size / length, size - 1)


def _class_balance_test(string: Column, alphabet: Column) -> Column:
    def get_freqs(text: Column) -> Column:
        other_counts = [
            octet_length(translate(text, chars, "")) for chars in _CHARACTER_CLASSES
        ]
        return array(*[1 - count / octet_length(text) for count in other_counts])

    def run_test(terms: Column) -> Column:
        statistic = octet_length(string) * _array_sum(terms)
        return _chi_squared_tail(statistic, array_size(terms) - 1)

    def chi2_term(observed: Column, expected: Column) -> Column:
        return try_divide(F.pow(observed - expected, 2), expected)

    return bind(
        array_compact(zip_with(get_freqs(string), get_freqs(alphabet), chi2_term)),
        run_test,
    )


def _runs_test(values: Column) -> Column:
    """Test the run count via the serial correlation of signs, since a sign change ends a run."""
    return bind(
        transform(values, lambda value: signum(value)), _serial_correlation_test
    )


def _serial_correlation_test(values: Column) -> Column:
    """Test lag-1 autocorrelation. Assumes mean 0 and variance 1 under the null hypothesis."""
    products = transform(
        values, lambda value, i: value * zeroifnull(get(values, i + 1))
    )
    return 2 * _normal_tail(F.abs(_array_sum(products)) / sqrt(array_size(values) - 1))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.3% (Borjesson and Sundberg)."""

    def compute_tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        upper_tail = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z < 0, 1 - upper_tail).otherwise(upper_tail)

    return bind(z_score, compute_tail)
