"""A battery of tests of whether a token could be uniformly random, as native expressions.

Each test gives the chance that a random token of the same length and encoding looks at least as
regular. Words, paths and counters get tiny values, while those of real keys are spread evenly.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    cbrt,
    coalesce,
    exp,
    greatest,
    lit,
    octet_length,
    position,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from larder.llm.columns import array_sum, indices, let

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Alphabets, narrowest first. Those of one case would fit any plain word, so a token is only taken
# to use them if it has a digit.
ONE_CASE_ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
}
MIXED_CASE_ENCODINGS = {
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64url": "-_" + _BASE62,
}

# Kinds of character between which language and identifiers are far from even.
CHARACTER_KINDS = (
    "[0-9]",
    "[AEIOU]",
    "[B-DF-HJ-NP-TV-Z]",
    "[aeiou]",
    "[b-df-hj-np-tv-z]",
)

# The approximation 7.1.26 of erfc in Abramowitz and Stegun, "Handbook of Mathematical Functions".
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def infer_encoding(token: Column) -> Column:
    """The ``name`` and ``alphabet`` of the narrowest encoding that fits, or null if none does."""

    def if_it_fits(name: str, alphabet: str) -> Column:
        evidence = "(?=.*[0-9])" if name in ONE_CASE_ENCODINGS else ""
        encoding = struct(lit(name).alias("name"), lit(alphabet).alias("alphabet"))
        return when(token.rlike(f"^{evidence}[{re.escape(alphabet)}]++$"), encoding)

    encodings = ONE_CASE_ENCODINGS | MIXED_CASE_ENCODINGS
    return coalesce(
        *(if_it_fits(name, alphabet) for name, alphabet in encodings.items())
    )


def compute_randomness_p_value(token: Column, alphabet: Column) -> Column:
    """The p-values of all tests, combined by Simes' rule, which allows for their dependence."""
    tests = (symbol_uniformity, kind_uniformity, runs, serial_correlation)
    ordered = sort_array(array(*(test(token, alphabet) for test in tests)))
    return array_min(
        transform(ordered, lambda p_value, at: p_value * len(tests) / (at + 1))
    )


def symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Pearson's chi-squared test that all symbols of the alphabet are equally frequent."""
    length = octet_length(token)
    symbols = octet_length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: (length - octet_length(replace(token, symbol))) ** 2,
    )
    statistic = array_sum(squared_counts, "double") * symbols / length - length
    return _chi_squared_tail(statistic, symbols - 1)


def kind_uniformity(token: Column, alphabet: Column) -> Column:
    """The same test with symbols pooled by ``CHARACTER_KINDS``, which has power on short tokens."""

    def deviation(kind: str) -> Column:
        share = regexp_count(alphabet, lit(kind)) / octet_length(alphabet)
        expected = share * octet_length(token)
        return try_divide((regexp_count(token, lit(kind)) - expected) ** 2, expected)

    return let(
        array_compact(array(*map(deviation, CHARACTER_KINDS))),
        lambda terms: _chi_squared_tail(array_sum(terms, "double"), size(terms) - 1),
    )


def runs(token: Column, alphabet: Column) -> Column:
    """The test that runs in the lower and upper half of the alphabet are as long as by chance."""
    steps = octet_length(token) - 1
    changes = size(
        F.filter(_compute_lag_products(token, alphabet), lambda product: product < 0)
    )
    excess = greatest(F.abs(changes - steps / 2) - 0.5, lit(0.0))
    return 2 * _normal_tail(excess / sqrt(steps / 4))


def serial_correlation(token: Column, alphabet: Column) -> Column:
    """The test that a symbol's place in the alphabet says nothing about that of the next one."""
    variance = (octet_length(alphabet) ** 2 - 1) / 12
    covariation = array_sum(_compute_lag_products(token, alphabet), "double")
    return 2 * _normal_tail(
        F.abs(covariation) / (variance * sqrt(octet_length(token) - 1))
    )


def _compute_lag_products(token: Column, alphabet: Column) -> Column:
    """For each two adjacent symbols, the product of their distances from the alphabet's middle."""
    middle = (octet_length(alphabet) + 1) / 2
    return let(
        transform(split(token, ""), lambda symbol: position(symbol, alphabet) - middle),
        lambda away: transform(
            indices(size(away) - 1), lambda at: away[at] * away[at + 1]
        ),
    )


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """The upper tail, by the cube-root transformation of Wilson and Hilferty."""
    variance = 2 / (9 * freedom)
    return _normal_tail((cbrt(statistic / freedom) - 1 + variance) / sqrt(variance))


def _normal_tail(score: Column) -> Column:
    """The chance that a standard normal value exceeds the score."""

    def tail(z: Column) -> Column:
        base = 1 / (1 + F.abs(z) * (_ERFC_SCALE / 2**0.5))
        series = sum(
            term * base**power for power, term in enumerate(_ERFC_COEFFICIENTS, 1)
        )
        beyond = series * exp(-z * z / 2) / 2
        return F.abs((z < 0).cast("double") - beyond)

    return let(score, tail)
