"""Statistical randomness tests for strings, implemented as column expressions.

A generated key draws its characters uniformly and independently from its encoding's alphabet. Words,
identifiers and paths don't, and their test statistics grow with length. The statistics are summed, and
the p-value is the probability that a non-random string of the same length has a total at least as low.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    create_map,
    exp,
    lit,
    position,
    regexp_count,
    regexp_like,
    replace,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from nearwise.llm.frames import bind

# Alphabets from narrow to wide. A string's encoding is the first that contains all its characters.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "mixed": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}

# Coarse bins give the chi-squared test power when most symbols have an expected count below one.
_CHARACTER_CLASSES = (
    "[0-9]",
    "[aeiouAEIOU]",
    "[b-df-hj-np-tv-z]",
    "[B-DF-HJ-NP-TV-Z]",
    "[+/_-]",
)

# Assumed minimum chi-squared contribution per character of a non-random string.
_ORDINARY_DEVIATION = 0.7


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet that contains all of the token's characters."""
    matches = (
        when(btrim(token, lit(alphabet)) == "", name)
        for name, alphabet in ENCODINGS.items()
    )
    return coalesce(*matches)


def compute_randomness_statistics(token: Column, encoding: Column) -> Column:
    """Return a struct of ``symbols``, ``cells``, ``runs`` and ``serial`` statistics and their degrees of ``freedom``.

    For a random token, each is approximately chi-squared. ``cells`` has one degree of freedom fewer than
    the number of character classes in the alphabet; the others have one each.
    """
    alphabets = create_map(*(lit(part) for pair in ENCODINGS.items() for part in pair))

    def compute_statistics(alphabet: Column) -> Column:
        values = transform(
            split(token, ""), lambda symbol: position(symbol, alphabet) - 1
        )
        centered = transform(values, lambda value: value - (F.length(alphabet) - 1) / 2)
        n_classes = reduce(
            add,
            (
                regexp_like(alphabet, lit(pattern)).cast("int")
                for pattern in _CHARACTER_CLASSES
            ),
        )
        return bind(
            bind(centered, _neighbor_products),
            lambda products: struct(
                _symbol_uniformity(token, alphabet).alias("symbols"),
                _character_class_uniformity(token, alphabet).alias("cells"),
                _runs(products).alias("runs"),
                _serial_correlation(products, F.length(alphabet)).alias("serial"),
                (n_classes + 2).alias("freedom"),
            ),
        )

    return bind(alphabets[encoding], compute_statistics)


def ordinary_p_value(token: Column, encoding: Column) -> Column:
    """Return the probability that a non-random string of this length looks at least as random as the token.

    A non-random string's total is non-central chi-squared, whose square root is approximately normal.
    Short tokens therefore cannot reach the same significance as long ones.
    """

    def compute_p_value(stats: Column) -> Column:
        total = stats["symbols"] + stats["cells"] + stats["runs"] + stats["serial"]
        nonrandom_total = _ORDINARY_DEVIATION * F.length(token) + stats["freedom"] - 1
        # A total this far above its degrees of freedom rules out randomness, regardless of token length.
        is_nonrandom = sqrt(total) - sqrt(stats["freedom"]) > 3.5
        return when(is_nonrandom, 1.0).otherwise(
            _normal_cdf(sqrt(total) - sqrt(nonrandom_total))
        )

    return bind(compute_randomness_statistics(token, encoding), compute_p_value)


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _neighbor_products(values: Column) -> Column:
    n_pairs = F.size(values) - 1
    return zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, 2, n_pairs),
        lambda left, right: left * right,
    )


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Return Pearson's statistic over symbol counts as a squared z-score.

    The test is two-sided, so overly uniform strings such as "abcdef" are penalized too.
    """
    length = F.length(token).cast("double")
    size = F.length(alphabet)
    squares = transform(
        split(alphabet, ""),
        lambda symbol: (length - F.length(replace(token, symbol))) ** 2,
    )
    pearson = _sum(squares) * size / length - length
    return (pearson - (size - 1)) ** 2 / (2 * (size - 1) * (1 - 1 / length))


def _character_class_uniformity(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: str) -> Column:
        expected = (
            regexp_count(alphabet, lit(pattern)) / F.length(alphabet) * F.length(token)
        )
        return zeroifnull(
            try_divide((regexp_count(token, lit(pattern)) - expected) ** 2, expected)
        )

    return reduce(add, map(chi_squared_term, _CHARACTER_CLASSES))


def _runs(products: Column) -> Column:
    """Return the runs test statistic around the alphabet's midpoint.

    A run ends where adjacent values differ in sign, which happens half of the time in a random token.
    """
    sign_changes = F.size(F.filter(products, lambda product: product < 0))
    return (2.0 * sign_changes - F.size(products)) ** 2 / F.size(products)


def _serial_correlation(products: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size * alphabet_size - 1) / 12
    return (_sum(products) / variance) ** 2 / F.size(products)


def _normal_cdf(z_score: Column) -> Column:
    """Compute the standard normal CDF using the logistic approximation of Page (1977)."""
    return 1 / (
        1
        + exp(
            -2 * math.sqrt(2 / math.pi) * z_score * (1 + 0.044715 * z_score * z_score)
        )
    )
