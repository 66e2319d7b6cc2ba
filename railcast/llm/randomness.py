"""Column expressions that distinguish randomly generated keys from words, names and counters.

Each token is interpreted in the smallest encoding that can represent it and run through four randomness tests. Each
test gives a z-score that is approximately standard normal for random symbols, so the sum of squares stays small for
a key but grows with length for human-written text. A token is flagged when the sum is significantly lower than
expected for text of its length, so short tokens need better scores than long ones.
"""

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    cbrt,
    exp,
    greatest,
    lit,
    octet_length,
    position,
    regexp_count,
    replace,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from railcast.llm.columns import array_sum, let

# The alphabet of each encoding, with symbols ordered by value. Smaller alphabets come first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Minimum per-character contribution to the sum of squared scores for identifiers, paths and long words.
TEXT_EFFECT_SIZE = 0.6

_SYMBOL_CLASSES = ("[a-z]", "[A-Z]", "[^A-Za-z]")
_N_TESTS = 4

# Correlation between the runs score and the serial score for uniformly distributed symbols.
_RUNS_SERIAL_OVERLAP = 0.75


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet that can represent ``token``, or null if none can or the token is all digits.

    Single-case encodings require at least one digit, since a token without one is far more likely a word than a key.
    """
    alphabet_expr = when(token.rlike(r"\A[0-9]*\z"), lit(None))
    for alphabet in ENCODINGS.values():
        digit_lookahead = "" if {"a", "A"} <= set(alphabet) else "(?=[^0-9]*[0-9])"
        alphabet_expr = alphabet_expr.when(
            token.rlike(rf"\A{digit_lookahead}[{re.escape(alphabet)}]{{2,}}\z"),
            alphabet,
        )
    return alphabet_expr


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return a struct of z-scores for a token, which must consist of at least two symbols from ``alphabet``.

    ``symbols`` and ``classes`` are chi-squared uniformity tests over individual symbols and over character classes
    (lowercase, uppercase, other). ``runs`` is high when there are too few transitions between the two halves of the
    alphabet, and ``serial`` measures the lag-1 autocorrelation of symbol values.
    """
    length, base = F.length(token), F.length(alphabet)

    def standardize(symbol: Column) -> Column:
        return (position(symbol, alphabet) - (base + 1) / 2) / sqrt(
            (base * base - 1) / 12
        )

    def multiply_adjacent(values: Column) -> Column:
        n_pairs = size(values) - 1
        return zip_with(
            F.slice(values, 1, n_pairs),
            F.slice(values, 2, n_pairs),
            lambda left, right: left * right,
        )

    def compute_scores(products: Column) -> Column:
        return struct(
            _symbol_score(token, alphabet).alias("symbols"),
            _class_score(token, alphabet).alias("classes"),
            (
                array_sum(transform(products, lambda product: signum(product)))
                / sqrt(length - 1)
            ).alias("runs"),
            (array_sum(products) / sqrt(length - 1)).alias("serial"),
        )

    return let(
        let(transform(split(token, ""), standardize), multiply_adjacent), compute_scores
    )


def plain_text_p_value(token: Column) -> Column:
    """Return the probability that plain text of this length looks at least this random, or 1 if no encoding matches."""

    def combine_scores(scores: Column) -> Column:
        decorrelated_serial_term = (
            scores["serial"] - _RUNS_SERIAL_OVERLAP * scores["runs"]
        ) ** 2 / (1 - _RUNS_SERIAL_OVERLAP**2)
        nonuniformity = sum(
            greatest(scores[name], lit(0.0)) ** 2 for name in ("symbols", "classes")
        )
        # The square root of a noncentral chi-squared variable is approximately normal with unit variance.
        expected = sqrt(TEXT_EFFECT_SIZE * F.length(token) + _N_TESTS - 1)
        return let(
            sqrt(nonuniformity + scores["runs"] ** 2 + decorrelated_serial_term)
            - expected,
            _normal_cdf,
        )

    def compute_p_value(alphabet: Column) -> Column:
        return when(
            alphabet.isNotNull(),
            let(run_randomness_tests(token, alphabet), combine_scores),
        ).otherwise(1.0)

    return let(infer_alphabet(token), compute_p_value)


def select_significant(test_results: Column, false_discovery_rate: float) -> Column:
    """Filter an array of structs to those whose ``p_value`` is significant under the Benjamini-Hochberg procedure."""

    def apply_benjamini_hochberg(results: Column) -> Column:
        threshold_step = false_discovery_rate / greatest(size(results), lit(1))
        passing_p_values = F.filter(
            sort_array(results["p_value"]),
            lambda p_value, i: p_value <= (i + 1) * threshold_step,
        )
        return let(
            array_max(passing_p_values),
            lambda cutoff: F.filter(
                results, lambda result: result["p_value"] <= cutoff
            ),
        )

    return let(test_results, apply_benjamini_hochberg)


def _symbol_score(token: Column, alphabet: Column) -> Column:
    def compute_score(expected: Column) -> Column:
        def chi_squared_term(symbol: Column) -> Column:
            observed = octet_length(token) - octet_length(replace(token, symbol))
            return (observed - expected) ** 2 / expected

        return _normal_score(
            array_sum(transform(split(alphabet, ""), chi_squared_term)),
            F.length(alphabet) - 1,
        )

    return let(F.length(token) / F.length(alphabet), compute_score)


def _class_score(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: Column) -> Column:
        expected = (
            regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
        )
        return try_divide((regexp_count(token, pattern) - expected) ** 2, expected)

    terms = array_compact(
        array(*[chi_squared_term(lit(pattern)) for pattern in _SYMBOL_CLASSES])
    )
    return let(
        terms,
        lambda non_null_terms: _normal_score(
            array_sum(non_null_terms), size(non_null_terms) - 1
        ),
    )


def _normal_score(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance)


def _normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF with a logistic function (absolute error below 0.0002)."""
    return 1 / (1 + exp(-1.5976 * score - 0.070566 * score**3))
