"""Statistical randomness tests for short strings, as SQL expressions.

A string is interpreted as digits in the smallest encoding that fits it. Uniformity is checked with
chi-squared tests, both per symbol and per quarter of the alphabet. Independence is checked with a
runs test around the alphabet's midpoint and with serial correlation. For a random string, the
combined statistic is approximately chi-squared with six degrees of freedom.

Failing to reject randomness is weak evidence, since short strings pass almost any test. The null
hypothesis is therefore that a string is *ordinary* (non-random): each character adds ``BIAS`` to
the statistic's noncentrality. A string gets a small p-value only if it is long enough for that
bias to be detectable and does not show it.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from tallyfit.llm.sql_arrays import let

# Ordered by size. Digits, uppercase and lowercase letters are each contiguous within an alphabet.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
DEGREES_OF_FREEDOM = 6
BIAS = 1.0


def randomness_tests_sql(value: str) -> str:
    """Build SQL for a struct of ``value``'s encoding, test statistics and p-values.

    A small ``p_random`` indicates a non-random string, and a small ``p_ordinary`` a random one.
    The result is null if no encoding fits.
    """
    statistics = f"""struct(encoding.name AS encoding, {_chi_squared_symbols_sql()} AS chi2_symbols,
        {_chi_squared_quarters_sql()} AS chi2_quarters, {_runs()} AS z_runs, {_serial_correlation_sql()} AS z_serial)"""
    z_symbols = _z_score_sql("tests.chi2_symbols / (k - 1)", "(k - 1)")
    mean = f"({DEGREES_OF_FREEDOM} + n * {BIAS}D)"
    # Patnaik's approximation of a noncentral chi-squared by a scaled central one.
    z_ordinary = _z_score_sql(
        f"total / {mean}", f"(pow({mean}, 2) / ({mean} + n * {BIAS}D))"
    )
    z_random = _z_score_sql(f"total / {DEGREES_OF_FREEDOM}", str(DEGREES_OF_FREEDOM))
    test_result = let(
        {
            "k": "length(encoding.alphabet)",
            "xs": "transform(split(chars, ''), c -> instr(encoding.alphabet, c) - 1)",
            "n": "size(xs)",
            "tests": statistics,
            "total": f"tests.chi2_quarters + pow({z_symbols}, 2)"
            " + pow(tests.z_runs, 2) + pow(tests.z_serial, 2)",
        },
        f"struct(tests AS tests, {_normal_cdf_sql(f'-{z_random}')} AS p_random,"
        f" {_normal_cdf_sql(z_ordinary)} AS p_ordinary)",
    )
    bindings = {"chars": value, "encoding": _detect_encoding_sql("chars")}
    return let(
        bindings, f"IF(encoding IS NOT NULL AND length(chars) > 1, {test_result}, NULL)"
    )


def fdr_cutoff_sql(p_values: str, false_discovery_rate: float) -> str:
    """Build SQL for the Benjamini-Hochberg cutoff: the largest significant p-value, or null if none."""
    is_significant = f"p <= {false_discovery_rate!r}D * (rank + 1) / size(ps)"
    return let(
        {"ps": f"sort_array({p_values})"},
        f"array_max(filter(ps, (p, rank) -> {is_significant}))",
    )


def _detect_encoding_sql(value: str) -> str:
    """Build SQL that selects the smallest encoding that fits ``value``.

    Letter-only strings are treated as base62, since they are far more often words than base32 keys.
    """
    cases = (
        f"WHEN translate({value}, '{alphabet}', '') = ''"
        + (
            f" AND {value} RLIKE '[0-9]'"
            if len(alphabet) < len(ALPHABETS["base62"])
            else ""
        )
        + f" THEN struct('{name}' AS name, '{alphabet}' AS alphabet)"
        for name, alphabet in ALPHABETS.items()
    )
    return f"CASE {' '.join(cases)} END"


def _chi_squared_symbols_sql() -> str:
    count = "n - size(array_remove(xs, x))"
    return f"aggregate(array_distinct(xs), 0D, (sum, x) -> sum + pow({count}, 2)) * k / n - n"


def _chi_squared_quarters_sql() -> str:
    count = "size(filter(xs, x -> 4 * x DIV k = quarter))"
    expected = "n * (ceil((quarter + 1) * k / 4) - ceil(quarter * k / 4)) / k"
    merge_lambda = f"(sum, quarter) -> sum + pow({count}, 2) / ({expected})"
    return f"aggregate(array(0, 1, 2, 3), 0D, {merge_lambda}) - n"


def _runs() -> str:
    """Build SQL for the runs test z-score.

    In a random string, each symbol after the first starts a new run with probability 0.5.
    """
    transitions = (
        "size(filter(xs, (x, i) -> i > 0 AND (2 * x < k) != (2 * xs[i - 1] < k)))"
    )
    return f"(2 * {transitions} - (n - 1)) / sqrt(n - 1)"


def _serial_correlation_sql() -> str:
    product = "(xs[i - 1] - (k - 1) / 2) * (xs[i] - (k - 1) / 2)"
    covariance = f"aggregate(sequence(1, n - 1), 0D, (sum, i) -> sum + {product})"
    return f"{covariance} / ((k * k - 1) / 12) / sqrt(n - 1)"


def _z_score_sql(ratio_to_mean: str, dof: str) -> str:
    """Build SQL for a chi-squared z-score using the Wilson-Hilferty cube root approximation."""
    return f"((cbrt({ratio_to_mean}) - 1 + 2 / (9 * {dof})) / sqrt(2 / (9 * {dof})))"


def _normal_cdf_sql(z_score: str) -> str:
    """Build SQL for the standard normal CDF using Page's approximation, accurate to 0.0002."""
    tanh_arg = f"{math.sqrt(2 / math.pi)}D * z * (1 + 0.044715D * z * z)"
    return let({"z": z_score}, f"(1 + tanh({tanh_arg})) / 2")
