"""Tests for error lower bounds and key comparisons on datasets other than conflict events."""

import math
from fractions import Fraction

from tallyfit.models.predictability import compare_keys, compute_error_lower_bounds
from tallyfit.sources.tables import create_small_df
from tests.support import assert_same_rows


def test_error_lower_bounds_match_hand_computed_values(spark):
    rows = [
        ("a", 1, 0.0),
        ("a", 1, 2.0),
        ("a", 2, 4.0),
        (None, 1, 6.0),
        ("b", 1, math.nan),
    ]
    df = create_small_df(spark, rows, "shop STRING, n INT, size DOUBLE")
    expected = [
        (0, 4, 1, 0, math.sqrt(20 / 4), math.sqrt(20 / 3)),
        (1, 4, 2, 1, math.sqrt(8 / 4), math.sqrt(8 / 2)),
        (2, 4, 3, 2, math.sqrt(2 / 4), math.sqrt(2 / 1)),
    ]
    assert_same_rows(
        compute_error_lower_bounds(df, "size", ["shop", "n"]).collect(), expected
    )


def test_compare_keys_accepts_any_column_names_and_treats_nan_as_missing(spark):
    # Two strata of ten equal values each. One row of each is held out, so the training mean is 2.
    rows = [(i, i % 2, 0.5 + 3 * (i % 2)) for i in range(20)]
    rows += [(20, 0, None), (21, 0, math.nan), (22, 1, -math.inf), (23, None, 1.0)]
    df = create_small_df(spark, rows, "target BIGINT, is_test INT, `net price` DOUBLE")
    scores_df = compare_keys(
        df,
        "net price",
        ["is_test"],
        "target",
        penalty=9,
        test_share=Fraction(1, 10),
        seed=1,
    )
    assert_same_rows(
        scores_df.collect(), [(1, "mu", 4, 18, 2, 1.5), (2, "is_test", 4, 18, 2, 0.75)]
    )
