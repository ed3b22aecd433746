"""Tests for lookups, ranking, stratified sampling and histograms against plain Python results."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfit.operators import splitting, strata
from tallyfit.operators.cleaning import drop_incomplete
from tallyfit.operators.histograms import centred_histogram, auto_histogram
from tallyfit.operators.lookup import BROADCAST_BYTES_SETTING, LookupTable
from tallyfit.operators.ordering import running_total, top_k
from tallyfit.sources.tables import create_small_df
from tests.support import assert_same_rows, get_physical_plan

FATALITIES = [0] * 8 + [1, 1, 1, 2, 2, 3, 4, 5, 8, 12, 20, 39]


@pytest.fixture
def deaths(spark):
    return create_small_df(spark, enumerate(FATALITIES), "id INT, y INT")


@pytest.mark.usefixtures("at_any_size")
def test_lookup_is_null_safe_left_join(spark):
    lookup_df = create_small_df(
        spark, [("a", 1), (None, 2), ("unused", 3)], "key STRING, effect INT"
    )
    events_df = create_small_df(
        spark, [("a",), ("a",), (None,), ("",), ("A",)], "name STRING"
    )
    joined_df = LookupTable.measure(lookup_df, "key").keyed_by("name").attach(events_df)
    assert_same_rows(
        joined_df.collect(), [("a", 1), ("a", 1), (None, 2), ("", None), ("A", None)]
    )


def test_table_is_broadcastable_only_within_size_limit(spark, configure):
    texts_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    table = LookupTable.measure(texts_df, "id")
    assert 100_000 < table.size_bytes < 110_000
    assert table.broadcastable
    configure(BROADCAST_BYTES_SETTING, "100000")
    assert not table.broadcastable


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "hot_key", ["7", "-1", "NULL"], ids=["known", "unknown", "null"]
)
def test_shuffle_lookup_spreads_hot_key_across_partitions(spark, hot_key):
    effects_df = spark.range(5000).selectExpr("id AS key", "2 * id AS effect")
    table = LookupTable.measure(effects_df, "key")
    key_expr = f"int(IF(id % 3 = 0, {hot_key}, id % 5000)) AS key"
    events_df = spark.range(60_000).selectExpr("id", key_expr)
    joined_rows = (
        table.attach(events_df).withColumn("task", F.spark_partition_id()).collect()
    )

    assert sorted(row.id for row in joined_rows) == list(range(60_000))
    assert all(
        row.effect == (None if row.key in (None, -1) else 2 * row.key)
        for row in joined_rows
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 1.3 * 60_000 / 8


@pytest.mark.usefixtures("at_any_size")
def test_running_totals_restart_per_group(spark):
    rows = [("big" if i % 5 else None, i, i % 4) for i in range(300)]
    df = create_small_df(spark, rows, "kind STRING, no INT, weight INT")
    expected = []
    for kind in ("big", None):
        group_rows = [row for row in reversed(rows) if row[0] == kind]
        totals = list(accumulate(weight for *_, weight in group_rows))
        expected += [
            (*row, total, totals[-1])
            for row, total in zip(group_rows, totals, strict=True)
        ]
    assert_same_rows(
        running_total(df, [F.desc("no")], "weight", ["kind"]).collect(), expected
    )


def test_top_k_limits_small_k_before_shuffle_and_supports_large_k(spark):
    df = spark.range(3000).selectExpr("id", "id % 2 AS parity")
    small_k_df, large_k_df = (top_k(df, ["id"], ["parity"], k) for k in (2, 1200))
    assert "row_number(), 2, Partial" in get_physical_plan(small_k_df)
    assert_same_rows(small_k_df.collect(), [(i, i % 2, i // 2 + 1) for i in range(4)])
    assert_same_rows(
        large_k_df.collect(), [(i, i % 2, i // 2 + 1) for i in range(2400)]
    )


def test_tied_quartiles_merge_strata(deaths):
    assert_same_rows(
        strata.quantile_strata(deaths, "y").collect(),
        [(0, 0.0, 1.0, 11), (1, 1.0, 4.25, 4), (2, 4.25, 39.0, 5)],
    )


@pytest.mark.usefixtures("at_any_size")
def test_quantiles_of_continuous_target_are_exact(spark):
    values = np.random.default_rng(1).normal(size=501).round(2).tolist()
    df = create_small_df(spark, [(value,) for value in [*values, None]], "y DOUBLE")
    probabilities = [0, 0.123, 0.5, 0.999, 1]
    expected = np.quantile(values, probabilities).tolist()
    assert strata.quantile_breaks(df, "y", probabilities) == pytest.approx(expected)


@pytest.mark.parametrize(
    "scale", [1, 0.5, 1000], ids=["counts", "fractions", "large counts"]
)
def test_strata_are_invariant_to_target_scale(deaths, scale):
    stratified_df = strata.store_with_strata(
        deaths.withColumn("y", F.col("y") * scale), "y"
    )
    assert Counter(row.stratum for row in stratified_df.collect()) == {
        0: 11,
        1: 4,
        2: 5,
    }


def sample_by_sorting(rows: list[tuple], fraction: Fraction, seed: int) -> Counter:
    breaks = sorted(set(np.quantile([y for *_, y in rows], strata.QUARTILES)))

    def get_stratum(row: tuple) -> int:
        return sum(edge < row[2] for edge in breaks[1:])

    def sort_key(row: tuple) -> tuple:
        return (
            get_stratum(row),
            hashlib.md5(f"{seed}:{row[0] or ''}".encode()).hexdigest(),
            row[1:],
        )

    sampled = Counter()
    for _, stratum_rows in groupby(sorted(rows, key=sort_key), key=get_stratum):
        stratum_rows = list(stratum_rows)
        sampled.update(stratum_rows[: math.ceil(fraction * len(stratum_rows))])
    return sampled


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("share", [Fraction(1, 10), Fraction(1, 2)])
def test_stratified_split_is_exact_with_duplicate_ids_and_rows(
    spark, monkeypatch, share
):
    monkeypatch.setattr(splitting, "COPIES_PER_TASK", 7)
    rng = random.Random(5)
    rows = [
        (str(rng.randint(1, 200)), rng.choice("abc"), rng.choice(FATALITIES))
        for _ in range(300)
    ]
    rows += [(None, rng.choice("ab"), rng.choice([0, 39])) for _ in range(300)]
    df = create_small_df(spark, rows, "id STRING, name STRING, y INT").repartition(5)
    seeds = {"first": 1, "second": 2, "third": 3}

    split = splitting.stratified_split(df, "y", "id", share, seeds).collect()

    assert Counter(row[:3] for row in split) == Counter(rows)
    for flag, seed in seeds.items():
        assert Counter(row[:3] for row in split if row[flag]) == sample_by_sorting(
            rows, share, seed
        )


def test_auto_histogram_bins_include_upper_edge(deaths):
    counts = [16, 1, 1, 1, 0, 0, 0, 1]
    expected = [(i, 5.0 * i, 5.0 * i + 5, n) for i, n in enumerate(counts)]
    assert_same_rows(auto_histogram(deaths, "y").collect(), expected)


def test_centred_histogram_centres_bins_on_multiples_of_width(deaths):
    counts = [13, 3, 1, 1, 0, 1, 0, 0, 0, 1]
    expected = [
        (i, (i - 0.5) * 13 / 3, (i + 0.5) * 13 / 3, n) for i, n in enumerate(counts)
    ]
    assert_same_rows(centred_histogram(deaths, "y", bins=10).collect(), expected)


def test_histogram_skips_non_finite_values(spark):
    df = create_small_df(
        spark, [(2.0,), (2.0,), (None,), (math.nan,), (math.inf,)], "y DOUBLE"
    )
    assert auto_histogram(df, "y").collect() == [(0, 2.0, 2.0, 2)]


def test_drop_incomplete_drops_nan_but_keeps_nan_string_and_infinity(spark):
    rows = [
        (1, 0.5, "NaN"),
        (2, float("nan"), "a"),
        (3, None, "a"),
        (4, float("inf"), ""),
    ]
    complete_df = drop_incomplete(
        create_small_df(spark, rows, "no INT, x DOUBLE, y STRING"), ["x", "y"]
    )
    assert [row.no for row in complete_df.collect()] == [1, 4]
