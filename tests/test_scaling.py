"""Tests that iterative and wide computations limit data movement without changing results."""

import pytest

from tallyfit.models.backfitting import sweep_penalties, trace_passes
from tallyfit.models.backtest import backtest
from tallyfit.models.factors import fit_pair_factors
from tallyfit.models.fitting import fit_models
from tallyfit.models.joint import solve_jointly
from tallyfit.models.overlaps import Overlaps
from tallyfit.models.spec import ModelSpec
from tallyfit.operators import lookup, nearest
from tests.support import assert_same_rows

# Large enough for any single table in these tests, but not for the total across iterations.
BROADCAST_LIMIT = 60_000


@pytest.fixture
def split(spark):
    key_exprs = ("nullif(id % 300, 0) AS a", "pmod(hash(id), 200) AS b")
    other_exprs = (
        "id % 7 + id % 3 AS y",
        "id % 11 = 0 AS is_test",
        "int(id div 500) AS year",
    )
    return spark.range(2000, numPartitions=2).selectExpr(*key_exprs, *other_exprs)


@pytest.fixture
def limit_broadcasts(configure, monkeypatch):
    """Provide a function that lowers the limit and returns a live list of broadcast sizes."""

    def apply_limit() -> list[int]:
        broadcast_sizes, original_join = [], lookup._join

        def join_spy(events_df, table, *args):
            broadcast_sizes.append(table.size_bytes if table.broadcastable else 0)
            return original_join(events_df, table, *args)

        configure(lookup.BROADCAST_BYTES_SETTING, str(BROADCAST_LIMIT))
        monkeypatch.setattr(lookup, "_join", join_spy)
        return broadcast_sizes

    return apply_limit


def test_backfitting_passes_share_one_broadcast_limit(split, limit_broadcasts):
    overlaps = Overlaps.count(split, ["a", "b"], "y")
    expected = trace_passes(overlaps, 16, n_passes=2).collect()
    broadcast_sizes = limit_broadcasts()
    assert_same_rows(trace_passes(overlaps, 16, n_passes=2).collect(), expected)
    assert broadcast_sizes and sum(broadcast_sizes) <= BROADCAST_LIMIT


def test_pair_factor_iterations_share_one_broadcast_limit(split, limit_broadcasts):
    def compute_pair_terms():
        return (
            fit_pair_factors(split, "a", "b", "y", 2, 2, strength=0.5)
            .transform(split)
            .collect()
        )

    expected = compute_pair_terms()
    broadcast_sizes = limit_broadcasts()
    assert_same_rows(compute_pair_terms(), expected)
    assert any(row.a is None and abs(row.pair_term) > 0.01 for row in expected)
    assert broadcast_sizes and sum(broadcast_sizes) <= BROADCAST_LIMIT


@pytest.fixture
def shuffled_types(as_if_large, monkeypatch) -> set[str]:
    """Record the data types of event columns shuffled by lookup joins."""
    dtypes = set()
    original_with_salt = lookup._with_salt

    def with_salt_spy(events_df, *args):
        dtypes.update(dtype for _, dtype in events_df.dtypes)
        return original_with_salt(events_df, *args)

    monkeypatch.setattr(lookup, "_with_salt", with_salt_spy)
    return dtypes


def test_backtest_shuffles_events_without_effect_arrays(split, shuffled_types):
    scores = backtest(split, ModelSpec.of(["a", "b"], 2), "y", "year").collect()
    assert shuffled_types and "array<double>" not in shuffled_types
    specs = {
        year: ModelSpec.of(["a", "b"], 2, train=f"year < {year}", test=f"year = {year}")
        for year in (1, 2, 3)
    }
    assert_same_rows(scores, fit_models(split, specs, "y").scores().collect())


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_lookup_uses_requested_partition_count(spark):
    effects_df = spark.range(50).selectExpr("id AS key", "2 * id AS effect")
    table = lookup.LookupTable(
        effects_df, ("key",), 1600, null_keys=False, hot_hashes=[]
    )
    joined_df = lookup.shuffle_join_lookup(
        spark.range(60).selectExpr("id AS key"), table, n_parts=3
    )
    assert joined_df.rdd.getNumPartitions() == 3
    assert dict(joined_df.collect()) == {
        key: 2 * key if key < 50 else None for key in range(60)
    }


def test_penalty_sweep_shuffles_events_without_effect_arrays(split, shuffled_types):
    grid = (0.0, 0.5, 16.0)
    curve = sweep_penalties(Overlaps.count(split, ["a", "b"], "y"), grid).collect()
    assert shuffled_types and "array<double>" not in shuffled_types
    refitted = fit_models(
        split, {lam: ModelSpec.of(["a", "b"], lam) for lam in grid}, "y"
    )
    assert_same_rows(curve, refitted.scores().select("model", "rmse").collect())


def test_nearest_search_keeps_full_parallelism_at_every_level(spark, monkeypatch):
    partition_counts = []
    original_checkpoint = nearest.checkpoint

    def checkpoint_spy(df, **metrics):
        checkpointed = original_checkpoint(df, **metrics)
        if "n_open" in metrics:
            partition_counts.append(checkpointed.rows.rdd.getNumPartitions())
        return checkpointed

    monkeypatch.setattr(nearest, "checkpoint", checkpoint_spy)
    places_df = spark.range(300).selectExpr(
        "string(id) AS town", "50 * rand(1) AS latitude", "50 * rand(2) AS longitude"
    )
    assert (
        nearest.with_nearest(places_df, places_df, "town")
        .filter("distance_km > 0")
        .count()
        == 300
    )
    assert min(partition_counts) >= spark.sparkContext.defaultParallelism


def test_joint_fit_iterations_share_one_broadcast_limit(split, limit_broadcasts):
    overlaps = Overlaps.count(split, ["a", "b"], "y")
    expected = solve_jointly(overlaps, 16, tolerance=0.01).collect()
    broadcast_sizes = limit_broadcasts()
    assert_same_rows(solve_jointly(overlaps, 16, tolerance=0.01).collect(), expected)
    assert broadcast_sizes and sum(broadcast_sizes) <= BROADCAST_LIMIT
