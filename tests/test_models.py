"""Tests for additive models on eleven events, with expected scores derived from exact fractions."""

import logging

import pytest
from pyspark.sql import functions as F

from tallyfit import analysis
from tallyfit.events import EFFECT_KEYS, TARGET
from tallyfit.models.additive import AdditiveModel
from tallyfit.models.fitting import fit_model, fit_models
from tallyfit.models.spec import ModelSpec, Stage
from tallyfit.models.tuning import select_best_penalty
from tallyfit.sources.store import Store
from tallyfit.sources.tables import create_small_df
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = f"is_test BOOLEAN, {', '.join(f'{key} STRING' for key in EFFECT_KEYS)}, fatalities INT"
EVENTS = [
    (False, "A", "battle", "a1", "p", "x", 0),
    (False, "A", "riot", "a2", "q", "y", 2),
    (False, "A", "battle", "a1", "q", "x", 4),
    (False, "B", "riot", "b1", "p", "y", 6),
    (False, "B", "battle", "b1", "q", "x", 8),
    (True, "A", "battle", "a1", "p", "x", 1),
    (True, "A", "riot", "a1", "q", "y", 3),
    (True, "A", "battle", "a2", "p", "y", 5),
    (True, "B", "riot", "b1", "q", "x", 2),
    (True, "B", "battle", "b1", "p", "x", 9),
    (True, "B", "riot", "b2", "q", "y", 7),
]


@pytest.fixture
def split(spark):
    return create_small_df(spark, EVENTS, SCHEMA)


def collect_ordered_scores(leaderboard, column):
    return [row[column] for row in sorted(leaderboard.collect())]


def test_classic_protocol(split):
    comparison = analysis.compare_models(split)
    plain = [2.857738, 2.581989, 2.211083, 1.838377, 1.837537, 1.673341]
    regularized = [2.400633, 2.101587, 2.056061, 1.820684]
    assert comparison.lam == 1.5
    assert collect_ordered_scores(comparison.leaderboard, "rmse") == pytest.approx(
        plain + regularized
    )
    country_effects_df = (
        comparison.fit.model(analysis.REGULARIZED).effects["country"].rows
    )
    assert_same_rows(country_effects_df.collect(), [("A", -4 / 3, 3), ("B", 12 / 7, 2)])


def test_classic_protocol_without_sign_error(split):
    corrected_specs = {
        analysis.REGULARIZED: analysis.regularized_models(1.5, slip=False)
    }
    scores_df = analysis.get_classic_scores(
        analysis.fit_families(split, corrected_specs), 1.5
    )
    expected = [2.400633, 2.101587, 1.929306, 1.829963]
    assert collect_ordered_scores(scores_df, "rmse") == pytest.approx(expected)


def test_train_only_protocol(split):
    plain = [2.857738, 2.581989, 2.395018, 2.338783, 2.916286, 2.941297]
    regularized = [2.400633, 2.634801, 3.387025, 3.467996]
    scores = collect_ordered_scores(
        analysis.compare_models_on_train(split), "test_rmse"
    )
    assert scores == pytest.approx(plain + regularized)


def test_unseen_country_scores_only_baseline_and_logs_warning(spark, caplog):
    split = create_small_df(
        spark, [*EVENTS, (True, "C", "riot", "a1", "p", "x", 4)], SCHEMA
    )
    with caplog.at_level(logging.WARNING):
        comparison = analysis.compare_models(split)
    baseline, *others = collect_ordered_scores(comparison.leaderboard, "rmse")
    assert (baseline, others, comparison.lam) == (
        pytest.approx(7**0.5),
        [None] * 9,
        None,
    )
    assert "No penalty has a score" in caplog.text


def test_tuning_curve_matches_refit_for_each_penalty(split):
    specs = {lam: ModelSpec.of(["country"], lam) for lam in analysis.PENALTY_GRID}
    refit_scores_df = fit_models(split, specs, TARGET).scores().select("model", "rmse")
    assert_same_rows(analysis.tuning_curve(split).collect(), refit_scores_df.collect())


def test_fit_from_precomputed_moments_matches_fit_from_rows(spark):
    split = create_small_df(
        spark, [*EVENTS, (False, None, "riot", "a1", "p", "x", 3)], SCHEMA
    )
    spec = analysis.STANDARD_MODEL.first(2)
    from_rows, from_moments = (
        fit_model(split, spec, TARGET, moments=moments).model()
        for moments in (None, analysis.compute_country_moments(split))
    )
    assert (from_moments.mu, from_moments.n_train) == (pytest.approx(23 / 6), 6)
    assert_same_rows(
        from_moments.coefficients().collect(), from_rows.coefficients().collect()
    )


def test_rejects_moments_for_different_key_or_split(split):
    moments = analysis.compute_country_moments(split)
    for first_stage in (Stage("actor1"), Stage("country", fit_on_test=True)):
        with pytest.raises(
            ValueError, match="does not start with 'country' fitted on train"
        ):
            fit_model(split, ModelSpec((first_stage,)), TARGET, moments=moments)


def test_selects_smallest_penalty_on_tie(spark):
    curve_df = create_small_df(
        spark, [(2.0, 2.0), (0.0, None), (1.0, 2.0)], "lam DOUBLE, rmse DOUBLE"
    )
    assert select_best_penalty(curve_df) == (1.0, 2.0)


def test_train_only_model_ignores_test_targets(split):
    spec = analysis.STANDARD_MODEL.first(3)
    altered_df = split.withColumn(TARGET, F.expr("IF(is_test, 1000, fatalities)"))
    first, second = (fit_model(df, spec, TARGET).model() for df in (split, altered_df))
    assert_same_rows(first.coefficients().collect(), second.coefficients().collect())


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, split, tmp_path
):
    fit_model(split, ModelSpec.of(["actor2"]), TARGET).model().save(
        Store(spark, str(tmp_path))
    )
    spec = analysis.regularized_models(1.5).first(3)
    fit = fit_model(split, spec, TARGET)
    fit.model().save(Store(spark, str(tmp_path)))

    loaded = AdditiveModel.load(Store(spark, str(tmp_path)))

    assert (loaded.spec, loaded.mu, loaded.n_train) == (spec, 4.0, 5)
    predictions_df = loaded.transform(split.filter("is_test"))
    assert_same_rows(predictions_df.collect(), fit.predictions().collect())


def test_load_from_empty_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no model"):
        AdditiveModel.load(Store(spark, str(tmp_path)))


def test_prediction_uses_one_join_per_key_and_no_python_udfs(split):
    plan = get_physical_plan(
        fit_model(split, analysis.STANDARD_MODEL, TARGET).predictions()
    )
    assert plan.count("Join") == len(EFFECT_KEYS)
    assert "Python" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("stages", "complaint"),
    [
        (lambda: [Stage("a"), Stage("a")], "two stages"),
        (lambda: [Stage("a", adds_back=("b",)), Stage("b")], "not fitted before"),
        (lambda: [Stage("a", penalty=-1)], "negative"),
    ],
)
def test_rejects_invalid_specs(stages, complaint):
    with pytest.raises(ValueError, match=complaint):
        ModelSpec(tuple(stages()))


def test_rejects_null_target(spark):
    split = create_small_df(
        spark, [*EVENTS, (False, "A", "riot", "a1", "p", "x", None)], SCHEMA
    )
    with pytest.raises(ValueError, match="'fatalities' is null in 1 rows"):
        fit_model(split, ModelSpec.of(["country"]), TARGET)
    with pytest.raises(ValueError, match="'fatalities' is null in 1 rows"):
        analysis.compare_models(split)


def test_fit_models_requires_consistent_key_order(split):
    specs = {
        1: ModelSpec.of(["country", "actor1"]),
        2: ModelSpec.of(["actor1", "country"]),
    }
    with pytest.raises(ValueError, match="do not follow the order"):
        fit_models(split, specs, TARGET)


def test_rejects_nan_target_as_null(spark):
    df = spark.range(3).selectExpr(
        "id", "IF(id = 0, double('NaN'), id) AS y", "false AS is_test"
    )
    with pytest.raises(ValueError, match="'y' is null in 1 rows"):
        fit_model(df, ModelSpec.of(["id"]), "y")
