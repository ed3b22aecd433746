"""Sensitivity analysis jobs that refit the model with one setting changed at a time."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.analysis import PENALTY, STANDARD_MODEL, TEST_SHARE, regularized_models
from tallyfit.events import (
    EFFECT_KEYS,
    OUTLIER_LIMIT,
    LOCATION_AND_ACTOR_KEYS,
    TARGET,
    clean_event_type,
    model_frame,
)
from tallyfit.functions.metrics import denoised, rmse_sql
from tallyfit.models.backfitting import trace_passes
from tallyfit.models.fitting import fit_model, fit_models
from tallyfit.models.joint import solve_jointly
from tallyfit.models.overlaps import Overlaps
from tallyfit.models.scoring import score_models
from tallyfit.models.spec import ModelSpec, Stage
from tallyfit.operators.cleaning import drop_outliers
from tallyfit.operators.splitting import stratified_split
from tallyfit.plans.inputs import (
    load_events,
    load_frame,
    load_model_inputs,
    load_split,
    mark_holdout,
)

HOLDOUT_SEEDS = (1, 2, 3, 4, 5)
OUTLIER_LIMITS = (10, 20, 40, 100, 1000)
TRAINING_SIXTEENTHS = (1, 2, 4, 8, 16)
N_BACKFIT_PASSES = 10
SETTLED_WITHIN = 0.01


def repeated_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and score the standard model on five stratified splits to assess sampling variance."""
    events_df = load_frame(spark, data_dir).selectExpr("row_id", *EFFECT_KEYS, TARGET)
    seeds = {f"is_test_{seed}": seed for seed in HOLDOUT_SEEDS}
    splits_df = stratified_split(events_df, TARGET, "row_id", TEST_SHARE, seeds).drop(
        "row_id", "stratum"
    )
    specs = {
        seed: ModelSpec.of(EFFECT_KEYS, PENALTY, train=f"NOT {test_col}", test=test_col)
        for test_col, seed in seeds.items()
    }
    scores_df = score_models(splits_df, specs, TARGET, split_by=list(seeds))
    return scores_df.selectExpr(
        "model AS seed", "n_test", "mu", "baseline_rmse", "rmse"
    )


def key_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE with each key excluded in turn, and its ratio to the full model's RMSE."""
    specs = {
        excluded_key: ModelSpec.of(
            [key for key in EFFECT_KEYS if key != excluded_key], PENALTY
        )
        for excluded_key in ("none", *EFFECT_KEYS)
    }
    scores_df = score_models(
        load_model_inputs(spark, data_dir), specs, TARGET, split_by=["is_test"]
    )
    return scores_df.selectExpr(
        "max(IF(model = 'none', rmse, NULL)) AS full_rmse",
        "inline(collect_list((model AS left_out, rmse)))",
    ).selectExpr("left_out", "rmse", "try_divide(rmse, full_rmse) AS ratio")


def sign_slip_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolate the impact of shrinkage and of the sign error on the regularized actor models."""
    variants = product((0, PENALTY), (True, False))
    specs = {
        (lam, sign_error): regularized_models(lam, sign_error)
        for lam, sign_error in variants
    }
    split_df = load_split(spark, data_dir).selectExpr(
        *LOCATION_AND_ACTOR_KEYS, TARGET, "is_test"
    )
    actor_rmse_exprs = (
        f"max(IF(n_stages = {LOCATION_AND_ACTOR_KEYS.index(key) + 1}, test_rmse, NULL)) AS rmse_{key}"
        for key in ("actor1", "actor2")
    )
    return (
        fit_models(split_df, specs, TARGET)
        .scores_by_stage()
        .groupBy(F.expr("model.col1 AS lam"), F.expr("model.col2 AS slip"))
        .agg(*map(F.expr, actor_rmse_exprs))
    )


def outlier_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, baseline RMSE and country model RMSE at five outlier thresholds."""
    events_df = model_frame(
        load_events(spark, data_dir), ["row_id"], limit=max(OUTLIER_LIMITS)
    )
    split_df = mark_holdout(events_df, data_dir).selectExpr(
        "country", TARGET, "is_test"
    )
    specs = {
        limit: ModelSpec.of(
            ["country"],
            train=f"{TARGET} < {limit} AND NOT is_test",
            test=f"{TARGET} < {limit} AND is_test",
        )
        for limit in OUTLIER_LIMITS
    }
    scores_df = fit_models(split_df, specs, TARGET).scores()
    return scores_df.withColumnsRenamed({"model": "cutoff", "rmse": "country_rmse"})


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE after fitting on 1/16, 1/8, 1/4, 1/2 and all of the training set.

    Shows whether more data would help. The subsets are nested and sampled by the first hex digit
    of the MD5 hash of ``row_id``.
    """
    split_df = load_model_inputs(spark, data_dir, "row_id").selectExpr(
        "* EXCEPT (row_id)", "int(conv(left(md5(string(row_id)), 1), 16, 10)) AS digit"
    )
    specs = {
        n_buckets
        / 16: ModelSpec.of(
            EFFECT_KEYS, PENALTY, train=f"NOT is_test AND digit < {n_buckets}"
        )
        for n_buckets in TRAINING_SIXTEENTHS
    }
    scores_df = score_models(split_df, specs, TARGET, split_by=["is_test", "digit"])
    return scores_df.selectExpr(
        "model AS train_share", "n_train", "baseline_rmse", "rmse"
    )


def model_with_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and predict without dropping incomplete events, treating a null key as its own group."""
    events_df = clean_event_type(
        drop_outliers(load_events(spark, data_dir), TARGET, OUTLIER_LIMIT)
    )
    split_df = mark_holdout(
        events_df.selectExpr("row_id", *EFFECT_KEYS, TARGET), data_dir
    )
    n_missing = " + ".join(f"int({key} IS NULL)" for key in EFFECT_KEYS)
    test_df = (
        fit_model(split_df, STANDARD_MODEL, TARGET).predictions().filter("is_test")
    )
    return test_df.select(
        "row_id", TARGET, F.expr(f"{n_missing} AS n_missing"), denoised("pred")
    )


def per_country_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score one model per country, since location and actor effects may vary by country.

    Implemented as a single model with keys nested within country and an unregularized country
    effect that recovers each country's mean, so no country's data has to fit in a single task.
    """
    inner_keys = EFFECT_KEYS[1:]
    nested_key_exprs = (f"struct(country, {key}) AS {key}" for key in inner_keys)
    split_df = load_split(spark, data_dir).selectExpr(
        "country", *nested_key_exprs, TARGET, "is_test"
    )
    spec = ModelSpec((Stage("country"), *(Stage(key, PENALTY) for key in inner_keys)))
    return (
        fit_model(split_df, spec, TARGET)
        .predictions()
        .selectExpr("*", "mu + country_effect AS own_mean")
        .groupBy("country")
        .agg(
            F.expr("count_if(NOT is_test) AS n_train"),
            F.expr("count_if(is_test) AS n_test"),
            denoised("max(own_mean)", "mu"),
            denoised(rmse_sql(TARGET, "own_mean", "is_test"), "baseline_rmse"),
            denoised(
                rmse_sql(TARGET, "IF(own_mean IS NULL, NULL, pred)", "is_test"), "rmse"
            ),
        )
    )


def backfit_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten backfitting passes over the five effects, tracking the errors and the loss."""
    overlaps = Overlaps.count(load_split(spark, data_dir), EFFECT_KEYS, TARGET)
    return trace_passes(overlaps, PENALTY, N_BACKFIT_PASSES)


def joint_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five regularized effects jointly, so the result does not depend on key order."""
    overlaps = Overlaps.count(
        load_split(spark, data_dir).filter("NOT is_test"), EFFECT_KEYS, TARGET
    )
    return solve_jointly(overlaps, PENALTY, SETTLED_WITHIN)
