"""Jobs for the ten models of the classic protocol (see :mod:`tallyfit.analysis`).

Each job returns the test events with the final-stage ``effect``, the prediction ``pred``, and the
overall test ``rmse``. The fitted model (mean and effect tables) is saved to ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.analysis import (
    PENALTY_GRID,
    compute_country_moments,
    plain_models,
    regularized_models,
    materialize_split,
)
from tallyfit.concurrency import run_concurrently
from tallyfit.events import LOCATION_AND_ACTOR_KEYS, TARGET
from tallyfit.functions.metrics import denoised
from tallyfit.functions.sql_text import literal
from tallyfit.models.fitting import FitResult, fit_model
from tallyfit.models.spec import ModelSpec
from tallyfit.models.tuning import select_best_penalty
from tallyfit.plans.inputs import load_split
from tallyfit.sources.store import Store


def model_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the training mean for every test event, as a baseline for the other models."""
    return _plain(spark, data_dir, output_dir, n_stages=0)


def model_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict using the training mean plus a country effect."""
    return _plain(spark, data_dir, output_dir, n_stages=1)


def model_event(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict using a country effect plus an event type effect fitted on the test set."""
    return _plain(spark, data_dir, output_dir, n_stages=2)


def model_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict using country, event type and location effects.

    All effects except country are fitted on the test set.
    """
    return _plain(spark, data_dir, output_dir, n_stages=3)


def model_actor1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict using country, event type, location and actor1 effects.

    All effects except country are fitted on the test set.
    """
    return _plain(spark, data_dir, output_dir, n_stages=4)


def model_actor2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict using all five effects; all except country are fitted on the test set."""
    return _plain(spark, data_dir, output_dir, n_stages=5)


def model_reg_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict using a country effect regularized with the tuned penalty ``lam``."""
    return _run_regularized_model(spark, data_dir, output_dir, n_stages=1)


def model_reg_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict using the regularized country effect plus a location effect.

    The location effect is unregularized and fitted on the test set.
    """
    return _run_regularized_model(spark, data_dir, output_dir, n_stages=2)


def model_reg_actor1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict using the regularized country effect plus location and actor1 effects.

    The actor1 effect is fitted with the classic protocol's sign error.
    """
    return _run_regularized_model(spark, data_dir, output_dir, n_stages=3)


def model_reg_actor2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict using the regularized country effect plus location and both actor effects.

    Inherits the sign error from the actor1 stage.
    """
    return _run_regularized_model(spark, data_dir, output_dir, n_stages=4)


def _plain(
    spark: SparkSession, data_dir: str, output_dir: str | None, n_stages: int
) -> DataFrame:
    spec = plain_models().first(n_stages)
    split_df = load_split(spark, data_dir).selectExpr(
        "row_id", *spec.keys, TARGET, "is_test"
    )
    return _select_test_predictions(
        fit_model(split_df, spec, TARGET), spec, Store(spark, output_dir)
    )


def _run_regularized_model(
    spark: SparkSession, data_dir: str, output_dir: str | None, n_stages: int
) -> DataFrame:
    split_df = materialize_split(
        load_split(spark, data_dir), ["row_id", *LOCATION_AND_ACTOR_KEYS[:n_stages]]
    )
    moments = compute_country_moments(split_df)
    lam = select_best_penalty(moments.curve(PENALTY_GRID, strict=True)).lam
    spec = regularized_models(lam).first(n_stages)
    fit = fit_model(split_df, spec, TARGET, moments=moments)
    predictions_df = _select_test_predictions(fit, spec, Store(spark, output_dir))
    return predictions_df.withColumn("lam", F.lit(lam).cast("double"))


def _select_test_predictions(
    fit: FitResult, spec: ModelSpec, store: Store
) -> DataFrame:
    actions = {"scores": fit.scores().first, "saved": lambda: fit.model().save(store)}
    rmse = run_concurrently(store.spark, actions)["scores"].rmse
    test_df = fit.predictions().filter("is_test")
    return test_df.select(
        "row_id",
        TARGET,
        *(denoised(f"{key}_effect", "effect") for key in spec.keys[-1:]),
        denoised("pred"),
        denoised(f"double({literal(rmse)})", "rmse"),
    )
