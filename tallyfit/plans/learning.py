"""Jobs for models beyond additive effects. All are fitted on the training set only."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.analysis import PENALTY, STANDARD_MODEL
from tallyfit.events import COORDINATE_COLUMNS, EFFECT_KEYS, TARGET
from tallyfit.functions.metrics import denoised
from tallyfit.functions.parsing import SIGNED_COORDINATE_PATTERN, parse_coordinate
from tallyfit.models.factors import tune_hyperparameters, fit_pair_factors
from tallyfit.models.fitting import fit_model
from tallyfit.models.stacking import fit_classifier, fit_regressor
from tallyfit.models.training_rows import store_for_fitting
from tallyfit.operators.nearest import with_nearest
from tallyfit.plans.inputs import fit_standard_model, load_split
from tallyfit.sources.workspace import spool

REGRESSION_KEYS = (*EFFECT_KEYS, "year", "inter1", "inter2", "admin1", "admin2")


def learned_fatality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test fatalities from the five effect keys, year, actor types and admin regions."""
    split_df = load_split(spark, data_dir, "inter1", "inter2")
    model = fit_regressor(
        split_df.filter("NOT is_test"), REGRESSION_KEYS, TARGET, "row_id", PENALTY
    )
    return model.transform(split_df.filter("is_test"), "pred").selectExpr(
        "row_id", TARGET, "pred"
    )


def lethal_event_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each test event is lethal, which a mean does not capture."""
    split_df = load_split(spark, data_dir).selectExpr(
        "row_id", *EFFECT_KEYS, f"int({TARGET} > 0) AS lethal", "is_test"
    )
    model = fit_classifier(
        split_df.filter("NOT is_test"), EFFECT_KEYS, "lethal", "row_id", PENALTY
    )
    scored_df = model.transform(split_df.filter("is_test"), "probability")
    return scored_df.selectExpr("row_id", "lethal = 1 AS lethal", "probability")


def actor_pair_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each modelled event's actor-pair interaction term on top of the standard model."""
    fit = fit_standard_model(spark, data_dir, "row_id")
    # Materialize the predictions so later scans do not repeat all five effect lookups.
    predictions = spool(
        fit.predictions().select(
            "row_id", "actor1", "actor2", "is_test", TARGET, "pred"
        )
    ).rows
    train_df = predictions.filter("NOT is_test").selectExpr(
        "*", f"{TARGET} - pred AS residual"
    )
    columns = ("actor1", "actor2", "residual")
    factors = fit_pair_factors(
        train_df, *columns, **tune_hyperparameters(train_df, *columns, "row_id")
    )
    return factors.transform(predictions).select(
        "row_id", "is_test", TARGET, denoised("pred", "additive_pred"), "pair_term"
    )


def nearest_known_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each test prediction with the effect of the nearest other training location.

    For a location with ``n`` training events, shrinkage removes ``PENALTY / (n + PENALTY)`` of its
    effect. ``borrowed_pred`` adds the nearest neighbour's effect, weighted by that fraction.
    """
    split_df = load_split(spark, data_dir, *COORDINATE_COLUMNS)
    coords = (
        parse_coordinate(split_df[c], SIGNED_COORDINATE_PATTERN).alias(c)
        for c in COORDINATE_COLUMNS
    )
    input_df = split_df.select("row_id", *EFFECT_KEYS, TARGET, "is_test", *coords)
    input_df = store_for_fitting(input_df).rows
    fit = fit_model(input_df, STANDARD_MODEL, TARGET, with_counts=True)
    test_df = spool(
        fit.predictions()
        .filter("is_test")
        .selectExpr(
            "row_id", "location", *COORDINATE_COLUMNS, "location_n AS n", "pred"
        )
    ).rows
    nearest_df = with_nearest(test_df, input_df.filter("NOT is_test"), "location")
    effects = (
        fit.model().effects["location"].keyed_by("nearest_location").select("effect")
    )
    return effects.attach(nearest_df).select(
        "row_id",
        "n",
        denoised("pred"),
        "nearest_location",
        denoised("distance_km"),
        denoised(
            f"pred + nvl(effect, 0) * {PENALTY} / (n + {PENALTY})", "borrowed_pred"
        ),
    )
