"""Jobs that compute effect tables or join them to events."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.analysis import PENALTY, plain_models
from tallyfit.events import EFFECT_KEYS, TARGET
from tallyfit.functions.metrics import denoised
from tallyfit.models import shrinkage
from tallyfit.models.fitting import fit_model
from tallyfit.models.spec import ModelSpec
from tallyfit.operators.lookup import LookupTable
from tallyfit.operators.profiling import group_totals
from tallyfit.plans.inputs import fit_standard_model, load_model_inputs, load_train
from tallyfit.sources.tables import read_table


def group_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five unregularized effect tables of the classic protocol.

    The country effect is fitted on the training set and the others on the test set.
    """
    model = fit_model(
        load_model_inputs(spark, data_dir), plain_models(), TARGET
    ).model()
    return model.coefficients().filter("stage > 0")


def shrunk_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's effect with and without the standard penalty."""
    return _country_totals(spark, data_dir).select(
        "country",
        "n",
        shrinkage.shrunk_effect(PENALTY),
        shrinkage.shrunk_effect(0, "plain_effect"),
    )


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join unregularized country effects to pending events; unseen countries get null."""
    effects_df = _country_totals(spark, data_dir).select(
        "country", shrinkage.shrunk_effect(0), "n"
    )
    pending_df = read_table(spark, data_dir, "pending_events").selectExpr(
        "pending_id", "country"
    )
    return LookupTable.measure(effects_df, "country").attach(pending_df)


def chained_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test event's five unregularized effects and the resulting prediction.

    Effects are fitted on the training set. Unseen key values yield null.
    """
    spec = ModelSpec.of(EFFECT_KEYS, strict=True)
    fit = fit_model(load_model_inputs(spark, data_dir, "row_id"), spec, TARGET)
    output_cols = [*(f"{key}_effect" for key in EFFECT_KEYS), "pred"]
    return (
        fit.predictions()
        .filter("is_test")
        .select("row_id", *map(denoised, output_cols))
    )


def derive_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test prediction of the standard model into the mean and per-key effects."""
    fit = fit_standard_model(spark, data_dir, "row_id")
    effect_cols = (
        denoised(f"coalesce({key}_effect, 0)", f"{key}_effect") for key in EFFECT_KEYS
    )
    return (
        fit.predictions()
        .filter("is_test")
        .select("row_id", "mu", *effect_cols, denoised("pred"))
    )


def extract_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard model's test predictions with each event's ID and fatality count."""
    predictions_df = fit_standard_model(spark, data_dir, "row_id").predictions()
    return predictions_df.filter("is_test").select("row_id", TARGET, denoised("pred"))


def residual_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard model's prediction, residual and squared error per modelled event."""
    predictions_df = fit_standard_model(spark, data_dir, "row_id").predictions()
    return predictions_df.select(
        "row_id",
        "is_test",
        TARGET,
        denoised("pred"),
        denoised(f"{TARGET} - pred", "residual"),
        denoised(f"pow({TARGET} - pred, 2)", "squared_error"),
    )


def _country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals_df = group_totals(load_train(spark, data_dir), ["country"], TARGET)
    return shrinkage.with_overall_mean(totals_df)
