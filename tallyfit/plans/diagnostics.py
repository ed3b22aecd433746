"""Jobs that analyze the size and distribution of the standard model's test errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.analysis import STANDARD_MODEL
from tallyfit.events import EFFECT_KEYS, TARGET
from tallyfit.functions import metrics
from tallyfit.functions.metrics import denoised, rmse_sql
from tallyfit.models.fitting import fit_model
from tallyfit.models.predictability import compute_error_lower_bounds
from tallyfit.operators.ordering import top_k
from tallyfit.operators.profiling import unpivot_keys
from tallyfit.operators.resampling import rmse_intervals
from tallyfit.operators.sketches import grouped_quantiles
from tallyfit.plans.inputs import fit_standard_model, load_frame, load_model_inputs

N_LARGEST_ERRORS = 10
RESIDUAL_PERCENTS = (5, 25, 50, 75, 95)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of the standard model and of the mean-only baseline."""
    scores_df = fit_standard_model(spark, data_dir).scores()
    return scores_df.selectExpr("n_test", "baseline_rmse", "rmse")


def rmse_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE per country, event type, location and year.

    ``strict_rmse`` is null if any event in the group has a key value not seen in training.
    """
    test_df = _test_predictions(spark, data_dir, "year")
    keys = ["country", "event_type", "location", "year"]
    return (
        unpivot_keys(test_df, keys, TARGET, "mu", "pred", "unseen")
        .groupBy("key_name", "key_value")
        .agg(
            F.expr("count(*) AS n"),
            metrics.rmse(TARGET, "mu").alias("baseline_rmse"),
            metrics.rmse(TARGET, "pred").alias("rmse"),
            metrics.rmse(TARGET, "IF(unseen = 0, pred, NULL)").alias("strict_rmse"),
        )
    )


def rmse_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test RMSE by training support to assess when predictions are reliable.

    ``support`` is the training row count of the event's rarest key value, rounded down to
    0 or a power of ten.
    """
    fit = fit_model(
        load_model_inputs(spark, data_dir), STANDARD_MODEL, TARGET, with_counts=True
    )
    test_df = fit.predictions().filter("is_test")
    min_count_expr = f"least({', '.join(f'{key}_n' for key in EFFECT_KEYS)})"
    support_expr = (
        f"coalesce(bigint(pow(10, floor(log10({min_count_expr})))), 0) AS support"
    )
    return test_df.groupBy(F.expr(support_expr)).agg(
        F.expr("count(*) AS n"),
        metrics.rmse(TARGET, "mu").alias("baseline_rmse"),
        metrics.rmse(TARGET, "pred").alias("rmse"),
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed fatalities per prediction bin, including negative bins."""
    return (
        _test_predictions(spark, data_dir)
        .groupBy(F.expr("int(floor(round(pred, 6))) AS band"))
        .agg(
            F.expr("count(*) AS n"),
            denoised("avg(pred)", "mean_pred"),
            denoised(f"avg({TARGET})", "mean_fatalities"),
            denoised(rmse_sql(TARGET, "pred"), "rmse"),
        )
    )


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten test events with the largest absolute error per country, for manual review."""
    test_df = _test_predictions(spark, data_dir, "row_id")
    order_by = [F.expr(f"round(abs({TARGET} - pred), 6)").desc(), "row_id"]
    top_errors_df = top_k(test_df, order_by, by=["country"], k=N_LARGEST_ERRORS)
    return top_errors_df.select("country", "rank", "row_id", TARGET, denoised("pred"))


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate test residual quantiles per event type, for prediction intervals."""
    residual = denoised(f"{TARGET} - pred", "residual")
    test_df = _test_predictions(spark, data_dir).select("event_type", residual)
    return grouped_quantiles(test_df, "residual", RESIDUAL_PERCENTS, by=["event_type"])


def rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for test RMSE, to distinguish improvement from noise."""
    test_df = _test_predictions(spark, data_dir, "row_id")
    return rmse_intervals(
        test_df, TARGET, {"baseline": "mu", "model": "pred"}, "row_id"
    )


def error_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE lower bound for each prefix of the keys to assess their predictive power."""
    return compute_error_lower_bounds(load_frame(spark, data_dir), TARGET, EFFECT_KEYS)


def _test_predictions(spark: SparkSession, data_dir: str, *carried: str) -> DataFrame:
    return fit_standard_model(spark, data_dir, *carried).predictions().filter("is_test")
