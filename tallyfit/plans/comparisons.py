"""End-to-end jobs that run all or part of a model comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit import analysis
from tallyfit.analysis import (
    PENALTY,
    PENALTY_GRID,
    PLAIN,
    REGULARIZED,
    SEED,
    TEST_SHARE,
)
from tallyfit.events import LOCATION_AND_ACTOR_KEYS
from tallyfit.models.predictability import compare_keys
from tallyfit.models.training_rows import with_row_numbers
from tallyfit.models.tuning import select_best_penalty
from tallyfit.operators.results import append_scores, log_run
from tallyfit.plans.inputs import load_model_records, load_split
from tallyfit.report import write_report
from tallyfit.sources.store import Store
from tallyfit.sources.workspace import checkpoint


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis: parse, clean and split the CSV files, tune, and score ten models."""
    split_df = analysis.split_train_test(
        analysis.select_complete_records(load_model_records(spark, data_dir))
    )
    return analysis.compare_models(with_row_numbers(split_df)).leaderboard


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report data for the input CSV files and return its summary metrics."""
    store = Store(spark, output_dir)
    write_report(
        analysis.select_complete_records(load_model_records(spark, data_dir)), store
    )
    return store.read("figures")


def analysis_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the analysis through the unregularized models, then resume and finish in a second run."""
    path = Store(spark, output_dir).path
    for stop_after in ("plain_models", None):
        store = Store(spark, path)
        analysis.run_resumable(
            store, lambda: load_model_records(spark, data_dir), stop_after
        )
    return analysis.read_leaderboard(store)


def append_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the six unregularized models on the event history and append to the results table."""
    fit = analysis.fit_families(
        load_split(spark, data_dir), {PLAIN: analysis.plain_models()}
    )
    scores_df = analysis.get_classic_scores(fit, lam=None).drop("lam")
    return append_scores(Store(spark, output_dir), scores_df)


def results_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log three runs to one scores table: unregularized models, tuned models, then the baseline.

    Only the second run includes ``lam``. Appends to the log in ``output_dir`` if one exists.
    """
    scores_df = checkpoint(
        analysis.compare_models(load_split(spark, data_dir)).leaderboard
    ).rows
    is_plain = scores_df.method.isin(*analysis.PLAIN_METHODS)
    store = Store(spark, output_dir)
    for run_df in (
        scores_df.filter(is_plain).select("step", "method", "rmse"),
        scores_df.filter(~is_plain).select("step", "rmse", "lam", "method"),
        scores_df.filter("step = 1").select("step", "rmse", "method"),
    ):
        log_df = log_run(store, run_df, order="step")
    return log_df.select("entry_no", "run_no", "method", "lam", "rmse")


def tune_and_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the penalty, score the four regularized models, and save the curve and effects."""
    split_df = analysis.materialize_split(
        load_split(spark, data_dir), LOCATION_AND_ACTOR_KEYS
    )
    moments = analysis.compute_country_moments(split_df)
    curve_df = checkpoint(moments.curve(PENALTY_GRID, strict=True)).rows
    lam = select_best_penalty(curve_df).lam
    fit = analysis.fit_families(
        split_df, {REGULARIZED: analysis.regularized_models(lam)}, moments
    )
    store = Store(spark, output_dir)
    fit.model(REGULARIZED).save(
        store, tuning_curve=curve_df, scores=analysis.get_classic_scores(fit, lam)
    )
    return store.read("scores")


def leaderboard_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ten models on training data only, without the sign error; score on train and test."""
    return analysis.compare_models_on_train(load_split(spark, data_dir))


def continuous_target_analysis(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    target: str = "value",
    keys: Sequence[str] = ("event_type", "user_id"),
    id_column: str = "event_id",
) -> DataFrame:
    """Clean, split, fit and compare on any table with a numeric target; NaN counts as missing."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return compare_keys(
        df, target, keys, id_column, penalty=PENALTY, test_share=TEST_SHARE, seed=SEED
    )
