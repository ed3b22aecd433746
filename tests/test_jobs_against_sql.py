"""Tests that every job with an exact result matches its DuckDB reference query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tallyfit.models import backtest
from tallyfit.plans.catalog import discover_jobs
from tests.support import assert_same_rows, run_sql, get_sample_dir

# These jobs have no exact expected result; test_estimates and test_learning check their accuracy.
INEXACT_JOBS = {
    "actor_pair_factors",
    "approx_distinct_counts",
    "approx_frequent_keys",
    "approx_quantile_strata",
    "approx_residual_quantiles",
    "joint_effects",
    "learned_fatality_model",
    "lethal_event_classifier",
    "monthly_death_forecast",
    "rmse_interval",
}
EXACT_JOBS = [name for name in discover_jobs() if name not in INEXACT_JOBS]

# Maps each edge-case scenario to the jobs whose results it affects.
EDGE_CASES = {
    "unseen_country": "model_leaderboard leaderboard_train_only group_effect model_reg_location"
    " lambda_sweep best_lambda per_country_models results_log",
    "no_test_rows": "split_balance tune_and_refit outlier_limit_sweep results_log",
    "no_train_rows": "model_baseline score_pending_events train_profile effect_histogram"
    " lambda_sweep_all_effects retrain_and_promote nearest_known_location",
    "constant_deaths": "prepare_train_test quantile_strata histogram_auto best_lambda key_ablation"
    " error_floor",
    "no_rows": "analysis_report csv_scan column_profile quantile_strata lambda_cross_validation"
    " yearly_backtest refresh_effect_tables stream_country_effects error_floor import_open_schema"
    " continuous_target_analysis retrain_and_promote",
}


def get_reference_sql(name: str) -> str | None:
    module = f"{discover_jobs()[name].__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), f"{name.upper()}_SQL", None
    )


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    result_df = discover_jobs()[name](spark, data_dir)
    expected_columns, expected_rows = run_sql(get_reference_sql(name), data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)


def test_only_inexact_jobs_lack_reference_sql():
    assert {
        name for name in discover_jobs() if get_reference_sql(name) is None
    } == INEXACT_JOBS


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_dirty_data(spark, scenario_dir, configure, name):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_matches_sql(spark, name, scenario_dir("odd_tables"))


@pytest.mark.parametrize(
    "name",
    [
        "analysis_report",
        "normalize_by_rules",
        "leaderboard_train_only",
        "repeated_holdouts",
        "score_pending_events",
        "recent_location_history",
        "upsert_event_revisions",
        "stream_weekly_rmse",
        "nearest_known_location",
    ],
)
def test_matches_sql_on_sample_tables(spark, name):
    assert_matches_sql(spark, name, get_sample_dir("sf0.01"))


@pytest.mark.parametrize(
    ("scenario", "name"),
    [
        (scenario, name)
        for scenario, names in EDGE_CASES.items()
        for name in names.split()
    ],
)
def test_matches_sql_on_edge_cases(spark, scenario_dir, scenario, name):
    assert_matches_sql(spark, name, scenario_dir(scenario))


def test_backtest_matches_sql_across_model_batches(spark, scenario_dir, monkeypatch):
    monkeypatch.setattr(backtest, "MODELS_AT_ONCE", 3)
    assert_matches_sql(spark, "yearly_backtest", scenario_dir("odd_tables"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "model_leaderboard",
        "model_with_missing_keys",
        "per_country_models",
        "stagewise_lambda_tuning",
        "frequency_table",
        "backfit_passes",
        "lambda_sweep_all_effects",
        "rmse_by_support",
        "upsert_event_revisions",
        "stream_score_reports",
    ],
)
def test_matches_sql_without_broadcast_joins(spark, scenario_dir, name):
    assert_matches_sql(spark, name, scenario_dir("odd_tables"))
