"""Tests that job outputs can be reloaded and that reruns overwrite or append as intended."""

import pytest

from tallyfit.analysis import PENALTY_GRID, PLAIN_METHODS, REGULARIZED_METHODS
from tallyfit.functions.metrics import denoised, rmse
from tallyfit.models.additive import AdditiveModel
from tallyfit.plans.catalog import discover_jobs
from tallyfit.plans.inputs import load_split
from tallyfit.sources.store import Store
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(scenario_dir) -> str:
    return scenario_dir("odd_tables")


def score_with_saved_model(spark, data_dir: str, output_dir: str):
    model = AdditiveModel.load(Store(spark, output_dir))
    return model.transform(load_split(spark, data_dir).filter("is_test"))


@pytest.mark.parametrize("name", [*PLAIN_METHODS[1:], *REGULARIZED_METHODS])
def test_saved_model_reproduces_job_predictions(spark, data_dir, tmp_path, name):
    job_rows = (
        discover_jobs()[name](spark, data_dir, str(tmp_path))
        .select("row_id", "pred")
        .collect()
    )
    rescored_df = score_with_saved_model(spark, data_dir, str(tmp_path))
    assert any(row.pred for row in job_rows)
    assert_same_rows(rescored_df.select("row_id", denoised("pred")).collect(), job_rows)


def test_tuning_saves_curve_best_penalty_and_refitted_model(spark, data_dir, tmp_path):
    first, *_, last = sorted(
        discover_jobs()["tune_and_refit"](spark, data_dir, str(tmp_path)).collect()
    )
    store = Store(spark, str(tmp_path))
    curve = dict(store.read("tuning_curve").select("lam", "rmse").collect())
    assert sorted(curve) == list(PENALTY_GRID)
    assert first.rmse == pytest.approx(curve[first.lam]) == min(curve.values())
    assert AdditiveModel.load(store).spec.stages[0].penalty == first.lam
    scored_df = score_with_saved_model(spark, data_dir, str(tmp_path))
    assert scored_df.agg(rmse("fatalities", "pred")).first()[0] == pytest.approx(
        last.rmse
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [("score_pending_events", ["predictions"])],
)
def test_rerun_overwrites_previous_output(spark, data_dir, tmp_path, name, tables):
    first_run_rows = discover_jobs()[name](spark, data_dir, str(tmp_path)).collect()
    discover_jobs()[name](spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert_same_rows(
        (row for table in tables for row in store.read(table).collect()), first_run_rows
    )


def test_rerun_appends_to_results_table(spark, data_dir, tmp_path):
    first_df, second_df = (
        discover_jobs()["append_results"](spark, data_dir, str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(second_df.collect(), 2 * first_df.collect())
