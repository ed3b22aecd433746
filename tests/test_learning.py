"""Tests that evaluate trained models on holdout data or check their optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyfit.events import EFFECT_KEYS
from tallyfit.models.factors import tune_hyperparameters, fit_pair_factors
from tallyfit.models.forecast import forecast_last_year
from tallyfit.models.stacking import fit_classifier, fit_regressor
from tallyfit.plans import experiments, learning, over_time
from tallyfit.plans.inputs_sql import SPLIT_CTES, STANDARD_FIT_CTES, fitted
from tallyfit.plans.over_time_sql import MONTHLY_SERIES_SQL
from tallyfit.sources.tables import create_small_df
from tests import made_up
from tests.support import assert_same_rows, get_sample_dir, run_sql_as_pandas


@pytest.fixture(scope="module")
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def additive(sample) -> pd.DataFrame:
    return (
        run_sql_as_pandas(f"WITH {STANDARD_FIT_CTES} FROM fit", sample)
        .set_index("row_id")
        .sort_index()
    )


def to_pandas_by_row_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("row_id").sort_index()


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(errors, dtype=float)))))


def test_regressor_outperforms_additive_model_on_test_set(spark, sample, additive):
    test_pdf = additive[additive.is_test]
    predictions_pdf = to_pandas_by_row_id(
        learning.learned_fatality_model(spark, sample)
    )
    assert predictions_pdf.index.equals(test_pdf.index)
    assert rms(test_pdf.fatalities - predictions_pdf.pred) < rms(
        test_pdf.fatalities - test_pdf.pred
    )


def test_classifier_outperforms_additive_model_on_test_set(spark, sample):
    binary_target_sql = (
        "(SELECT * REPLACE ((fatalities > 0)::INT AS fatalities) FROM split)"
    )
    test_pdf = run_sql_as_pandas(
        f"WITH {SPLIT_CTES}, {fitted('fit', binary_target_sql)} FROM fit WHERE is_test",
        sample,
    )
    predictions_pdf = to_pandas_by_row_id(
        learning.lethal_event_classifier(spark, sample)
    )
    assert (len(predictions_pdf), predictions_pdf.lethal.sum()) == (
        len(test_pdf),
        test_pdf.fatalities.sum(),
    )
    assert predictions_pdf.probability.between(0, 1).all()
    assert rms(predictions_pdf.lethal - predictions_pdf.probability) < rms(
        test_pdf.fatalities - test_pdf.pred
    )


@pytest.mark.parametrize("fit", [fit_regressor, fit_classifier])
@pytest.mark.parametrize(
    ("n_rows", "target", "expected"),
    [(0, "1", [0, 0, 0]), (40, "1", [1, 1, 1]), (400, "id % 2", [0, 1, 0.5])],
    ids=["no rows", "constant", "separable"],
)
def test_models_predict_for_known_null_and_unseen_keys(
    spark, fit, n_rows, target, expected
):
    key_expr = "IF(id % 2 = 0, 'a', NULL) AS key"
    train_df = spark.range(n_rows).selectExpr("id", key_expr, f"{target} AS y")
    model = fit(train_df, ["key"], "y", "id", penalty=16)
    test_df = create_small_df(
        spark, [(0, "a"), (1, None), (2, "unseen")], "no INT, key STRING"
    )
    predictions = [
        row.pred for row in sorted(model.transform(test_df, "pred").collect())
    ]
    assert predictions == pytest.approx(expected, abs=0.05)


def test_pair_factors_reduce_train_error_without_overfitting(spark, sample, additive):
    result_pdf = to_pandas_by_row_id(learning.actor_pair_factors(spark, sample))
    assert np.allclose(result_pdf.additive_pred, additive.pred)
    base_residuals = additive.fatalities - additive.pred
    adjusted_residuals = base_residuals - result_pdf.pair_term
    is_train = ~additive.is_test
    is_test = additive.is_test
    assert rms(adjusted_residuals[is_train]) < 0.999 * rms(base_residuals[is_train])
    assert rms(adjusted_residuals[is_test]) < 1.01 * rms(base_residuals[is_test])
    assert (
        result_pdf.pair_term.groupby([additive.actor1, additive.actor2]).nunique() == 1
    ).all()
    has_unseen_actor = additive.actor1_effect.isna() | additive.actor2_effect.isna()
    assert (
        has_unseen_actor.any() and (result_pdf.pair_term[has_unseen_actor] == 0).all()
    )


@pytest.mark.usefixtures("as_if_large")
def test_pair_factors_recover_pure_interaction(spark):
    df = spark.range(20_000).selectExpr(
        "id",
        "nullif(id % 4, 0) AS one",
        "id div 4 % 6 AS other",
        "IF(id % 2 = other % 2, 3D, -3D) AS residual",
    )
    predictions_df = fit_pair_factors(df, "one", "other", "residual").transform(df)
    assert predictions_df.selectExpr("max(abs(residual - pair_term))").first()[0] < 0.3


def test_tuning_selects_stronger_but_bounded_regularization_for_noise(spark):
    df = spark.range(20_000).selectExpr(
        "id", "id % 10 AS one", "id div 10 % 10 AS other"
    )
    residual_exprs = ("IF(one % 2 = other % 2, 3D, -3D)", "hash(id, 1) / 1e9")
    best_params = [
        tune_hyperparameters(
            df.selectExpr("*", f"{residual_expr} AS r"), "one", "other", "r", "id"
        )
        for residual_expr in residual_exprs
    ]
    assert [params["strength"] for params in best_params] == [5, 10]


def test_joint_effects_satisfy_normal_equations(spark, scenario_dir, at_any_size):
    data_dir = scenario_dir("odd_tables")
    train_pdf = run_sql_as_pandas(f"WITH {SPLIT_CTES} FROM train", data_dir)
    result_pdf = experiments.joint_effects(spark, data_dir).toPandas()
    effect_tables = {
        key: result_pdf[result_pdf.key_name == key].set_index("key_value")
        for key in EFFECT_KEYS
    }
    total_effect = sum(
        train_pdf[key].map(table.effect) for key, table in effect_tables.items()
    )
    residuals = train_pdf.fatalities - train_pdf.fatalities.mean() - total_effect
    for key, table in effect_tables.items():
        assert table.n.to_dict() == train_pdf[key].value_counts().to_dict()
        equation_error = residuals.groupby(train_pdf[key]).sum() - 16 * table.effect
        assert (equation_error.abs() / (table.n + 16)).max() <= 0.01


def test_forecast_outperforms_prior_year_mean(spark, sample):
    monthly_pdf = run_sql_as_pandas(MONTHLY_SERIES_SQL, sample)
    deaths_pdf = monthly_pdf.pivot(
        index="country", columns="month_start", values="deaths"
    )
    deaths_pdf = deaths_pdf[deaths_pdf.iloc[:, :-12].notna().any(axis=1)].fillna(0)
    actuals_pdf = deaths_pdf.iloc[:, -12:]
    prior_year_pdf = deaths_pdf.iloc[:, -24:-12]

    result_pdf = over_time.monthly_death_forecast(spark, sample).toPandas()
    result_pdf = result_pdf.pivot(index="country", columns="month_start")

    assert result_pdf.deaths.astype(float).equals(actuals_pdf)
    assert (result_pdf.forecast >= 0).all(axis=None)
    assert rms(actuals_pdf - result_pdf.forecast) < rms(
        actuals_pdf.sub(prior_year_pdf.mean(axis=1), axis=0)
    )


@pytest.mark.parametrize(
    ("job", "learned"),
    [
        (learning.learned_fatality_model, "pred"),
        (learning.lethal_event_classifier, "probability"),
        (learning.actor_pair_factors, "pair_term"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, scenario_dir, tmp_path, job, learned
):
    tables = made_up.odd_tables()
    holdout_ids = {row["row_id"] for row in tables["holdout_rows"]}
    for event in tables["conflict_events"]:
        if event["row_id"] in holdout_ids and event["fatalities"] in range(40):
            event["fatalities"] = 0 if event["fatalities"] else 39
    data_dirs = (scenario_dir("odd_tables"), made_up.write_tables(tables, tmp_path))
    original_pdf, perturbed_pdf = (
        to_pandas_by_row_id(job(spark, data_dir)) for data_dir in data_dirs
    )
    assert not original_pdf.equals(perturbed_pdf) and np.allclose(
        original_pdf[learned], perturbed_pdf[learned], atol=1e-6
    )


def test_forecast_trains_on_full_history(spark):
    def run_forecast(early_total_expr: str) -> list[float]:
        total_expr = f"IF(id < 48, {early_total_expr}, 10 + id * id % 7) AS total"
        totals_df = spark.range(240).selectExpr(
            "'A' AS country", "int(id) AS month", "1L AS n", total_expr
        )
        return [
            row.forecast
            for row in sorted(forecast_last_year(totals_df, "country").collect())
        ]

    assert not np.allclose(run_forecast("10"), run_forecast("10 * (id % 12)"))


def test_horizon_actuals_do_not_leak_into_forecast(spark):
    rows = [("steady", month, 1, 10 + month % 7) for month in range(60)]
    rows += [("ended", 3, 1, 5), ("negative", 47, 1, -9), ("too new", 48, 1, 5)]
    totals_df = create_small_df(
        spark, rows, "country STRING, month INT, n LONG, total LONG"
    )
    perturbed_df = totals_df.withColumn("total", F.expr("IF(month >= 48, 1000, total)"))

    forecast_df, perturbed_forecast_df = (
        forecast_last_year(df, "country").drop("total")
        for df in (totals_df, perturbed_df)
    )

    forecasts = forecast_df.collect()
    assert_same_rows(perturbed_forecast_df.collect(), forecasts)
    assert len(forecasts) == 3 * 12
    assert all((row.forecast > 0) == (row.country == "steady") for row in forecasts)
