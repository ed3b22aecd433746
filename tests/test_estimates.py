"""Tests that approximate jobs stay within their stated error bounds."""

import numpy as np
import pytest

from tallyfit.operators import sketches
from tallyfit.plans import diagnostics, estimates
from tallyfit.plans.cleaning_sql import MODEL_FRAME_SQL
from tallyfit.plans.inputs_sql import STANDARD_FIT_CTES
from tests.support import get_sample_dir, run_sql_as_pandas

TEST_PREDICTIONS_SQL = f"WITH {STANDARD_FIT_CTES} FROM fit WHERE is_test"


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, scenario_dir) -> str:
    return (
        get_sample_dir("sf0.1")
        if request.param == "sample"
        else scenario_dir("odd_tables")
    )


def assert_is_quantile(
    value: float, values: np.ndarray, probability: float, slack: float
) -> None:
    assert np.abs(values - value).min() < 1e-6
    assert (values < value - 1e-6).sum() <= (probability + slack) * len(values) + 1
    assert (values <= value + 1e-6).sum() >= (probability - slack) * len(values) - 1


def test_distinct_counts(spark, data_dir):
    model_pdf = run_sql_as_pandas(MODEL_FRAME_SQL, data_dir)
    rows = estimates.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 4 * model_pdf.year.nunique()
    for row in rows:
        values = model_pdf[row.key_name]
        yearly = values[model_pdf.year == row.year]
        cumulative = values[model_pdf.year <= row.year]
        assert row.n == len(yearly)
        assert row.distinct_in_year == pytest.approx(yearly.nunique(), rel=0.05)
        assert row.distinct_so_far == pytest.approx(cumulative.nunique(), rel=0.05)


def test_frequent_keys(spark, data_dir):
    model_pdf = run_sql_as_pandas(MODEL_FRAME_SQL, data_dir)
    result_pdf = estimates.approx_frequent_keys(spark, data_dir).toPandas()
    assert set(result_pdf.n_total) == {len(model_pdf)}
    for key in ("location", "actor1", "actor2"):
        exact_freqs = model_pdf[key].value_counts(normalize=True)
        approx_freqs = result_pdf[result_pdf.key_name == key].set_index(
            "key_value"
        ).estimate / len(model_pdf)
        assert set(exact_freqs[exact_freqs >= 0.005].index) <= set(approx_freqs.index)
        assert exact_freqs[approx_freqs.index].min() >= 0.004
        assert (approx_freqs - exact_freqs[approx_freqs.index]).abs().max() <= 0.001


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr("IF(id % 200 = 0, '', string(id)) AS name")
    [row] = sketches.frequent_values(df, ["name"], min_share=0.0045).collect()
    assert (row.key_value, row.estimate) == ("", pytest.approx(2000, abs=200))


def test_quantile_strata(spark, data_dir):
    values = run_sql_as_pandas(
        "SELECT value FROM events WHERE isfinite(value)", data_dir
    ).value.to_numpy()
    rows = sorted(estimates.approx_quantile_strata(spark, data_dir).collect())
    assert [row.pct for row in rows] == [0, 25, 50, 75, 100]
    assert (rows[0].break_value, rows[-1].break_value) == (values.min(), values.max())
    for row in rows:
        assert (row.n, row.n_at_or_below) == (
            len(values),
            (values <= row.break_value).sum(),
        )
        assert_is_quantile(row.break_value, values, row.pct / 100, slack=0.001)


def test_residual_quantiles(spark, data_dir):
    test_pdf = run_sql_as_pandas(TEST_PREDICTIONS_SQL, data_dir)
    rows = diagnostics.approx_residual_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * test_pdf.event_type.nunique()
    for row in rows:
        residuals = (test_pdf.fatalities - test_pdf.pred)[
            test_pdf.event_type == row.event_type
        ].to_numpy()
        assert row.n == len(residuals)
        assert_is_quantile(row.residual, residuals, row.pct / 100, slack=0.01)


def test_bootstrap_intervals_match_normal_approximation(spark):
    test_pdf = run_sql_as_pandas(TEST_PREDICTIONS_SQL, get_sample_dir("sf0.01"))
    rows = diagnostics.rmse_interval(spark, get_sample_dir("sf0.01")).collect()
    assert {row.method for row in rows} == {"baseline", "model"}
    for row in rows:
        squared_errors = (
            test_pdf.fatalities
            - (test_pdf.pred if row.method == "model" else test_pdf.mu)
        ) ** 2
        mse = squared_errors.mean()
        std_error = squared_errors.std(ddof=0) / len(squared_errors) ** 0.5
        assert (row.n, row.rmse**2) == (len(squared_errors), pytest.approx(mse))
        assert row.lo**2 == pytest.approx(mse - 1.96 * std_error, abs=std_error / 2)
        assert row.hi**2 == pytest.approx(mse + 1.96 * std_error, abs=std_error / 2)


def test_empty_input(spark, scenario_dir):
    empty_data_dir = scenario_dir("no_rows")
    assert estimates.approx_distinct_counts(spark, empty_data_dir).isEmpty()
    assert estimates.approx_frequent_keys(spark, empty_data_dir).isEmpty()
    assert estimates.approx_quantile_strata(spark, empty_data_dir).isEmpty()
    intervals = diagnostics.rmse_interval(spark, empty_data_dir).collect()
    assert intervals == [
        (method, 0, None, None, None) for method in ("baseline", "model")
    ]
