"""Tests that retraining promotes the better model and always leaves a complete one in the store."""

import pytest

from tallyfit.models.additive import AdditiveModel
from tallyfit.models.promotion import (
    CANDIDATE,
    CURRENT,
    fit_and_promote,
    promote_best_model,
)
from tallyfit.models.spec import ModelSpec
from tallyfit.plans.serving import retrain_and_promote
from tallyfit.sources.folders import Folder
from tallyfit.sources.store import Store
from tallyfit.sources.tables import create_small_df
from tests.support import assert_same_rows

SPEC = ModelSpec.of(["key"])


def split(spark, train: int, test: int):
    rows = [("a", train, False), ("a", train, False), ("a", test, True)]
    return create_small_df(spark, rows, "key STRING, deaths INT, is_test BOOLEAN")


def test_promotes_only_on_lower_error_and_keeps_both_models_loadable(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    fit_and_promote(store, split(spark, train=2, test=0), SPEC, "deaths")
    for train, promoted in ((4, True), (8, False), (9, False)):
        comparison_df = promote_best_model(
            store, split(spark, train, test=5), SPEC, "deaths"
        )
        expected = [
            (CURRENT, 2, 1, 2.0, 3.0, not promoted),
            (CANDIDATE, 2, 1, float(train), abs(train - 5.0), promoted),
        ]
        assert_same_rows(comparison_df.collect(), expected)
        reopened = Store(spark, str(tmp_path))
        means = [
            AdditiveModel.load(reopened, name).mu for name in (None, CURRENT, CANDIDATE)
        ]
        assert means == [train if promoted else 2, 2, train]


def test_interrupted_promotion_keeps_previous_model_active(
    spark, tmp_path, monkeypatch
):
    def failing_publish(*_):
        raise InterruptedError

    path = str(tmp_path)
    revised_df = split(spark, train=5, test=5)
    fit_and_promote(Store(spark, path), split(spark, train=2, test=0), SPEC, "deaths")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", failing_publish)
        promote_best_model(Store(spark, path), revised_df, SPEC, "deaths")
    assert (
        AdditiveModel.load(Store(spark, path)).transform(revised_df).first().pred == 2
    )
    promote_best_model(Store(spark, path), revised_df, SPEC, "deaths")
    assert (
        AdditiveModel.load(Store(spark, path)).transform(revised_df).first().pred == 5
    )


def test_rerun_on_same_input_writes_no_files(spark, scenario_dir, tmp_path):
    data_dir = scenario_dir("odd_tables")
    path = str(tmp_path)
    first_run_rows = retrain_and_promote(spark, data_dir, path).collect()
    files_before = set(tmp_path.rglob("*"))
    assert retrain_and_promote(spark, data_dir, path).collect() == first_run_rows
    assert set(tmp_path.rglob("*")) == files_before
