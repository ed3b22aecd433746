"""Input loaders shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit import events
from tallyfit.analysis import STANDARD_MODEL
from tallyfit.events import EFFECT_KEYS, MODEL_COLUMNS, TARGET
from tallyfit.models.additive import AdditiveModel
from tallyfit.models.fitting import FitResult, fit_model
from tallyfit.operators.splitting import split_by_ids
from tallyfit.sources.csv_files import parse_deliveries
from tallyfit.sources.store import Store
from tallyfit.sources.tables import read_table


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw event history."""
    return read_table(spark, data_dir, "conflict_events")


def load_frame(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the event history as a model frame with ``row_id`` and any ``extra_columns``."""
    return events.model_frame(load_events(spark, data_dir), ["row_id", *extra_columns])


def mark_holdout(df: DataFrame, data_dir: str) -> DataFrame:
    """Add an ``is_test`` flag that is true for rows listed in ``holdout_rows``."""
    return split_by_ids(
        df, read_table(df.sparkSession, data_dir, "holdout_rows"), "row_id"
    )


def load_split(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the model frame with the ``is_test`` flag."""
    return mark_holdout(load_frame(spark, data_dir, *extra_columns), data_dir)


def load_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model frame, excluding test rows."""
    test_ids = read_table(spark, data_dir, "holdout_rows").distinct()
    return load_frame(spark, data_dir).join(test_ids, "row_id", "left_anti")


def load_model_inputs(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load only the five effect keys, the target, ``is_test`` and any ``extra_columns``."""
    return load_split(spark, data_dir).selectExpr(
        *extra_columns, *EFFECT_KEYS, TARGET, "is_test"
    )


def fit_standard_model(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> FitResult:
    """Fit the five regularized effects on the training set; predictions keep ``extra_columns``."""
    return fit_model(
        load_model_inputs(spark, data_dir, *extra_columns), STANDARD_MODEL, TARGET
    )


def load_stored_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> AdditiveModel:
    """Load the model from ``model_dir``. If it is None, fit and save the standard model first."""
    if model_dir is None:
        store = Store(spark)
        fit_standard_model(spark, data_dir).model().save(store)
        model_dir = store.path
    return AdditiveModel.load(Store(spark, model_dir))


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV files, one per row, as ``file_id`` and ``csv_text``."""
    return read_table(spark, data_dir, "event_files").selectExpr("file_id", "csv_text")


def load_model_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV records, parsing only the columns needed for modelling."""
    return parse_deliveries(
        load_deliveries(spark, data_dir), ["id", *MODEL_COLUMNS], balance=True
    )
