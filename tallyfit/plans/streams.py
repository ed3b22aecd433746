"""Streaming jobs. Each processes all available data in its input table and then stops.

When rerun with the same ``output_dir``, a job resumes where it stopped and reads only new files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyfit.analysis import PENALTY
from tallyfit.plans.inputs import load_stored_model
from tallyfit.sources.tables import stream_table
from tallyfit.streaming import reports
from tallyfit.streaming.deliveries import ingest_deliveries

MAX_DELAY = timedelta(hours=168)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV deliveries into the stored model frame and return per-file audit counts."""
    stream = ingest_deliveries(stream_table(spark, data_dir, "event_files"), "file_id")
    return stream.catch_up(output_dir).read("accounts")


def stream_clean_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the report feed into a table with one row per report."""
    return (
        reports.clean_reports(_stream_event_feed(spark, data_dir))
        .catch_up(output_dir)
        .read("reports")
    )


def stream_country_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the mean and the regularized country effects as reports and corrections arrive."""
    stream = reports.track_country_effects(_stream_event_feed(spark, data_dir), PENALTY)
    return stream.catch_up(output_dir).read("effects").drop("total")


def stream_score_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each incoming report exactly once with a stored model."""
    model = load_stored_model(spark, data_dir, model_dir)
    return (
        reports.score_reports(_stream_event_feed(spark, data_dir), model)
        .catch_up(output_dir)
        .read("scores")
    )


def stream_weekly_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Monitor a stored model's error per week and country, on reports at most a week late."""
    model = load_stored_model(spark, data_dir, model_dir)
    stream = reports.track_weekly_errors(
        _stream_event_feed(spark, data_dir), model, MAX_DELAY
    )
    return reports.weekly_errors(stream.catch_up(output_dir))


def _stream_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "event_feed")
