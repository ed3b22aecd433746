"""Time series jobs: monthly aggregates, recent history, backtests and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.analysis import STANDARD_MODEL
from tallyfit.events import EFFECT_KEYS, TARGET
from tallyfit.functions.parsing import parse_day
from tallyfit.models.backtest import backtest
from tallyfit.models.forecast import MONTHS_PER_YEAR, forecast_last_year
from tallyfit.operators import timeseries
from tallyfit.plans.inputs import load_frame

RECENT_DAYS = 365


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year's events with the standard model fitted on all earlier years."""
    df = load_frame(spark, data_dir).selectExpr("year", *EFFECT_KEYS, TARGET)
    return backtest(df, STANDARD_MODEL, TARGET, period="year")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly event and fatality counts per country.

    ``trailing_rate`` is the number of fatalities per event over the trailing 12 months.
    """
    series = timeseries.fill_missing_months(_monthly_totals(spark, data_dir), "country")
    return series.select(
        "country",
        timeseries.month_start(),
        "n",
        F.expr("total AS deaths"),
        timeseries.trailing_mean("country", MONTHS_PER_YEAR).alias("trailing_rate"),
    )


def monthly_death_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's last 12 months from earlier months, alongside actual fatalities."""
    forecasts = forecast_last_year(_monthly_totals(spark, data_dir), "country")
    return forecasts.select(
        "country", timeseries.month_start(), F.expr("total AS deaths"), "forecast"
    )


def recent_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and mean fatalities at each event's location over the prior year."""
    location_keys = ["country", "location"]
    events_df = _load_dated_events(spark, data_dir).selectExpr(
        "row_id", *location_keys, "day", TARGET
    )
    history = timeseries.with_recent_history(
        events_df, location_keys, "day", TARGET, RECENT_DAYS
    )
    return history.selectExpr("row_id", "n_recent", "recent_mean", "days_since_last")


def _load_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load_frame(spark, data_dir)
    return df.withColumn("day", parse_day(df["event_date"])).filter("day IS NOT NULL")


def _monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.monthly_totals(
        _load_dated_events(spark, data_dir), "country", "day", TARGET
    )
