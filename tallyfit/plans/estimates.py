"""Jobs that compute approximate aggregates using fixed-size sketches with small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.events import LOCATION_AND_ACTOR_KEYS
from tallyfit.operators import sketches
from tallyfit.plans.inputs import load_frame
from tallyfit.sources.tables import read_table

# Midpoint between the frequency that is always reported (0.5%) and the one that never is (0.4%).
FREQUENT_SHARE = 0.0045


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct counts of countries, locations and actors.

    Useful for sizing the effect tables.
    """
    counts_df = sketches.distinct_over_time(
        load_frame(spark, data_dir), LOCATION_AND_ACTOR_KEYS, "year"
    )
    return counts_df.withColumnRenamed("distinct_in_period", "distinct_in_year")


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and actors in at least 0.5% of events, without counting rare values."""
    keys = ["location", "actor1", "actor2"]
    return sketches.frequent_values(load_frame(spark, data_dir), keys, FREQUENT_SHARE)


def approx_quantile_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartile boundaries for stratifying the continuous target ``events.value``."""
    events_df = read_table(spark, data_dir, "events")
    return sketches.approximate_breaks(
        events_df, "value", percents=(0, 25, 50, 75, 100)
    )
