"""Data profiling jobs: counts, frequencies, group means and histograms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit import report
from tallyfit.analysis import PENALTY
from tallyfit.events import (
    MODEL_COLUMNS,
    OUTLIER_LIMIT,
    LOCATION_AND_ACTOR_KEYS,
    TARGET,
    select_complete_events,
)
from tallyfit.models.shrinkage import shrunk_effect, shrunk_mean, with_overall_mean
from tallyfit.operators import profiling
from tallyfit.operators.histograms import centred_histogram
from tallyfit.operators.ordering import top_k
from tallyfit.plans.inputs import load_events, load_train, mark_holdout

MIN_SUMMARY_ROWS = (5, 100)
N_DEADLIEST = 20


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and model columns in the training set."""
    return profiling.table_shape(load_train(spark, data_dir).drop("row_id"))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``mu``, the mean fatalities per training event and the baseline for every model."""
    return load_train(spark, data_dir).selectExpr(f"avg({TARGET}) AS mu")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of country, location, actor1 and actor2 in the training set."""
    return profiling.distinct_counts(
        load_train(spark, data_dir), LOCATION_AND_ACTOR_KEYS
    )


def train_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training set: shape, mean fatalities and country, location and actor counts."""
    aliases = ("n_countries", "n_locations", "n_actor1", "n_actor2")
    return load_train(spark, data_dir).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"{len(MODEL_COLUMNS)} AS n_columns"),
        F.expr(f"avg({TARGET}) AS mu"),
        *(
            profiling.count_distinct_with_null(key).alias(alias)
            for key, alias in zip(LOCATION_AND_ACTOR_KEYS, aliases, strict=True)
        ),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's null count, distinct count and mode, to guide feature selection."""
    return profiling.column_profile(load_events(spark, data_dir).drop("row_id"))


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type before outlier filtering, and training events by type and fatalities."""
    complete_df = mark_holdout(
        select_complete_events(load_events(spark, data_dir), ["row_id"]), data_dir
    )
    is_train = f"{TARGET} < {OUTLIER_LIMIT} AND NOT is_test"
    series = {
        "complete_event_type": F.col("event_type"),
        "train_event_type": F.expr(f"IF({is_train}, event_type, NULL)"),
        "train_fatalities": F.expr(f"IF({is_train}, {TARGET}, NULL)"),
    }
    return profiling.frequency_tables(complete_df, series)


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training events per country."""
    return profiling.group_count(load_train(spark, data_dir), "country")


def rank_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by their number of training events."""
    return profiling.rank_by_count(load_train(spark, data_dir), "country")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean fatalities in the training set per event type, location, actor1 and actor2."""
    keys = ["event_type", "location", "actor1", "actor2"]
    totals = profiling.totals_by_key(load_train(spark, data_dir), keys, TARGET)
    return totals.selectExpr(
        "key_name", "key_value", "n", "total / n AS mean_fatalities"
    )


def min_rows_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean fatalities per event type if there are enough types to chart.

    The summary is emitted once for each row count threshold it meets (5 and 100).
    """
    train_df = load_train(spark, data_dir)
    summary = train_df.groupBy("event_type").agg(
        F.expr(f"avg({TARGET}) AS mean_fatalities")
    )
    return profiling.filter_by_min_rows(summary, MIN_SUMMARY_ROWS)


def deadliest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries, locations and actors by regularized mean fatalities."""
    totals = profiling.totals_by_key(
        load_train(spark, data_dir), LOCATION_AND_ACTOR_KEYS, TARGET
    )
    means = with_overall_mean(totals).withColumn("shrunk_mean", shrunk_mean(PENALTY))
    order_by = [F.round("shrunk_mean", 6).desc(), "key_value"]
    return top_k(means, order_by, by=["key_name"], k=N_DEADLIEST).selectExpr(
        "key_name",
        "rank",
        "key_value",
        "n",
        "total / n AS mean_fatalities",
        "shrunk_mean",
    )


def histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fatality histograms with round-number bin edges, before and after outlier filtering."""
    return report.fatality_histograms(
        select_complete_events(load_events(spark, data_dir), [])
    )


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unweighted histograms of mean fatalities per location and actor in the training set."""
    keys = list(report.MEAN_HISTOGRAM_BINS)
    totals = profiling.totals_by_key(load_train(spark, data_dir), keys, TARGET)
    return report.mean_histograms(totals)


def effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the country effects, without shrinkage and with the standard penalty."""
    totals = profiling.group_totals(load_train(spark, data_dir), ["country"], TARGET)
    effects = (
        with_overall_mean(totals)
        .selectExpr("*", f"explode(array(0, {PENALTY})) AS lam")
        .select("lam", shrunk_effect("lam"))
    )
    return centred_histogram(
        effects, "effect", report.EFFECT_HISTOGRAM_BINS, by=["lam"]
    )
