"""Summary metrics and chart data for the written report."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.analysis import (
    PLAIN,
    REGULARIZED,
    SEED,
    ModelComparison,
    compare_models,
    split_train_test,
    materialize_split,
)
from tallyfit.concurrency import run_concurrently
from tallyfit.events import (
    EFFECT_KEYS,
    MODEL_COLUMNS,
    OUTLIER_LIMIT,
    LOCATION_AND_ACTOR_KEYS,
    TARGET,
)
from tallyfit.functions.metrics import denoised
from tallyfit.functions.sql_text import count_where, literal
from tallyfit.operators.histograms import centred_histogram, auto_histogram
from tallyfit.operators.ordering import with_rank
from tallyfit.operators.profiling import totals_by_key
from tallyfit.sources.store import Store
from tallyfit.sources.tables import create_small_df
from tallyfit.sources.workspace import checkpoint, spool

log = logging.getLogger(__name__)

# Bin counts for the histograms of each key's group means and of the country effects.
MEAN_HISTOGRAM_BINS: Mapping[str, Sequence[int]] = {
    "location": (10, 30),
    "actor1": (30,),
    "actor2": (30,),
}
EFFECT_HISTOGRAM_BINS = 10


def fatality_histograms(complete_records: DataFrame) -> DataFrame:
    """Bin fatalities per complete event, as ``series`` ``before`` and ``after`` outlier removal."""
    series_expr = (
        f"IF({TARGET} < {OUTLIER_LIMIT}, array('before', 'after'), array('before'))"
    )
    fatalities = complete_records.selectExpr(
        f"explode({series_expr}) AS series", TARGET
    )
    return auto_histogram(fatalities, TARGET, by=["series"])


def mean_histograms(totals: DataFrame) -> DataFrame:
    """Build histograms of group means per ``key_name`` and ``bins`` from totals by key."""
    when_clauses = " ".join(
        f"WHEN '{key}' THEN {literal(list(bins))}"
        for key, bins in MEAN_HISTOGRAM_BINS.items()
    )
    means = totals.selectExpr(
        "key_name",
        f"explode(CASE key_name {when_clauses} END) AS bins",
        "total / n AS mean",
    )
    return centred_histogram(means, "mean", "bins", by=["key_name", "bins"])


def write_report(complete_records: DataFrame, store: Store, seed: int = SEED) -> None:
    """Compute the full report from complete CSV records and commit its tables atomically.

    The tables are ``figures``, ``leaderboard``, ``tuning_curve``, ``country_ranking``,
    ``fatality_histograms``, ``mean_histograms`` and ``effect_histograms``.
    """
    complete_records, metrics = spool(complete_records, n="count(*)")
    if not metrics["n"]:
        log.warning(
            "No record has all of %s: check the files' headers.",
            ", ".join(MODEL_COLUMNS),
        )
    split = materialize_split(split_train_test(complete_records, seed))
    totals, n_distinct = checkpoint(
        totals_by_key(split.filter("NOT is_test"), [TARGET, *EFFECT_KEYS], TARGET),
        **{key: count_where(f"key_name = '{key}'") for key in LOCATION_AND_ACTOR_KEYS},
    )
    country_counts = totals.filter("key_name = 'country'").selectExpr(
        "key_value AS country", "n"
    )
    tables = run_concurrently(
        store.spark,
        {
            "comparison": lambda: compare_models(split),
            "country_ranking": lambda: with_rank(
                country_counts, [F.desc("n"), "country"]
            ),
            "fatality_histograms": lambda: fatality_histograms(complete_records),
            "mean_histograms": lambda: mean_histograms(totals),
        },
    )
    comparison = tables.pop("comparison")
    tables |= run_concurrently(
        store.spark,
        {
            "leaderboard": lambda: checkpoint(comparison.leaderboard).rows,
            "effect_histograms": lambda: _effect_histograms(comparison),
        },
    )
    tables["tuning_curve"] = comparison.curve
    tables["figures"] = _summary_metrics(
        totals, n_distinct, comparison, tables["leaderboard"]
    )
    store.save(tables)


def _effect_histograms(comparison: ModelComparison) -> DataFrame:
    unregularized, regularized = (
        comparison.fit.model(family)
        .effects["country"]
        .rows.select(F.lit(family).alias("family"), denoised("effect"))
        for family in (PLAIN, REGULARIZED)
    )
    return centred_histogram(
        unregularized.union(regularized), "effect", EFFECT_HISTOGRAM_BINS, ["family"]
    )


def _summary_metrics(
    totals: DataFrame,
    n_distinct: Mapping[str, int],
    comparison: ModelComparison,
    leaderboard: DataFrame,
) -> DataFrame:
    model = comparison.fit.model(PLAIN)
    scalar_metrics = [
        ("shape", "rows", model.n_train),
        ("shape", "columns", len(MODEL_COLUMNS)),
        ("mean", TARGET, model.mu),
        *(("distinct", key, count) for key, count in n_distinct.items()),
        ("lambda", "best", comparison.lam),
    ]
    counts = totals.filter(f"key_name IN ('{TARGET}', 'event_type', 'country')")
    event_types = totals.filter("key_name = 'event_type'")
    return (
        create_small_df(
            totals.sparkSession,
            scalar_metrics,
            "section STRING, item STRING, figure DOUBLE",
        )
        .union(counts.selectExpr("key_name || '_count'", "key_value", "double(n)"))
        .union(event_types.selectExpr("'event_type_mean'", "key_value", "total / n"))
        .union(leaderboard.selectExpr("'rmse'", "method", "rmse"))
    )
