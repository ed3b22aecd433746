"""Expanding-window backtesting: train on past periods and evaluate on the next one."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from tallyfit.functions.sql_text import quoted
from tallyfit.models.fitting import SCORES_SCHEMA
from tallyfit.models.scoring import score_models
from tallyfit.models.spec import ModelSpec
from tallyfit.sources.tables import create_small_df

MODELS_AT_ONCE = 32


def backtest(rows: DataFrame, spec: ModelSpec, target: str, period: str) -> DataFrame:
    """Evaluate the model on each period after the first, training on all earlier periods.

    ``period`` must name an integer column. Models are fit in batches of up to ``MODELS_AT_ONCE``.
    """
    column = quoted(period)
    periods_df = (
        rows.filter(f"{column} IS NOT NULL").select(period).distinct().orderBy(period)
    )
    scores = [create_small_df(rows.sparkSession, [], f"model INT, {SCORES_SCHEMA}")]
    remaining_df = periods_df
    while batch := [row[0] for row in remaining_df.take(MODELS_AT_ONCE + 1)][1:]:
        specs = {
            cutoff: replace(
                spec, train=f"{column} < {cutoff}", test=f"{column} = {cutoff}"
            )
            for cutoff in batch
        }
        scores.append(
            score_models(
                rows.filter(f"{column} <= {batch[-1]}"), specs, target, [period]
            )
        )
        if len(batch) < MODELS_AT_ONCE:
            break
        remaining_df = periods_df.filter(f"{column} >= {batch[-1]}").orderBy(period)
    return reduce(DataFrame.unionByName, scores).withColumnRenamed("model", period)
