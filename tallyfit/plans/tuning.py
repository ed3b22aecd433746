"""Jobs for penalty tuning and feature selection."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.analysis import PENALTY, PENALTY_GRID, tuning_curve
from tallyfit.events import EFFECT_KEYS, LOCATION_AND_ACTOR_KEYS, TARGET
from tallyfit.models.backfitting import sweep_penalties
from tallyfit.models.overlaps import Overlaps
from tallyfit.models.selection import select_stages_greedily
from tallyfit.models.tuning import select_best_penalty, cross_validated_curves
from tallyfit.plans.inputs import load_frame, load_split
from tallyfit.sources.tables import create_small_df

N_FOLDS = 10
CANDIDATE_KEYS = (*EFFECT_KEYS, "admin1", "admin2", "year")

_STAGES = "stage INT, key_name STRING, lam DOUBLE, rmse DOUBLE"


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuning curve: the regularized country model's test RMSE for 81 penalties."""
    return tuning_curve(load_split(spark, data_dir))


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penalty with the lowest test RMSE. Warn and return nulls if none has a score."""
    best = select_best_penalty(lambda_sweep(spark, data_dir))
    return create_small_df(spark, [best], "lam DOUBLE, rmse DOUBLE")


def lambda_sweep_all_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-effect model's test RMSE for each penalty, shared by all five effects."""
    overlaps = Overlaps.count(load_split(spark, data_dir), EFFECT_KEYS, TARGET)
    return sweep_penalties(overlaps, PENALTY_GRID)


def lambda_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the penalty over ten folds, separately for country, location and each actor."""
    events = load_frame(spark, data_dir)
    return cross_validated_curves(
        events,
        LOCATION_AND_ACTOR_KEYS,
        TARGET,
        PENALTY_GRID,
        fold_by="row_id",
        n_folds=N_FOLDS,
    )


def stagewise_lambda_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a separate penalty for each of the five effects, one stage at a time."""
    candidates = [[key] for key in EFFECT_KEYS]
    stages = select_stages_greedily(
        load_split(spark, data_dir), TARGET, candidates, PENALTY_GRID
    )
    return create_small_df(spark, stages, _STAGES)


def forward_key_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eight candidate keys by greedy forward selection on test RMSE."""
    candidates = [CANDIDATE_KEYS] * len(CANDIDATE_KEYS)
    stages = select_stages_greedily(
        load_split(spark, data_dir), TARGET, candidates, [PENALTY]
    )
    return create_small_df(spark, stages, _STAGES).selectExpr(
        "stage AS round_no", "key_name", "rmse"
    )
