"""Greedy forward selection of an additive model's keys and penalties by test RMSE."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import literal
from tallyfit.models.training_rows import store_residuals
from tallyfit.models.tuning import holdout_moments, penalty_curve
from tallyfit.operators.lookup import LookupTable
from tallyfit.sources.workspace import RollingSpool

# Scores are compared at this precision. Ties are broken by key name, then by smallest penalty.
SCORE_DECIMALS = 9


class SelectedStage(NamedTuple):
    """A stage's 1-based index, key and penalty, and the model's test RMSE after that stage."""

    stage: int
    key_name: str
    lam: float
    rmse: float | None


def select_stages_greedily(
    split_df: DataFrame,
    target: str,
    candidates: Sequence[Sequence[str]],
    grid: Sequence[float],
) -> list[SelectedStage]:
    """Select the best-scoring unused key and penalty for each list in ``candidates``.

    Effects are fitted on the training rows and frozen once selected; unseen values contribute 0.
    Each stage scans the data once, regardless of how many keys and penalties it evaluates.
    """
    all_keys = dict.fromkeys(key for keys in candidates for key in keys)
    spooler = RollingSpool()
    residuals_df = store_residuals(split_df, all_keys, target, spooler)
    selected: list[SelectedStage] = []
    for stage, candidate_keys in enumerate(candidates, start=1):
        keys = [
            key
            for key in candidate_keys
            if all(key != prev.key_name for prev in selected)
        ]
        moments = LookupTable.measure(
            holdout_moments(residuals_df, keys, "residual"), "key_name", "key_value"
        )
        curve_df = penalty_curve(moments.rows, keys, grid)
        best = curve_df.orderBy(
            F.round("rmse", SCORE_DECIMALS), "key_name", "lam"
        ).first()
        selected.append(SelectedStage(stage, best.key_name, best.lam, best.rmse))
        if stage < len(candidates):
            residuals_df = _subtract_effect(
                residuals_df, moments, selected[-1], spooler
            )
    return selected


def _subtract_effect(
    df: DataFrame, moments: LookupTable, stage: SelectedStage, spooler: RollingSpool
) -> DataFrame:
    effects_df = moments.rows.filter(
        f"key_name = {literal(stage.key_name)} AND n_fit > 0"
    ).selectExpr(
        "key_value", f"fit_mean * n_fit / (n_fit + {literal(stage.lam)}) AS _effect"
    )
    lookup = LookupTable(effects_df, ("key_value",), moments.size_bytes)
    if not lookup.broadcastable:
        # The size bound covers all candidates; the selected key alone may still be broadcastable.
        lookup = LookupTable.measure(effects_df, "key_value")
    joined_df = lookup.keyed_by(stage.key_name).attach(df)
    df = joined_df.selectExpr(
        "* EXCEPT (residual, _effect)", "residual - coalesce(_effect, 0) AS residual"
    )
    return df if lookup.broadcastable else spooler.spool(df).rows
