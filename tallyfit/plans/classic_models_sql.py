"""DuckDB reference queries for the jobs in :mod:`tallyfit.plans.classic_models`."""

from tallyfit.plans.inputs_sql import (
    KEYS,
    SPLIT_CTES,
    snap_to_zero,
    fitted,
    rmse,
    tuning_ctes,
)

REGULARIZED_KEYS = ("country", "location", "actor1", "actor2")
COUNTRY_PENALTY = "if($key = 'country', lam, 0)"


def plain_fit_ctes(classic: bool = True) -> str:
    """Build the CTEs for ``plain``: the train/test split with five unregularized effects."""
    return fitted("plain", penalty="0", classic=classic)


def regularized_fit_ctes(classic: bool = True) -> str:
    """Build the CTEs for ``regularized``: the split with the tuned ``lam`` and four effects."""
    source = "split, (SELECT lam FROM best)"
    fit_ctes = fitted(
        "regularized",
        source,
        REGULARIZED_KEYS,
        COUNTRY_PENALTY,
        classic=classic,
        slip=str(classic),
    )
    return f"{tuning_ctes(classic)}, {fit_ctes}"


def _prediction_columns(key: str, n_stages: int) -> str:
    return f"""row_id, fatalities, {snap_to_zero(f"{key}_effect")} AS effect,
    {snap_to_zero(f"pred_{n_stages}")} AS pred,
    {snap_to_zero(rmse(f"pred_{n_stages}", over="OVER ()"))} AS rmse"""


def _plain(key: str) -> str:
    columns = _prediction_columns(key, KEYS.index(key) + 1)
    return f"WITH {SPLIT_CTES}, {plain_fit_ctes()} SELECT {columns} FROM plain WHERE is_test"


def _regularized_query(key: str) -> str:
    columns = _prediction_columns(key, REGULARIZED_KEYS.index(key) + 1)
    return f"WITH {SPLIT_CTES}, {regularized_fit_ctes()} SELECT {columns}, lam FROM regularized WHERE is_test"


MODEL_BASELINE_SQL = f"""
WITH {SPLIT_CTES}
SELECT row_id, fatalities, pred, {rmse("pred", over="OVER ()")} AS rmse
FROM split, (SELECT avg(fatalities) AS pred FROM train) WHERE is_test"""

MODEL_COUNTRY_SQL = _plain("country")
MODEL_EVENT_SQL = _plain("event_type")
MODEL_LOCATION_SQL = _plain("location")
MODEL_ACTOR1_SQL = _plain("actor1")
MODEL_ACTOR2_SQL = _plain("actor2")
MODEL_REG_COUNTRY_SQL = _regularized_query("country")
MODEL_REG_LOCATION_SQL = _regularized_query("location")
MODEL_REG_ACTOR1_SQL = _regularized_query("actor1")
MODEL_REG_ACTOR2_SQL = _regularized_query("actor2")
