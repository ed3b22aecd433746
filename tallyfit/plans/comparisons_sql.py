"""DuckDB reference queries for the jobs in :mod:`tallyfit.plans.comparisons`."""

from tallyfit.plans.classic_models_sql import plain_fit_ctes, regularized_fit_ctes
from tallyfit.plans.inputs_sql import SPLIT_CTES, drawn, fitted, rmse, unpivot_keys_sql
from tallyfit.plans.loading_sql import CSV_SPLIT_CTES

# (method, fit table, number of effects) for each leaderboard step.
_STEPS = (
    ("model_baseline", "plain", 0),
    ("model_country", "plain", 1),
    ("model_event", "plain", 2),
    ("model_location", "plain", 3),
    ("model_actor1", "plain", 4),
    ("model_actor2", "plain", 5),
    ("model_reg_country", "regularized", 1),
    ("model_reg_location", "regularized", 2),
    ("model_reg_actor1", "regularized", 3),
    ("model_reg_actor2", "regularized", 4),
)


def _leaderboard_ctes(classic: bool = True) -> str:
    scores_query = " UNION ALL ".join(
        f"""SELECT {step} AS step, '{method}' AS method,
            {"NULL::DOUBLE" if table == "plain" else "(SELECT lam FROM best)"} AS lam,
            {rmse(f"pred_{n_effects}", "NOT is_test")} AS train_rmse,
            {rmse(f"pred_{n_effects}")} AS test_rmse
        FROM {table}"""
        for step, (method, table, n_effects) in enumerate(_STEPS, start=1)
    )
    return f"{plain_fit_ctes(classic)}, {regularized_fit_ctes(classic)}, board AS ({scores_query})"


MODEL_LEADERBOARD_SQL = f"""
WITH {CSV_SPLIT_CTES}, {_leaderboard_ctes()} SELECT step, method, lam, test_rmse AS rmse FROM board"""

ANALYSIS_REPORT_SQL = f"""
WITH {CSV_SPLIT_CTES}, {_leaderboard_ctes()}, train AS (FROM split WHERE NOT is_test)
SELECT 'shape' AS section, 'rows' AS item, count(*)::DOUBLE AS figure FROM train
UNION ALL SELECT 'shape', 'columns', 10
UNION ALL SELECT 'mean', 'fatalities', avg(fatalities) FROM train
UNION ALL SELECT 'distinct', 'country', count(DISTINCT country) FROM train
UNION ALL SELECT 'distinct', 'location', count(DISTINCT location) FROM train
UNION ALL SELECT 'distinct', 'actor1', count(DISTINCT actor1) FROM train
UNION ALL SELECT 'distinct', 'actor2', count(DISTINCT actor2) FROM train
UNION ALL SELECT key_name || '_count', key_value, count(*)
    FROM {unpivot_keys_sql("train", ["fatalities", "event_type", "country"])} GROUP BY ALL
UNION ALL SELECT 'event_type_mean', event_type, avg(fatalities) FROM train GROUP BY event_type
UNION ALL SELECT 'rmse', method, test_rmse FROM board
UNION ALL SELECT 'lambda', 'best', lam FROM best"""

ANALYSIS_RESUME_SQL = (
    f"SELECT *, if(step <= 6, 1, 2) AS run_no FROM ({MODEL_LEADERBOARD_SQL})"
)

APPEND_RESULTS_SQL = f"""
WITH {SPLIT_CTES}, {_leaderboard_ctes()} SELECT step, method, test_rmse AS rmse FROM board WHERE step <= 6"""

RESULTS_LOG_SQL = f"""
WITH {SPLIT_CTES}, {_leaderboard_ctes()}
SELECT step::BIGINT AS entry_no, if(step <= 6, 1, 2) AS run_no, method, lam, test_rmse AS rmse
FROM board
UNION ALL SELECT 11, 3, method, lam, test_rmse FROM board WHERE step = 1"""

TUNE_AND_REFIT_SQL = f"""
WITH {SPLIT_CTES}, {_leaderboard_ctes()} SELECT step, method, lam, test_rmse AS rmse FROM board WHERE step >= 7"""

LEADERBOARD_TRAIN_ONLY_SQL = (
    f"WITH {SPLIT_CTES}, {_leaderboard_ctes(classic=False)} FROM board"
)

_CONTINUOUS_STEPS = " UNION ALL ".join(
    f"""SELECT {n_stages + 1} AS step, '{key_name}' AS key_name,
        (SELECT count(*) FROM events) - count(*) AS n_dropped,
        count(*) FILTER (WHERE NOT is_test) AS n_train, count(*) FILTER (WHERE is_test) AS n_test,
        {rmse(f"pred_{n_stages}")} AS rmse
    FROM fit""" for n_stages, key_name in enumerate(["mu", "event_type", "user_id"])
)

CONTINUOUS_TARGET_ANALYSIS_SQL = f"""
WITH frame AS (
    SELECT event_id, user_id, event_type, value AS fatalities
    FROM events WHERE isfinite(value) AND user_id IS NOT NULL AND event_type IS NOT NULL
),
{drawn("frame", "'1:' || event_id", "event_id, fatalities, user_id, event_type")},
{fitted("fit", keys=["event_type", "user_id"])}
{_CONTINUOUS_STEPS}"""
