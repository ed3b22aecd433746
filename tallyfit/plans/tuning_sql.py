"""DuckDB reference queries for the jobs in :mod:`tallyfit.plans.tuning`."""

from collections.abc import Sequence

from tallyfit.plans.inputs_sql import (
    GRID_CTE,
    KEYS,
    SPLIT_CTES,
    fitted,
    rmse,
    unpivot_keys_sql,
    tuning_ctes,
)

_CROSS_VALIDATION_KEYS = ["country", "location", "actor1", "actor2"]


def _greedy_selection_ctes(candidates: Sequence[Sequence[str]], grid_cte: str) -> str:
    """Build the CTEs for ``chosen``. Each stage scores every candidate and selects the best."""
    ctes = [
        SPLIT_CTES,
        grid_cte,
        "rows_0 AS (SELECT *, (SELECT avg(fatalities) FROM train) AS pred FROM split)",
        "chosen_0 AS (SELECT 0 AS stage, '' AS key_name, 0 AS lam, 0 AS rmse WHERE false)",
    ]
    for prev_stage, keys in enumerate(candidates):
        stage = prev_stage + 1
        ctes.append(f"""
tried_{stage} AS MATERIALIZED (
    SELECT * REPLACE (pred + coalesce(
        sum(fatalities - pred) FILTER (WHERE NOT is_test) OVER value
            / (count(*) FILTER (WHERE NOT is_test) OVER value + lam),
        0
    ) AS pred)
    FROM {unpivot_keys_sql(f"rows_{prev_stage}", keys)}, grid
    WINDOW value AS (PARTITION BY key_name, key_value, lam)
),
chosen_{stage} AS MATERIALIZED (
    FROM chosen_{prev_stage}
    UNION ALL (
        SELECT {stage}, key_name, lam, {rmse("pred")} AS score
        FROM unnest({list(keys)}) AS names(key_name) CROSS JOIN grid
        LEFT JOIN tried_{stage} USING (key_name, lam)
        WHERE key_name NOT IN (SELECT key_name FROM chosen_{prev_stage})
        GROUP BY key_name, lam ORDER BY round(score, 9), key_name, lam LIMIT 1
    )
),
rows_{stage} AS MATERIALIZED (
    SELECT * EXCLUDE (key_name, key_value, lam) FROM tried_{stage}
    SEMI JOIN (FROM chosen_{stage} WHERE stage = {stage}) USING (key_name, lam)
)""")
    return f"{', '.join(ctes)}, chosen AS (FROM chosen_{len(candidates)})"


LAMBDA_SWEEP_SQL = f"WITH {SPLIT_CTES}, {tuning_ctes()} FROM curve"

BEST_LAMBDA_SQL = f"WITH {SPLIT_CTES}, {tuning_ctes()} FROM best"

LAMBDA_SWEEP_ALL_EFFECTS_SQL = f"""
WITH {SPLIT_CTES}, {GRID_CTE}, {fitted("fit", "split, grid", penalty="lam", per="lam")}
SELECT lam, {rmse("pred")} AS rmse FROM grid LEFT JOIN fit USING (lam) GROUP BY lam"""

LAMBDA_CROSS_VALIDATION_SQL = f"""
WITH {SPLIT_CTES}, {GRID_CTE},
folded AS (SELECT *, (row_id % 10 + 10) % 10 AS fold FROM {unpivot_keys_sql("split", _CROSS_VALIDATION_KEYS)}),
others AS (
    SELECT key_name, fatalities, avg(fatalities) OVER all_values AS mu,
        count(*) OVER same_value AS n, sum(fatalities) OVER same_value AS total
    FROM folded
    WINDOW all_values AS (
        PARTITION BY key_name ORDER BY fold
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ), same_value AS (
        PARTITION BY key_name, key_value ORDER BY fold
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
)
SELECT key_name, lam, {rmse("mu + coalesce((total - n * mu) / (n + lam), 0)", "true")} AS rmse
FROM unnest({_CROSS_VALIDATION_KEYS}) AS names(key_name) CROSS JOIN grid LEFT JOIN others USING (key_name)
GROUP BY key_name, lam"""

STAGEWISE_LAMBDA_TUNING_SQL = (
    f"WITH {_greedy_selection_ctes([[key] for key in KEYS], GRID_CTE)} FROM chosen"
)

FORWARD_KEY_SELECTION_SQL = f"""
WITH {_greedy_selection_ctes([[*KEYS, "admin1", "admin2", "year"]] * 8, "grid AS (SELECT 16 AS lam)")}
SELECT stage AS round_no, key_name, rmse FROM chosen"""
