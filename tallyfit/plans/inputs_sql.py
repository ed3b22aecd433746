"""Shared DuckDB SQL fragments for the datasets in :mod:`tallyfit.plans.inputs` and the models.

The fragments are SQL expressions and lists of CTEs. They favour simplicity over scalability (for
example, one window per effect) to stay as independent of the Spark implementation as possible.
"""

from collections.abc import Sequence

KEYS = ("country", "event_type", "location", "actor1", "actor2")
MODEL_COLUMN_LIST = "actor1, actor2, admin1, admin2, country, event_date, event_type, fatalities, location, year"
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in MODEL_COLUMN_LIST.split(", ")
)
WHITESPACE_CHARS = "' ' || chr(9) || chr(13) || chr(10)"
CLEAN_EVENT_TYPE = f"""
    trim(event_type, {WHITESPACE_CHARS})
        .replace('Strategic development', 'Strategic Development')
        .replace('Violence against civilians', 'Violence Against Civilians')
        .replace('Battle-no change of territory', 'Battle-No change of territory')
        .replace('Remote violence', 'Remote Violence')"""
IS_TEST = "row_id IN (SELECT row_id FROM holdout_rows)"

SPLIT_CTES = f"""
complete AS (
    SELECT * REPLACE ({CLEAN_EVENT_TYPE} AS event_type), {IS_TEST} AS is_test
    FROM (SELECT row_id, {MODEL_COLUMN_LIST} FROM conflict_events WHERE {IS_COMPLETE})
),
split AS (FROM complete WHERE fatalities < 40),
train AS (FROM split WHERE NOT is_test)"""

GRID_CTE = "grid AS (SELECT (step / 4)::DOUBLE AS lam FROM range(81) AS steps(step))"


def snap_to_zero(expr: str) -> str:
    """Return SQL that replaces ``expr`` with 0 when its absolute value is below 1e-9."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def rmse(prediction: str, condition: str = "is_test", over: str = "") -> str:
    """Return SQL for the RMSE of rows matching ``condition``; null if any has no prediction."""
    agg_clause = f"FILTER (WHERE {condition}) {over}"
    return f"""CASE WHEN count({prediction}) {agg_clause} = count(*) {agg_clause}
        THEN sqrt(avg(pow(fatalities - ({prediction}), 2)) {agg_clause}) END"""


def unpivot_keys_sql(source: str, keys: Sequence[str]) -> str:
    """Build a subquery that unpivots ``keys`` of ``source`` into ``key_name`` and ``key_value``."""
    selects = (
        f"SELECT '{key}' AS key_name, {key}::VARCHAR AS key_value, * FROM {source}"
        for key in keys
    )
    return f"({' UNION ALL '.join(selects)})"


def fitted(
    cte_name: str,
    source: str = "split",
    keys: Sequence[str] = KEYS,
    penalty: str = "16",
    *,
    per: str = "NULL",
    classic: bool = False,
    slip: str = "false",
) -> str:
    """Build a CTE that adds ``mu``, ``<key>_effect``, ``pred_<n>`` and ``pred`` to ``source``.

    ``pred_<n>`` uses the first n effects. ``penalty`` may refer to the key's name as ``$key``, and
    ``per`` lists grouping columns, with one model fitted per group. Under the ``classic`` protocol,
    effects after the first are fitted on the test set and nulls propagate; otherwise an unseen key
    value contributes 0.
    """
    query = f"""
        SELECT *, avg(fatalities) FILTER (WHERE NOT is_test) OVER (PARTITION BY {per}) AS mu,
            mu AS pred_0
        FROM {source}"""
    for step, key in enumerate(keys):
        window = f"""FILTER (WHERE {"" if classic and step else "NOT"} is_test)
            OVER (PARTITION BY {per}, {key})"""
        residual = f"fatalities - pred_{step}"
        if key == "actor1" and "location" in keys[:step]:
            residual += f" + CASE WHEN {slip} THEN 2 * location_effect ELSE 0 END"
        key_penalty = penalty.replace("$key", f"'{key}'")
        term = (
            f"{key}_effect"
            if classic
            else f"coalesce({key}_effect, 0 * ({key_penalty}))"
        )
        query = f"""
        SELECT *,
            CASE WHEN count({residual}) {window} = count(*) {window}
                THEN sum({residual}) {window} / (count(*) {window} + ({key_penalty}))
            END AS {key}_effect,
            pred_{step} + {term} AS pred_{step + 1}
        FROM ({query})"""
    return f"{cte_name} AS (SELECT *, pred_{len(keys)} AS pred FROM ({query}))"


STANDARD_FIT_CTES = f"{SPLIT_CTES}, {fitted('fit')}"
UNSEEN_KEY_COUNT = " + ".join(f"({key}_effect IS NULL)::INT" for key in KEYS)


def tuning_ctes(classic: bool = True) -> str:
    """Build the ``curve`` and single-row ``best`` CTEs that tune the regularized country model."""
    return f"""{GRID_CTE},
{fitted("swept", "split, grid", ["country"], "lam", per="lam", classic=classic)},
curve AS (SELECT lam, {rmse("pred")} AS rmse FROM grid LEFT JOIN swept USING (lam) GROUP BY lam),
best AS (
    SELECT min(lam) AS lam, arg_min(rmse, lam) AS rmse
    FROM curve WHERE rmse <= (SELECT min(rmse) * (1 + 1e-13) FROM curve)
)"""


def drawn(source: str, hash_key: str, tiebreakers: str, per: str = "NULL") -> str:
    """Build the ``breaks`` and ``split`` CTEs for a stratified train/test split.

    ``split`` adds ``stratum`` to ``source`` and sets ``is_test`` for 10% of each, rounded up.
    """
    return f"""
breaks AS (
    SELECT DISTINCT unnest(quantile_cont(fatalities::DOUBLE, [0, 0.25, 0.5, 0.75, 1])) AS edge
    FROM frame
),
split AS (
    SELECT *,
        row_number() OVER (PARTITION BY {per}, stratum ORDER BY md5({hash_key}), {tiebreakers})
            <= (count(*) OVER (PARTITION BY {per}, stratum) + 9) // 10 AS is_test
    FROM (
        SELECT *, (
            SELECT count(*) FROM breaks
            WHERE edge < fatalities AND edge > (SELECT min(edge) FROM breaks)
        )::INT AS stratum
        FROM {source}
    )
)"""


def scored(source: str) -> str:
    """Build the ``scored`` CTE: ``source`` with effects and ``pred`` from ``STANDARD_FIT_CTES``."""
    effect_joins = " ".join(f"""LEFT JOIN (
            SELECT {key}, min({key}_effect) AS {key}_effect FROM fit WHERE NOT is_test GROUP BY ALL
        ) USING ({key})""" for key in KEYS)
    terms = " + ".join(f"coalesce({key}_effect, 0)" for key in KEYS)
    return f"""
scored AS (
    SELECT *, (SELECT min(mu) FROM fit) + {terms} AS pred
    FROM (SELECT * REPLACE ({CLEAN_EVENT_TYPE} AS event_type) FROM {source}) {effect_joins}
)"""
