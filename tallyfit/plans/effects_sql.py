"""DuckDB reference queries for the jobs in :mod:`tallyfit.plans.effects`."""

from tallyfit.plans.inputs_sql import (
    KEYS,
    SPLIT_CTES,
    STANDARD_FIT_CTES,
    snap_to_zero,
    fitted,
)


def effect_tables_query(later_stage_filter: str) -> str:
    """Build a query that extracts the effect tables from ``fit``.

    The first stage uses training rows; the others use rows matching ``later_stage_filter``.
    """
    return " UNION ALL ".join(
        f"""SELECT {stage} AS stage, '{key}' AS key_name, {key} AS key_value,
            {snap_to_zero(f"min({key}_effect)")} AS effect, count(*) AS n
        FROM fit WHERE {"NOT is_test" if stage == 1 else later_stage_filter} GROUP BY {key}"""
        for stage, key in enumerate(KEYS, start=1)
    )


GROUP_EFFECT_SQL = f"""
WITH {SPLIT_CTES}, {fitted("fit", penalty="0", classic=True)}
{effect_tables_query("is_test")}"""

SHRUNK_EFFECT_SQL = f"""
WITH {SPLIT_CTES}
SELECT country, count(*) AS n,
    {snap_to_zero("sum(fatalities - mu) / (n + 16)")} AS effect,
    {snap_to_zero("avg(fatalities - mu)")} AS plain_effect
FROM train, (SELECT avg(fatalities) AS mu FROM train)
GROUP BY country"""

LOOKUP_JOIN_SQL = f"""
SELECT pending_id, country, plain_effect AS effect, n
FROM pending_events LEFT JOIN ({SHRUNK_EFFECT_SQL}) USING (country)"""

CHAINED_LOOKUP_JOIN_SQL = f"""
WITH {SPLIT_CTES}, {fitted("fit", penalty="0")}
SELECT row_id,
    {", ".join(f"{snap_to_zero(f'{key}_effect')} AS {key}_effect" for key in KEYS)},
    {snap_to_zero(" + ".join(["mu", *(f"fit.{key}_effect" for key in KEYS)]))} AS pred
FROM fit WHERE is_test"""

DERIVE_PREDICTION_SQL = f"""
WITH {STANDARD_FIT_CTES}
SELECT row_id, mu,
    {", ".join(f"{snap_to_zero(f'coalesce({key}_effect, 0)')} AS {key}_effect" for key in KEYS)},
    {snap_to_zero("pred")} AS pred
FROM fit WHERE is_test"""

EXTRACT_COLUMN_SQL = f"""
WITH {STANDARD_FIT_CTES} SELECT row_id, fatalities, {snap_to_zero("pred")} AS pred FROM fit WHERE is_test"""

RESIDUAL_MATH_SQL = f"""
WITH {STANDARD_FIT_CTES}
SELECT row_id, is_test, fatalities, {snap_to_zero("fit.pred")} AS pred,
    {snap_to_zero("fatalities - fit.pred")} AS residual,
    {snap_to_zero("pow(fatalities - fit.pred, 2)")} AS squared_error
FROM fit"""
