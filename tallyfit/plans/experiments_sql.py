"""DuckDB reference queries for the jobs in :mod:`tallyfit.plans.experiments`."""

from tallyfit.plans.classic_models_sql import COUNTRY_PENALTY, REGULARIZED_KEYS
from tallyfit.plans.cleaning_sql import MODEL_FRAME_SQL
from tallyfit.plans.inputs_sql import (
    CLEAN_EVENT_TYPE,
    IS_TEST,
    KEYS,
    SPLIT_CTES,
    snap_to_zero,
    drawn,
    fitted,
    rmse,
)

REPEATED_HOLDOUTS_SQL = f"""
WITH frame AS ({MODEL_FRAME_SQL}), seeds AS (SELECT unnest([1, 2, 3, 4, 5]) AS seed),
{drawn("frame, seeds", "seed || ':' || row_id", "row_id", per="seed")},
{fitted("fit", per="seed")}
SELECT seed, count(*) FILTER (WHERE is_test) AS n_test, min(fit.mu) AS mu,
    {rmse("fit.mu")} AS baseline_rmse, {rmse("pred")} AS rmse
FROM seeds LEFT JOIN fit USING (seed) GROUP BY seed"""

_ABLATIONS = " UNION ALL ".join(
    f"""(WITH {fitted("fit", keys=[key for key in KEYS if key != excluded_key])}
    SELECT '{excluded_key}' AS left_out, {rmse("pred")} AS rmse FROM fit)"""
    for excluded_key in ("none", *KEYS)
)

KEY_ABLATION_SQL = f"""
WITH {SPLIT_CTES}, scores AS ({_ABLATIONS})
SELECT *, rmse / (SELECT nullif(rmse, 0) FROM scores WHERE left_out = 'none') AS ratio
FROM scores"""

SIGN_SLIP_COMPARISON_SQL = f"""
WITH {SPLIT_CTES},
variants AS (FROM unnest([0, 16]) AS penalties(lam), unnest([true, false]) AS slips(slip)),
{fitted("fit", "split, variants", REGULARIZED_KEYS, COUNTRY_PENALTY,
        per="lam, slip", classic=True, slip="slip")}
SELECT lam, slip, {rmse("pred_3")} AS rmse_actor1, {rmse("pred_4")} AS rmse_actor2
FROM variants LEFT JOIN fit USING (lam, slip) GROUP BY lam, slip"""

OUTLIER_LIMIT_SWEEP_SQL = f"""
WITH {SPLIT_CTES}, cutoffs AS (SELECT unnest([10, 20, 40, 100, 1000]) AS cutoff),
{fitted("fit", "complete JOIN cutoffs ON fatalities < cutoff", ["country"], "0", per="cutoff")}
SELECT cutoff,
    count(*) FILTER (WHERE NOT is_test) AS n_train, count(*) FILTER (WHERE is_test) AS n_test,
    min(fit.mu) AS mu, {rmse("fit.mu")} AS baseline_rmse, {rmse("pred")} AS country_rmse
FROM cutoffs LEFT JOIN fit USING (cutoff) GROUP BY cutoff"""

LEARNING_CURVE_SQL = f"""
WITH {SPLIT_CTES}, shares AS (SELECT unnest([1, 2, 4, 8, 16]) / 16 AS train_share),
parts AS (
    FROM split, shares WHERE is_test OR ('0x' || md5(row_id::TEXT)[1])::INT < 16 * train_share
),
{fitted("fit", "parts", per="train_share")}
SELECT train_share, count(*) FILTER (WHERE NOT is_test) AS n_train,
    {rmse("mu")} AS baseline_rmse, {rmse("pred")} AS rmse
FROM shares LEFT JOIN fit USING (train_share) GROUP BY train_share"""

MODEL_WITH_MISSING_KEYS_SQL = f"""
WITH split AS (
    SELECT * REPLACE ({CLEAN_EVENT_TYPE} AS event_type), {IS_TEST} AS is_test
    FROM conflict_events WHERE fatalities < 40
),
{fitted("fit")}
SELECT row_id, fatalities, {" + ".join(f"({key} IS NULL)::INT" for key in KEYS)} AS n_missing,
    {snap_to_zero("pred")} AS pred
FROM fit WHERE is_test"""

PER_COUNTRY_MODELS_SQL = f"""
WITH {SPLIT_CTES}, {fitted("fit", keys=KEYS[1:], per="country")}
SELECT country,
    count(*) FILTER (WHERE NOT is_test) AS n_train, count(*) FILTER (WHERE is_test) AS n_test,
    min(fit.mu) AS mu, {snap_to_zero(rmse("fit.mu"))} AS baseline_rmse, {snap_to_zero(rmse("pred"))} AS rmse
FROM fit GROUP BY country"""


def _backfit_pass_cte(pass_no: int) -> str:
    query = f"pass_{pass_no - 1}"
    for key in KEYS:
        other_effects = " - ".join(f"{other}_effect" for other in KEYS if other != key)
        window = f"FILTER (WHERE NOT is_test) OVER (PARTITION BY {key})"
        effect = f"sum(fatalities - mu - {other_effects}) {window} / (count(*) {window} + 16)"
        query = (
            f"(SELECT * REPLACE (coalesce({effect}, 0) AS {key}_effect) FROM {query})"
        )
    return f"pass_{pass_no} AS MATERIALIZED {query}"


def _backfit_scores_query(pass_no: int) -> str:
    pred = " + ".join(["mu", *(f"{key}_effect" for key in KEYS)])
    l2_term = " + ".join(
        f"""(SELECT sum(effect * effect)
        FROM (SELECT min({key}_effect) AS effect FROM pass_{pass_no} GROUP BY {key}))"""
        for key in KEYS
    )
    return f"""
SELECT {pass_no} AS pass_no, {rmse(pred, "NOT is_test")} AS train_rmse, {rmse(pred)} AS test_rmse,
    sum(pow(fatalities - ({pred}), 2)) FILTER (WHERE NOT is_test) + 16 * ({l2_term}) AS loss
FROM pass_{pass_no}"""


BACKFIT_PASSES_SQL = f"""
WITH {SPLIT_CTES},
pass_0 AS (
    SELECT *, (SELECT avg(fatalities) FROM train) AS mu,
        {", ".join(f"0::DOUBLE AS {key}_effect" for key in KEYS)}
    FROM split
),
{", ".join(map(_backfit_pass_cte, range(1, 11)))}
{" UNION ALL ".join(map(_backfit_scores_query, range(1, 11)))}"""
