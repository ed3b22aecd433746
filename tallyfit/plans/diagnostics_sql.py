"""DuckDB reference queries for the non-approximate jobs in :mod:`tallyfit.plans.diagnostics`."""

from tallyfit.plans.inputs_sql import (
    KEYS,
    SPLIT_CTES,
    STANDARD_FIT_CTES,
    UNSEEN_KEY_COUNT,
    snap_to_zero,
    rmse,
    unpivot_keys_sql,
)

RMSE_SQL = f"""
WITH {STANDARD_FIT_CTES}
SELECT count(*) AS n_test, {rmse("mu")} AS baseline_rmse, {rmse("pred")} AS rmse
FROM fit WHERE is_test"""

RMSE_BY_GROUP_SQL = f"""
WITH {STANDARD_FIT_CTES}
SELECT key_name, key_value, count(*) AS n, {rmse("mu")} AS baseline_rmse, {rmse("pred")} AS rmse,
    CASE WHEN max({UNSEEN_KEY_COUNT}) = 0 THEN rmse END AS strict_rmse
FROM {unpivot_keys_sql("fit", ["country", "event_type", "location", "year"])}
WHERE is_test GROUP BY key_name, key_value"""

_TRAIN_COUNTS = (
    f"count(*) FILTER (WHERE NOT is_test) OVER (PARTITION BY {key})" for key in KEYS
)

RMSE_BY_SUPPORT_SQL = f"""
WITH {STANDARD_FIT_CTES}
SELECT if(rarest = 0, '0', rpad('1', length(rarest::TEXT)::INT, '0'))::BIGINT AS support,
    count(*) AS n, {rmse("mu")} AS baseline_rmse, {rmse("pred")} AS rmse
FROM (SELECT *, least({", ".join(_TRAIN_COUNTS)}) AS rarest FROM fit)
WHERE is_test GROUP BY support"""

PREDICTION_CALIBRATION_SQL = f"""
WITH {STANDARD_FIT_CTES}
SELECT floor(round(pred, 6))::INT AS band, count(*) AS n, {snap_to_zero("avg(pred)")} AS mean_pred,
    avg(fatalities) AS mean_fatalities, {snap_to_zero(rmse("pred"))} AS rmse
FROM fit WHERE is_test GROUP BY band"""

LARGEST_ERRORS_SQL = f"""
WITH {STANDARD_FIT_CTES}
SELECT country,
    (row_number() OVER (
        PARTITION BY country ORDER BY round(abs(fatalities - fit.pred), 6) DESC, row_id
    ))::INT AS rank,
    row_id, fatalities, {snap_to_zero("fit.pred")} AS pred
FROM fit WHERE is_test QUALIFY rank <= 10"""

_ERROR_FLOOR_QUERY = " UNION ALL ".join(
    f"""SELECT {n_keys} AS n_keys, count(*) AS n, count(*) FILTER (WHERE place = 1) AS n_cells,
        count(*) FILTER (WHERE size = 1) AS n_single, sum(pow(fatalities - mean, 2)) AS spread
    FROM (
        SELECT fatalities, avg(fatalities) OVER cell AS mean, count(*) OVER cell AS size,
            row_number() OVER cell AS place
        FROM split WINDOW cell AS (PARTITION BY {", ".join(["NULL", *KEYS[:n_keys]])})
    )"""
    for n_keys in range(len(KEYS) + 1)
)

ERROR_FLOOR_SQL = f"""
WITH {SPLIT_CTES}
SELECT * EXCLUDE (spread), {snap_to_zero("sqrt(spread / nullif(n, 0))")} AS floor_rmse,
    {snap_to_zero("sqrt(spread / nullif(n - n_cells, 0))")} AS noise_sd
FROM ({_ERROR_FLOOR_QUERY})"""
