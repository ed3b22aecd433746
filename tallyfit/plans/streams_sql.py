"""DuckDB reference queries for the final output of the jobs in :mod:`tallyfit.plans.streams`."""

from tallyfit.plans.inputs_sql import (
    CLEAN_EVENT_TYPE,
    IS_COMPLETE,
    STANDARD_FIT_CTES,
    MODEL_COLUMN_LIST,
    snap_to_zero,
    rmse,
    scored,
)
from tallyfit.plans.loading_sql import RECORDS_CTES
from tallyfit.plans.serving_sql import LATEST_REPORTS_CTE

_KEPT = f"{IS_COMPLETE} AND fatalities < 40"
_SCORED_REPORTS = (
    f"{STANDARD_FIT_CTES}, {scored('(SELECT DISTINCT * FROM event_feed)')}"
)

STREAM_CSV_INGEST_SQL = f"""
WITH {RECORDS_CTES}
SELECT file_id, count(n_fields) AS n_records,
    count(n_fields) FILTER (WHERE NOT ({IS_COMPLETE})) AS n_incomplete,
    count(n_fields) FILTER (WHERE {IS_COMPLETE} AND fatalities >= 40) AS n_outliers,
    count(n_fields) FILTER (WHERE {_KEPT}) AS n_kept,
    coalesce(sum(fatalities) FILTER (WHERE {_KEPT}), 0)::BIGINT AS deaths
FROM event_files LEFT JOIN cleaned USING (file_id) GROUP BY file_id"""

STREAM_CLEAN_REPORTS_SQL = f"""
SELECT * REPLACE ({CLEAN_EVENT_TYPE} AS event_type)
FROM (SELECT DISTINCT report_id, row_id, {MODEL_COLUMN_LIST} FROM event_feed WHERE {_KEPT})"""

STREAM_COUNTRY_EFFECTS_SQL = f"""
WITH {LATEST_REPORTS_CTE}, kept AS (SELECT *, avg(fatalities) OVER () AS mu FROM newest WHERE {_KEPT})
SELECT country, count(*) AS n, mu, {snap_to_zero("sum(fatalities - mu) / (n + 16)")} AS effect
FROM kept GROUP BY country, mu"""

STREAM_SCORE_REPORTS_SQL = f"""
WITH {_SCORED_REPORTS}
SELECT report_id, row_id, {snap_to_zero("scored.pred")} AS pred,
    {snap_to_zero("fatalities - scored.pred")} AS residual
FROM scored"""

STREAM_WEEKLY_RMSE_SQL = f"""
WITH {_SCORED_REPORTS}
SELECT date_trunc('week', make_timestamp(epoch_us(reported_at)))::DATE AS week_start, country,
    count(*) AS n, {snap_to_zero(rmse("pred", "true"))} AS rmse,
    {snap_to_zero("avg(fatalities - pred)")} AS bias
FROM scored
WHERE {_KEPT} AND epoch_us(received_at) - epoch_us(reported_at) <= 168 * 3600e6
GROUP BY week_start, country"""
