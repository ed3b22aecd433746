"""DuckDB reference queries for the jobs in :mod:`tallyfit.plans.serving`."""

from tallyfit.plans.effects_sql import effect_tables_query
from tallyfit.plans.inputs_sql import (
    CLEAN_EVENT_TYPE,
    IS_COMPLETE,
    IS_TEST,
    SPLIT_CTES,
    STANDARD_FIT_CTES,
    MODEL_COLUMN_LIST,
    UNSEEN_KEY_COUNT,
    snap_to_zero,
    fitted,
    rmse,
    scored,
    unpivot_keys_sql,
)

LATEST_REPORTS_CTE = """
newest AS (
    FROM event_feed
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY reported_at DESC NULLS LAST, report_id DESC
    ) = 1
)"""

FIT_AND_SAVE_MODEL_SQL = f"""
WITH {STANDARD_FIT_CTES}
{effect_tables_query("NOT is_test")}
UNION ALL SELECT 0, 'mu', 'mu', avg(fatalities), count(*) FROM train"""

SCORE_PENDING_EVENTS_SQL = f"""
WITH {STANDARD_FIT_CTES}, {scored("pending_events")}
SELECT pending_id, {UNSEEN_KEY_COUNT} AS unseen, {snap_to_zero("scored.pred")} AS pred,
    CASE WHEN unseen = 0 THEN {snap_to_zero("scored.pred")} END AS strict_pred
FROM scored"""

UPSERT_EVENT_REVISIONS_SQL = f"""
WITH {LATEST_REPORTS_CTE}
SELECT row_id, {MODEL_COLUMN_LIST}, report_id,
    if(row_id IN (SELECT row_id FROM conflict_events), 'updated', 'inserted') AS outcome
FROM newest
UNION ALL
SELECT row_id, {MODEL_COLUMN_LIST}, NULL, 'kept' FROM conflict_events ANTI JOIN newest USING (row_id)"""

RETRAIN_AND_PROMOTE_SQL = f"""
WITH {STANDARD_FIT_CTES},
revised AS (
    SELECT *, {IS_TEST} AS is_test
    FROM ({UPSERT_EVENT_REVISIONS_SQL}) WHERE {IS_COMPLETE} AND fatalities < 40
),
{scored("revised")},
{fitted("refit", f"(SELECT * REPLACE ({CLEAN_EVENT_TYPE} AS event_type) FROM revised)")},
scores AS (
    SELECT 'current' AS model, count(*) AS n_train, avg(fatalities) AS mu,
        (SELECT {rmse("pred")} FROM scored) AS rmse
    FROM train
    UNION ALL
    SELECT 'candidate', count(*), avg(fatalities), (SELECT {rmse("pred")} FROM refit)
    FROM revised WHERE NOT is_test
)
SELECT model, n_train, (SELECT count(*) FROM revised WHERE is_test) AS n_test, mu, rmse,
    row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, model = 'candidate') = 1 AS in_use
FROM scores"""

REFRESH_EFFECT_TABLES_SQL = f"""
WITH {SPLIT_CTES}, overall AS (SELECT avg(fatalities) AS mu, max(year) AS latest FROM split)
SELECT key_name, key_value, count(*) AS n, count(*) FILTER (WHERE year = latest) AS n_new,
    {snap_to_zero("sum(fatalities - mu) / (n + 16)")} AS effect
FROM {unpivot_keys_sql("split", ["country", "location", "actor1", "actor2"])}, overall
GROUP BY key_name, key_value"""
