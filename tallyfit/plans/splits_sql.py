"""DuckDB reference queries for the jobs in :mod:`tallyfit.plans.splits`."""

from tallyfit.plans.cleaning_sql import MODEL_FRAME_SQL
from tallyfit.plans.inputs_sql import KEYS, SPLIT_CTES, drawn, unpivot_keys_sql

_SAMPLE_CTES = (
    f"""frame AS ({MODEL_FRAME_SQL}), {drawn("frame", "'1:' || row_id", "row_id")}"""
)

QUANTILE_STRATA_SQL = f"""
WITH {_SAMPLE_CTES},
intervals AS (
    SELECT (row_number() OVER upwards - 1)::INT AS stratum,
        edge AS lo, lead(edge) OVER upwards AS hi
    FROM breaks WINDOW upwards AS (ORDER BY edge)
)
SELECT stratum, lo, coalesce(hi, lo) AS hi, count(row_id) AS n
FROM intervals LEFT JOIN split USING (stratum)
WHERE intervals.hi IS NOT NULL OR stratum = 0
GROUP BY ALL"""

STRATIFIED_SAMPLE_SQL = (
    f"WITH {_SAMPLE_CTES} SELECT row_id, stratum, fatalities FROM split WHERE is_test"
)

TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_CTES} FROM split"

SPLIT_BALANCE_SQL = f"""
WITH {SPLIT_CTES}
SELECT key_name, key_value,
    count(*) FILTER (WHERE NOT is_test) AS n_train,
    count(*) FILTER (WHERE is_test) AS n_test,
    n_train / (SELECT nullif(count(*), 0) FROM train) AS train_share,
    n_test / (SELECT nullif(count(*), 0) FROM split WHERE is_test) AS test_share
FROM {unpivot_keys_sql("split", ["fatalities", "country", "event_type", "year"])}
GROUP BY key_name, key_value"""

UNSEEN_KEYS_SQL = f"""
WITH {SPLIT_CTES}
SELECT key_name, key_value, count(*) AS n_test FROM {unpivot_keys_sql("split", KEYS)}
GROUP BY ALL HAVING bool_and(is_test)"""
