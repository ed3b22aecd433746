"""DuckDB reference queries for the jobs in :mod:`tallyfit.plans.profiles`."""

from tallyfit.events import CSV_COLUMNS
from tallyfit.plans.inputs_sql import SPLIT_CTES, snap_to_zero, unpivot_keys_sql

_PLACES_AND_ACTORS = ("country", "location", "actor1", "actor2")
_RAW_COLUMNS = [name for name in CSV_COLUMNS if name not in ("id", "desk")]

_AUTO_BIN_LAYOUT = """
    nullif(high - low, 0) / ceil(1 + log2(n_values)) AS cell,
    pow(10, floor(log10(cell))) AS base,
    round(cell / base, 12) AS ratio,
    base * CASE WHEN ratio <= 1.4 THEN 1 WHEN ratio <= 2.8 THEN 2 WHEN ratio <= 7 THEN 5 ELSE 10 END
        AS width,
    floor(low / width + 1e-7) * width AS origin"""


def _centred_bin_layout(n_bins: str) -> str:
    return f"""nullif(high - low, 0) / ({n_bins} - 1) AS width,
    width / 2 + floor((low - width / 2) / width + 1e-7) * width AS origin"""


def _histogram_sql(by: str, bin_layout: str) -> str:
    """Build SQL for a histogram of ``points.x``, comparing each value with every bin's edges."""
    same_series = " AND ".join(
        f"points.{name} = edges.{name}" for name in by.split(", ")
    )
    return f"""
layouts AS (
    SELECT *, {bin_layout}
    FROM (SELECT {by}, min(x) AS low, max(x) AS high, count(*) AS n_values FROM points GROUP BY ALL)
),
edges AS (
    SELECT {by}, bin, coalesce(origin + bin * width, low) AS lo,
        coalesce(origin + (bin + 1) * width, low) AS hi, coalesce(1e-7 * width, 0) AS slack
    FROM layouts, range(200) AS numbers(bin)
    WHERE bin = 0 OR high > lo + slack
)
SELECT {by}, bin, lo, hi, (
    SELECT count(*) FROM points
    WHERE {same_series} AND (x > lo + slack OR bin = 0) AND x <= hi + slack
) AS n
FROM edges"""


TABLE_SHAPE_SQL = (
    f"WITH {SPLIT_CTES} SELECT count(*) AS n_rows, 10 AS n_columns FROM train"
)

GLOBAL_MEAN_SQL = f"WITH {SPLIT_CTES} SELECT avg(fatalities) AS mu FROM train"

DISTINCT_COUNTS_SQL = f"""
WITH {SPLIT_CTES}
SELECT key_name, count(DISTINCT key_value) AS n_distinct
FROM unnest({list(_PLACES_AND_ACTORS)}) AS names(key_name)
LEFT JOIN {unpivot_keys_sql("train", _PLACES_AND_ACTORS)} USING (key_name)
GROUP BY ALL"""

TRAIN_PROFILE_SQL = f"""
WITH {SPLIT_CTES}
SELECT count(*) AS n_rows, 10 AS n_columns, avg(fatalities) AS mu,
    count(DISTINCT country) AS n_countries, count(DISTINCT location) AS n_locations,
    count(DISTINCT actor1) AS n_actor1, count(DISTINCT actor2) AS n_actor2
FROM train"""

COLUMN_PROFILE_SQL = f"""
WITH counts AS (
    SELECT key_name, key_value, count(*) AS n FROM {unpivot_keys_sql("conflict_events", _RAW_COLUMNS)}
    GROUP BY ALL
)
SELECT key_name AS column_name,
    coalesce(max(n) FILTER (WHERE key_value IS NULL), 0) AS n_null,
    count(n) AS n_distinct,
    first(key_value ORDER BY n DESC, key_value) FILTER (WHERE key_value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (WHERE key_value IS NOT NULL), 0) AS top_n
FROM unnest({_RAW_COLUMNS}) AS names(key_name) LEFT JOIN counts USING (key_name)
GROUP BY ALL"""

FREQUENCY_TABLE_SQL = f"""
WITH {SPLIT_CTES}
SELECT series, key_value,
    (row_number() OVER (PARTITION BY series ORDER BY size, key_value))::INT AS position,
    count(*) AS n
FROM (
    SELECT 'complete_event_type' AS series, event_type AS key_value, 0 AS size FROM complete
    UNION ALL SELECT 'train_event_type', event_type, 0 FROM train
    UNION ALL SELECT 'train_fatalities', fatalities::VARCHAR, fatalities FROM train
)
GROUP BY series, key_value, size"""

GROUP_COUNT_SQL = (
    f"WITH {SPLIT_CTES} SELECT country, count(*) AS n FROM train GROUP BY country"
)

RANK_GROUPS_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY n DESC, country))::INT AS rank FROM ({GROUP_COUNT_SQL})"""

GROUP_MEAN_SQL = f"""
WITH {SPLIT_CTES}
SELECT key_name, key_value, count(*) AS n, avg(fatalities) AS mean_fatalities
FROM {unpivot_keys_sql("train", ["event_type", "location", "actor1", "actor2"])}
GROUP BY ALL"""

MIN_ROWS_GATE_SQL = f"""
WITH {SPLIT_CTES},
summary AS (SELECT event_type, avg(fatalities) AS mean_fatalities FROM train GROUP BY ALL)
FROM (VALUES (5), (100)) AS gates(min_rows), summary
WHERE (SELECT count(*) FROM summary) >= min_rows"""

DEADLIEST_GROUPS_SQL = f"""
WITH {SPLIT_CTES},
means AS (
    SELECT key_name, key_value, count(*) AS n, avg(fatalities) AS mean_fatalities,
        (sum(fatalities) + 16 * (SELECT avg(fatalities) FROM train)) / (n + 16) AS shrunk_mean
    FROM {unpivot_keys_sql("train", _PLACES_AND_ACTORS)}
    GROUP BY key_name, key_value
)
SELECT key_name,
    (row_number() OVER (PARTITION BY key_name ORDER BY round(shrunk_mean, 6) DESC, key_value))::INT
        AS rank,
    key_value, n, mean_fatalities, shrunk_mean
FROM means QUALIFY rank <= 20"""

HISTOGRAM_AUTO_SQL = f"""
WITH {SPLIT_CTES},
points AS (
    SELECT 'before' AS series, fatalities::DOUBLE AS x FROM complete
    UNION ALL SELECT 'after', fatalities FROM split
),
{_histogram_sql("series", _AUTO_BIN_LAYOUT)}"""

HISTOGRAM_BINS_SQL = f"""
WITH points AS (
    SELECT key_name, bins, mean_fatalities AS x
    FROM ({GROUP_MEAN_SQL})
    JOIN (VALUES ('location', 10), ('location', 30), ('actor1', 30), ('actor2', 30))
        AS charts(key_name, bins) USING (key_name)
),
{_histogram_sql("key_name, bins", _centred_bin_layout("bins"))}"""

EFFECT_HISTOGRAM_SQL = f"""
WITH {SPLIT_CTES},
points AS (
    SELECT lam, {snap_to_zero("sum(fatalities - mu) / (count(*) + lam)")} AS x
    FROM train, ({GLOBAL_MEAN_SQL}), (VALUES (0), (16)) AS penalties(lam)
    GROUP BY lam, country
),
{_histogram_sql("lam", _centred_bin_layout("10"))}"""
