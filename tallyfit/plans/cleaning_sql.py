"""DuckDB reference queries for the jobs in :mod:`tallyfit.plans.cleaning`."""

from tallyfit.plans.inputs_sql import (
    WHITESPACE_CHARS,
    CLEAN_EVENT_TYPE,
    IS_COMPLETE,
    KEYS,
    SPLIT_CTES,
    MODEL_COLUMN_LIST,
    unpivot_keys_sql,
)

_UNSIGNED_DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
_DECIMAL_PATTERN = f"[+-]?{_UNSIGNED_DECIMAL_PATTERN}([eE][+-]?[0-9]+)?"


def parse_coordinate_sql(expr: str, pattern: str = _UNSIGNED_DECIMAL_PATTERN) -> str:
    """Build SQL that casts ``expr`` to DOUBLE, or yields NULL unless it fully matches ``pattern``."""
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def parse_signed_coordinate_sql(expr: str) -> str:
    """Build SQL like :func:`parse_coordinate_sql`, allowing one leading minus sign."""
    return parse_coordinate_sql(expr, f"-?{_UNSIGNED_DECIMAL_PATTERN}")


def _apply_rules_sql(column: str) -> str:
    return f"""list_reduce(
        list_prepend([trim({column}, {WHITESPACE_CHARS})], (
            SELECT list([find_text, replace_text] ORDER BY rule_no) FROM label_rules
            WHERE column_name = '{column}' AND find_text <> '' AND replace_text IS NOT NULL
        )),
        lambda text, rule: [replace(text[1], rule[1], rule[2])]
    )[1] AS {column}"""


NULL_UNLESS_MATCH_SQL = """
SELECT row_id,
    CASE WHEN regexp_full_match(latitude, '[0-9.]+') THEN latitude END AS latitude,
    CASE WHEN regexp_full_match(longitude, '[0-9.]+') THEN longitude END AS longitude
FROM conflict_events"""

PARSE_DOUBLE_SQL = f"""
SELECT row_id,
    {parse_coordinate_sql(f"trim(latitude, {WHITESPACE_CHARS})", _DECIMAL_PATTERN)} AS latitude,
    {parse_coordinate_sql(f"trim(longitude, {WHITESPACE_CHARS})", _DECIMAL_PATTERN)} AS longitude
FROM conflict_events"""

CLEAN_COORDINATES_SQL = f"""
SELECT row_id,
    {parse_coordinate_sql("e.latitude")} AS latitude,
    {parse_coordinate_sql("e.longitude")} AS longitude,
    {parse_coordinate_sql("e.latitude", f"-?{_UNSIGNED_DECIMAL_PATTERN}")} AS signed_latitude,
    {parse_coordinate_sql("e.longitude", f"-?{_UNSIGNED_DECIMAL_PATTERN}")} AS signed_longitude
FROM conflict_events AS e"""

COORDINATE_LOSS_SQL = f"""
SELECT country, count(*) AS n,
    count(*) FILTER (WHERE regexp_full_match(place, '{_UNSIGNED_DECIMAL_PATTERN};{_UNSIGNED_DECIMAL_PATTERN}')) AS kept,
    count(*) FILTER (WHERE regexp_full_match(place, '-?{_UNSIGNED_DECIMAL_PATTERN};-?{_UNSIGNED_DECIMAL_PATTERN}')) - kept
        AS lost_to_sign,
    n - kept - lost_to_sign AS unusable
FROM (SELECT country, latitude || ';' || longitude AS place FROM conflict_events)
GROUP BY country"""

TRIM_WHITESPACE_SQL = f"""
SELECT row_id, trim(event_type, {WHITESPACE_CHARS}) AS event_type FROM conflict_events"""

NORMALIZE_LABELS_SQL = f"""
SELECT row_id, cleaned AS event_type, cleaned IS DISTINCT FROM entered AS changed
FROM (SELECT row_id, event_type AS entered, {CLEAN_EVENT_TYPE} AS cleaned FROM conflict_events)"""

NORMALIZE_BY_RULES_SQL = (
    f"SELECT row_id, {', '.join(map(_apply_rules_sql, KEYS))} FROM conflict_events"
)

LABEL_VARIANTS_SQL = f"""
WITH respelled AS ({NORMALIZE_BY_RULES_SQL})
SELECT key_name, key_value, count(*) AS n,
    first(key_value) OVER alike AS usual_value, first(n) OVER alike AS usual_n
FROM {unpivot_keys_sql("respelled", KEYS)} GROUP BY key_name, key_value
WINDOW alike AS (
    PARTITION BY key_name, lower(translate(key_value, {WHITESPACE_CHARS} || chr(160), ''))
    ORDER BY n DESC, key_value
)
QUALIFY key_value <> usual_value"""

DATE_PROBLEMS_SQL = """
SELECT row_id, event_date, year,
    CASE
        WHEN NOT regexp_full_match(event_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            OR event_date LIKE '%/0000' THEN 'malformed'
        WHEN try_strptime(event_date, '%d/%m/%Y') IS NULL THEN 'no_such_day'
        WHEN try_cast(event_date[7:] AS INT) <> year THEN 'other_year'
    END AS problem
FROM conflict_events WHERE event_date IS NOT NULL AND problem IS NOT NULL"""

SELECT_COLUMNS_SQL = f"SELECT row_id, {MODEL_COLUMN_LIST} FROM conflict_events"

DROP_INCOMPLETE_SQL = f"{SELECT_COLUMNS_SQL} WHERE {IS_COMPLETE}"

FILTER_OUTLIERS_SQL = f"{SELECT_COLUMNS_SQL} WHERE fatalities < 40"

MODEL_FRAME_SQL = f"WITH {SPLIT_CTES} SELECT row_id, {MODEL_COLUMN_LIST} FROM split"

_NULL_COLUMN_NAMES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in MODEL_COLUMN_LIST.split(", ")
)

REJECTED_EVENTS_SQL = f"""
SELECT row_id, if({IS_COMPLETE}, 'outlier', 'incomplete') AS reason,
    concat_ws(',', {_NULL_COLUMN_NAMES}) AS missing_columns, fatalities
FROM conflict_events WHERE NOT ({IS_COMPLETE}) OR fatalities >= 40"""

CLEANING_FUNNEL_SQL = f"""
SELECT {CLEAN_EVENT_TYPE} AS event_type,
    count(*) AS n_raw,
    count(*) FILTER (WHERE whole) AS n_complete,
    count(*) FILTER (WHERE whole AND fatalities < 40) AS n_kept,
    coalesce(sum(fatalities), 0)::BIGINT AS deaths_raw,
    coalesce(sum(fatalities) FILTER (WHERE whole), 0)::BIGINT AS deaths_complete,
    coalesce(sum(fatalities) FILTER (WHERE whole AND fatalities < 40), 0)::BIGINT AS deaths_kept
FROM (SELECT *, {IS_COMPLETE} AS whole FROM conflict_events)
GROUP BY 1"""
