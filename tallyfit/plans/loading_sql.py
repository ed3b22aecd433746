"""DuckDB reference queries for the jobs in :mod:`tallyfit.plans.loading`."""

from tallyfit.events import COORDINATE_COLUMNS, CSV_COLUMNS, INTEGER_COLUMNS
from tallyfit.plans.cleaning_sql import parse_coordinate_sql
from tallyfit.plans.inputs_sql import (
    CLEAN_EVENT_TYPE,
    IS_COMPLETE,
    MODEL_COLUMN_LIST,
    drawn,
)

_COLUMNS = ", ".join(CSV_COLUMNS)
_FIELDS_BY_HEADER = ", ".join(
    f"nullif(nullif(fields[list_position(header, '{name.upper()}')], ''), 'NA') AS {name}"
    for name in CSV_COLUMNS
)


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INT) END"


RECORDS_CTES = rf"""
files AS (
    SELECT file_id, [
        [
            trim(
                CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END,
                ' ' || chr(9)
            )
            FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)
        ]
        FOR line IN regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')
    ] AS lines
    FROM event_files
),
records AS (
    SELECT file_id, {_FIELDS_BY_HEADER}, len(fields) AS n_fields, len(header) AS n_header_fields,
        header, fields
    FROM (SELECT file_id, lines[1] AS header, unnest(lines[2:]) AS fields FROM files)
),
typed AS (
    SELECT * REPLACE ({", ".join(f"{_parse_integer_sql(name)} AS {name}" for name in INTEGER_COLUMNS)})
    FROM records
),
cleaned AS (
    SELECT * REPLACE (
        {parse_coordinate_sql("latitude")} AS latitude,
        {parse_coordinate_sql("longitude")} AS longitude,
        {CLEAN_EVENT_TYPE} AS event_type
    )
    FROM typed
)"""

CSV_SPLIT_CTES = f"""{RECORDS_CTES},
frame AS (SELECT id, {MODEL_COLUMN_LIST} FROM cleaned WHERE {IS_COMPLETE} AND fatalities < 40),
{drawn("frame", "'1:' || coalesce(id, '')", MODEL_COLUMN_LIST)}"""

CSV_SCAN_SQL = f"WITH {RECORDS_CTES} SELECT file_id, {_COLUMNS} FROM records"

TYPED_COLUMNS_SQL = f"WITH {RECORDS_CTES} SELECT file_id, {_COLUMNS} FROM typed"

CSV_PARSE_PROBLEMS_SQL = f"""
WITH {RECORDS_CTES}
SELECT file_id, id, 'not_integer' AS problem, column_name, found
FROM (UNPIVOT records ON {", ".join(INTEGER_COLUMNS)} INTO NAME column_name VALUE found)
WHERE {_parse_integer_sql("found")} IS NULL
UNION ALL
SELECT file_id, id,
    CASE WHEN n_fields < n_header_fields THEN 'too_few_fields' ELSE 'too_many_fields' END,
    NULL, n_fields::VARCHAR
FROM records WHERE n_fields <> n_header_fields"""

INGEST_EVENTS_SQL = f"WITH {RECORDS_CTES} SELECT file_id, {_COLUMNS} FROM cleaned"

_TYPED_COLUMNS = sorted([*INTEGER_COLUMNS, *COORDINATE_COLUMNS])

IMPORT_OPEN_SCHEMA_SQL = f"""
WITH {RECORDS_CTES},
named AS (
    SELECT *,
        list_sort([
            [lower(header[place]), fields[place]]
            FOR place IN generate_series(1, len(header)) IF fields[place] NOT IN ('', 'NA')
        ]) AS present,
        [pair FOR pair IN present IF NOT list_contains({_TYPED_COLUMNS}, pair[1])] AS texts
    FROM cleaned
)
SELECT file_id, {", ".join(_TYPED_COLUMNS)},
    [pair[1] FOR pair IN texts] AS text_names,
    [if(pair[1] = 'event_type', event_type, pair[2]) FOR pair IN texts] AS text_values,
    [
        pair[1] FOR pair IN present
        IF list_contains({list(INTEGER_COLUMNS)}, pair[1]) AND {_parse_integer_sql("pair[2]")} IS NULL
    ] AS blanked
FROM named"""

PREPARE_TRAIN_TEST_SQL = f"WITH {CSV_SPLIT_CTES} FROM split"
