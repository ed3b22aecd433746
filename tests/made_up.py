"""Small input tables covering edge cases. All events, names and malformed values are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyfit.events import CSV_COLUMNS
from tallyfit.sources.tables import SCHEMAS

Tables = dict[str, list[dict]]

_ARROW_TYPE_BY_SQL_TYPE = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}
_BASE_TIMESTAMP = datetime(2022, 1, 1, tzinfo=UTC)

_COUNTRIES = [
    *["Norland"] * 4,
    "norland",
    "C\N{LATIN SMALL LETTER O WITH CIRCUMFLEX}te Sud",
    "Co\N{COMBINING CIRCUMFLEX ACCENT}te Sud",
    "",
    "NA",
    "\N{DESERET CAPITAL LETTER LONG I}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
_EVENT_TYPES = [
    "Remote violence",
    " Remote Violence\t",
    "remote violence",
    "Strategic developments\r\n",
    "Violence against civilians",
    "Battle-no change of territory",
    "Riots\N{NO-BREAK SPACE}",
    " ",
]
_ACTORS = ["St. Army"] * 6 + [
    'Front "north", wing',
    "O'Band\\",
    "Hill Mil.",
    "mu",
    "${x} Bde",
]
_FATALITIES = [0] * 12 + [1, 1, 1, 2, 2, 3, 4, 5, 8, 13, 21, 39, 40, 700, 24000, -1, -7]
_COORDINATES = [
    "9.5",
    "38.75",
    "-1.28",
    "1.2.3",
    "5.",
    ".5",
    ".",
    "1e2",
    "7\n",
    "-",
    "٣",
    "",
]
_EDGE_CASE_DATES = [
    "31/02/2020",
    "29/02/2020",
    "1/2/2020",
    "2020-02-01",
    "01/02/2020\n",
    "01/01/0000",
]
_EDGE_CASE_INTEGERS = [
    "3.7",
    "+3",
    "007",
    "1,200",
    "99999999999",
    " 4 ",
    "NA",
    "",
    "-2147483648",
]


def odd_tables() -> Tables:
    """Build a few hundred events with nulls, duplicates, negative IDs and counts, and similar names."""
    rng = random.Random(7)
    events = [_make_event(rng) for _ in range(400)]
    events = [
        event | {"row_id": 3 * i - 150} for i, event in enumerate(events + events[:20])
    ]
    holdout_ids = [event["row_id"] for event in events[::7]]
    return {
        "conflict_events": events,
        "holdout_rows": [
            {"row_id": row_id} for row_id in [*holdout_ids, *holdout_ids[:5], 10**12]
        ],
        "event_files": _make_csv_deliveries(rng),
        "event_feed": _make_reports(rng),
        "pending_events": [_make_event(rng) | {"pending_id": i} for i in range(40)]
        + [{"pending_id": 40}, {"pending_id": 41, "country": "Newland"}],
        "label_rules": [
            dict(
                zip(
                    ("rule_no", "column_name", "find_text", "replace_text"),
                    rule,
                    strict=True,
                )
            )
            for rule in [
                (5, "actor1", "Brig.", "Brigade $1\\"),
                (-1, "actor1", "Bde", "Brig."),
                (6, "actor1", ".", ""),
                (7, "actor2", "${x}", "''"),
                (8, "country", "land", "landland"),
                (9, "country", "land", "landland"),
                (10, "location", "", "-"),
                (11, "location", "place", None),
                (12, "COUNTRY", "N", "M"),
                (13, None, None, "x"),
            ]
        ],
        "events": [
            {
                "event_id": i % 40,
                "user_id": i % 23 or None,
                "event_type": ["click", "Click", "", "view", "view", "view", None][
                    i % 7
                ],
                "value": value,
            }
            for i, value in enumerate(
                [None, float("nan"), float("inf"), -float("inf"), *[2.5] * 50]
                + [rng.expovariate(0.1) for _ in range(300)]
            )
        ],
    }


def unseen_country() -> Tables:
    """Add one test event from an unseen country to the event history and the CSV deliveries."""
    tables = odd_tables()
    unseen_event = _make_complete_event() | {"country": "Lonely", "fatalities": 0}
    tables["conflict_events"].append(unseen_event | {"row_id": 10**12})
    # The MD5 of "1:2999" begins with three zeros, so this record is assigned to the test split.
    tables["event_files"].append(
        _make_csv_delivery(99, [unseen_event | {"id": "2999"}], CSV_COLUMNS)
    )
    return tables


def no_test_rows() -> Tables:
    """Build tables with an empty holdout set."""
    return odd_tables() | {"holdout_rows": []}


def no_train_rows() -> Tables:
    """Build tables with every event held out and a single record in the CSV deliveries."""
    tables = odd_tables()
    return tables | {
        "holdout_rows": tables["conflict_events"],
        "event_files": [
            _make_csv_delivery(1, [_make_complete_event() | {"id": "1"}], CSV_COLUMNS)
        ],
    }


def constant_deaths() -> Tables:
    """Set every event's fatalities to 3 and fill the CSV deliveries with duplicates that have no ID."""
    tables = odd_tables()
    return tables | {
        "conflict_events": [
            event | {"fatalities": 3} for event in tables["conflict_events"]
        ],
        "event_files": [
            _make_csv_delivery(i, [_make_complete_event()] * 17, CSV_COLUMNS)
            for i in range(2)
        ],
    }


def no_rows() -> Tables:
    """Build an empty table for every input schema."""
    return {name: [] for name in SCHEMAS}


SCENARIOS = {
    factory.__name__: factory
    for factory in (
        odd_tables,
        unseen_country,
        no_test_rows,
        no_train_rows,
        constant_deaths,
        no_rows,
    )
}


def write_table(name: str, rows: list[dict], path: Path) -> None:
    """Write rows as a Parquet file with the schema of an input table; missing values become null."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPE_BY_SQL_TYPE[sql_type]) for column, sql_type in columns
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(tables: Tables, data_dir: Path) -> str:
    """Write input tables to ``data_dir`` and return its path."""
    for name, rows in tables.items():
        write_table(name, rows, data_dir / f"{name}.parquet")
    return str(data_dir)


def _make_event(rng: random.Random, null_share: float = 0.02) -> dict:
    year = rng.choice([2017, 2018, 2019, 2020, 2021])
    event_date = f"{rng.randint(1, 4):02}/{rng.randint(1, 12):02}/{year}"
    event = {
        "gwno": rng.randint(1, 3),
        "event_date": (
            rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.05 else event_date
        ),
        "year": year,
        "event_type": rng.choice(_EVENT_TYPES),
        "actor1": rng.choice(_ACTORS),
        "inter1": rng.randint(1, 3),
        "actor2": rng.choice([*_ACTORS, f"band {rng.randint(1, 60)}"]),
        "inter2": rng.randint(0, 2),
        "country": rng.choice(_COUNTRIES),
        "admin1": rng.choice(["upper", "lower"]),
        "admin2": rng.choice(["east", "west", "two\nlines"]),
        "location": f"place {int(rng.paretovariate(0.6))}",
        "latitude": rng.choice(_COORDINATES),
        "longitude": rng.choice(_COORDINATES),
        "notes": rng.choice(
            ["", 'said "no",\r\nthen left', "path\\", "na", "NULL", '"', "\n\n"]
        ),
        "fatalities": rng.choice(_FATALITIES),
    }
    return {
        name: None if rng.random() < null_share else value
        for name, value in event.items()
    }


def _make_complete_event() -> dict:
    valid_fields = {"country": "Norland", "event_type": "Riots", "fatalities": 3}
    return _make_event(random.Random(1), null_share=0) | valid_fields


def _make_csv_delivery(
    file_id: int, records: list[dict], columns, ragged: bool = False, **csv_options
) -> dict:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **csv_options)
    writer.writerow(name.upper() for name in columns)
    for i, record in enumerate(records):
        fields = [record.get(name) for name in columns]
        if ragged and i % 10 == 0:
            writer.writerows([fields[: i // 10 + 1], [], [*fields, "surplus", ""]])
        else:
            writer.writerow(fields)
    return {
        "file_id": file_id,
        "file_name": f"export {file_id % 2}.csv",
        "received_at": _BASE_TIMESTAMP,
        "csv_text": buffer.getvalue(),
    }


def _make_csv_deliveries(rng: random.Random) -> list[dict]:
    records = [
        _make_event(rng) | {"id": str(i) if i % 20 else None} for i in range(300)
    ]
    for record in records[::9]:
        record[rng.choice(["fatalities", "year", "gwno"])] = rng.choice(
            _EDGE_CASE_INTEGERS
        )
    drifted_columns = [name for name in CSV_COLUMNS if name not in ("gwno", "desk")] + [
        "unlisted"
    ]
    files = [
        _make_csv_delivery(1, records[:100], CSV_COLUMNS, ragged=True),
        _make_csv_delivery(
            2, records[100:200], sorted(CSV_COLUMNS), quoting=csv.QUOTE_ALL
        ),
        _make_csv_delivery(
            -3, records[200:], drifted_columns, ragged=True, lineterminator="\n"
        ),
        _make_csv_delivery(4, records[100:200], CSV_COLUMNS),
        _make_csv_delivery(5, [], CSV_COLUMNS),
    ]
    files[1]["csv_text"] = files[1]["csv_text"].removesuffix("\r\n")
    return files


def _make_reports(rng: random.Random) -> list[dict]:
    reports = []
    for i in range(200):
        reported_at = _BASE_TIMESTAMP + timedelta(
            hours=12 * rng.randint(0, 40), microseconds=-(i % 2)
        )
        delay = timedelta(
            hours=rng.choice([-1, 0, 5, 168, 168, 900]), microseconds=i % 3 // 2
        )
        reports.append(
            _make_event(rng)
            | {
                "report_id": i - 20,
                "row_id": 0 if i % 3 == 0 else rng.randint(-150, 150),
                "reported_at": None if i % 11 == 0 else reported_at,
                "received_at": reported_at + delay,
            }
        )
    reports += rng.sample(reports, 30)
    rng.shuffle(reports)
    return reports


def make_csv_with_stray_quote(n_records: int) -> str:
    """Build a CSV of complete events over 100 bytes with multiline notes, except one with a stray quote."""
    header = "ACTOR1,ACTOR2,ADMIN1,ADMIN2,COUNTRY,EVENT_DATE,EVENT_TYPE,LOCATION,YEAR,FATALITIES"
    notes = [
        'a 5" gun' if i == 3 else f'"one\ntwo {"." * 70}"' for i in range(n_records)
    ]
    records = (
        f"p,x,r,d,A,{i},Riots,a,2001,{i % 9},{note}\n" for i, note in enumerate(notes)
    )
    return f"{header},NOTES\n{''.join(records)}"
