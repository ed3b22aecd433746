"""Column definitions for conflict events and the cleaning steps shared by all jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.parsing import parse_coordinate
from tallyfit.functions.text import replace_in_order, strip_whitespace
from tallyfit.operators.cleaning import (
    drop_incomplete,
    drop_outliers,
    is_complete,
    cast_integer_columns,
)

TARGET = "fatalities"
# Events with at least this many fatalities are rare and would dominate any squared-error metric.
OUTLIER_LIMIT = 40

# Source CSV columns. Those not listed as integers or coordinates are strings.
CSV_COLUMNS = (
    "id",
    "gwno",
    "event_code",
    "event_date",
    "year",
    "time_precision",
    "event_type",
    "actor1",
    "inter1",
    "actor2",
    "inter2",
    "interaction",
    "country",
    "admin1",
    "admin2",
    "location",
    "latitude",
    "longitude",
    "geo_precision",
    "reporter",
    "notes",
    "fatalities",
    "desk",
)
INTEGER_COLUMNS = (
    "fatalities",
    "geo_precision",
    "gwno",
    "inter1",
    "inter2",
    "interaction",
    "time_precision",
    "year",
)
COORDINATE_COLUMNS = ("latitude", "longitude")

# Required columns: an event is modelled only if all of them are populated.
MODEL_COLUMNS = (
    "actor1",
    "actor2",
    "admin1",
    "admin2",
    "country",
    "event_date",
    "event_type",
    "fatalities",
    "location",
    "year",
)
# Effect keys in fitting order, followed by the subset that identifies locations and actors.
EFFECT_KEYS = ("country", "event_type", "location", "actor1", "actor2")
LOCATION_AND_ACTOR_KEYS = ("country", "location", "actor1", "actor2")

# (variant, canonical) pairs for event types with inconsistent capitalization in the source.
EVENT_TYPE_SPELLINGS = (
    ("Strategic development", "Strategic Development"),
    ("Violence against civilians", "Violence Against Civilians"),
    ("Battle-no change of territory", "Battle-No change of territory"),
    ("Remote violence", "Remote Violence"),
)


def cleaned_event_type() -> Column:
    """Return ``event_type`` with whitespace trimmed and capitalization normalized."""
    return replace_in_order(strip_whitespace("event_type"), EVENT_TYPE_SPELLINGS)


def clean_event_type(events: DataFrame) -> DataFrame:
    """Replace ``event_type`` with :func:`cleaned_event_type`."""
    return events.withColumn("event_type", cleaned_event_type())


def clean_records(records: DataFrame) -> DataFrame:
    """Cast and clean the event columns present in the CSV records. No rows are dropped."""
    input_columns = set(records.columns)
    typed_df = cast_integer_columns(
        records, [name for name in INTEGER_COLUMNS if name in input_columns]
    )
    coordinate_exprs = {
        name: parse_coordinate(typed_df[name])
        for name in COORDINATE_COLUMNS
        if name in input_columns
    }
    event_type_exprs = (
        {"event_type": cleaned_event_type()} if "event_type" in input_columns else {}
    )
    return typed_df.withColumns(event_type_exprs | coordinate_exprs)


def select_complete_events(
    events: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Drop events missing a modelling value; select ``extra_columns`` and cleaned model columns."""
    complete_df = drop_incomplete(events, MODEL_COLUMNS)
    return clean_event_type(complete_df.selectExpr(*extra_columns, *MODEL_COLUMNS))


def model_frame(
    events: DataFrame, extra_columns: Sequence[str], limit: int = OUTLIER_LIMIT
) -> DataFrame:
    """Return the complete, non-outlier events used to fit and score models."""
    return drop_outliers(select_complete_events(events, extra_columns), TARGET, limit)


def rejection_reason(limit: int = OUTLIER_LIMIT) -> Column:
    """Return why :func:`model_frame` drops an event: ``incomplete``, ``outlier``; null if kept."""
    outlier_reason = F.expr(f"IF({TARGET} >= {limit}, 'outlier', NULL)")
    return F.when(is_complete(MODEL_COLUMNS), outlier_reason).otherwise("incomplete")
