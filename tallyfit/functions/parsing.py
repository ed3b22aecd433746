"""Strict string parsers. Malformed input becomes null and never fails a job or drops a row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfit.functions.text import null_unless_match

# Accepted formats for integers, decimals, unsigned and signed coordinates, and dates.
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[ \t\r\n]*[+-]?[0-9.]+(?:[eE][+-]?[0-9]+)?[ \t\r\n]*"
UNSIGNED_COORDINATE_PATTERN = "[0-9.]+"
SIGNED_COORDINATE_PATTERN = "-?[0-9.]+"
DAY_MONTH_YEAR_PATTERN = "([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; ``3.0`` and ``1e2`` return null."""
    return null_unless_match(text, INTEGER_PATTERN).try_cast("int")


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double; ``1.2.3``, ``.``, ``5d`` and ``NaN`` return null."""
    return null_unless_match(text, DECIMAL_PATTERN).try_cast("double")


def parse_coordinate(
    text: Column, pattern: str = UNSIGNED_COORDINATE_PATTERN
) -> Column:
    """Parse degrees matching ``pattern``. The default rejects negative (south and west) values."""
    return null_unless_match(text, pattern).try_cast("double")


def parse_day(text: Column) -> Column:
    """Parse a strict ``dd/mm/yyyy`` date; invalid calendar dates return null.

    Casting from ISO format keeps the result independent of the session time zone and the legacy
    time parser policy.
    """
    date_text = null_unless_match(text, DAY_MONTH_YEAR_PATTERN)
    return F.regexp_replace(date_text, DAY_MONTH_YEAR_PATTERN, "$3-$2-$1").try_cast(
        "date"
    )
