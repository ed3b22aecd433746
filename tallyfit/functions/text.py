"""Cleaning functions for string columns. All of them preserve nulls."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"


def strip_whitespace(text: Column | str, chars: str = WHITESPACE) -> Column:
    """Strip ``chars`` from both ends. Spark's default ``trim`` would leave tabs and newlines."""
    return F.btrim(text, F.lit(chars))


def replace_in_order(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, case-sensitive replacements in order, each to the previous result."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def null_unless_match(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern`` (trailing newline included), else null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)
