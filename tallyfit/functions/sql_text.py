"""Helpers for building expressions as SQL strings.

Every ``Column`` operation is a call into the JVM. Expressions with hundreds of terms, such as one
per penalty and stage, are therefore built as strings and passed in a single call.
"""

import math
from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal: float to double, tuple to struct, list to array."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
            )
        case str():
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
            )
            return f"'{escaped}'"
        case tuple():
            return f"struct({', '.join(map(literal, value))})"
        case list():
            return array_sql(map(literal, value))
    raise TypeError(f"no SQL literal for {value!r}")


def double_or_nan(value: float | None) -> str:
    """Format a number as a SQL double; ``None`` becomes NaN so sums and means do not skip it."""
    return literal(math.nan if value is None else float(value))


def count_where(condition: str) -> str:
    """Build SQL that counts the rows matching ``condition``.

    Spark's ``count_if`` aliases its condition, and planning time doubles with each such alias
    that also appears in a filter. This form is safe to use dozens of times in one query.
    """
    return f"count(IF({condition}, 1, NULL))"


def array_sql(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a SQL struct from a mapping of field names to expressions."""
    return f"struct({', '.join(f'{sql} AS {quoted(name)}' for name, sql in fields.items())})"


def inline_rows_sql(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator with one row per mapping; expressions may be aggregates."""
    return f"inline({array_sql(map(struct_of, rows))})"
