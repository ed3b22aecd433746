"""Helpers for comparing results."""

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tallyfit.sources.tables import SCHEMAS


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def run_sql_as_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Return the result of :func:`run_sql` as a pandas DataFrame."""
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats to about nine digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return type(got) is type(wanted) and got == wanted
