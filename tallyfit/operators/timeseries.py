"""Time series aggregations over events.

Window functions run over daily or monthly totals rather than raw events, so window size is bounded
by the date range, regardless of how many events a country or place has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import quoted
from tallyfit.operators.lookup import LookupTable
from tallyfit.operators.profiling import group_totals
from tallyfit.sources.workspace import spool


def monthly_totals(df: DataFrame, key: str, date_col: str, target: str) -> DataFrame:
    """Return ``n`` and ``total`` per ``key`` and ``month``, a sequential month index."""
    month_expr = (
        f"year({quoted(date_col)}) * 12 + month({quoted(date_col)}) - 1 AS month"
    )
    return group_totals(
        df.selectExpr(quoted(key), quoted(target), month_expr), [key, "month"], target
    )


def month_start() -> Column:
    """Convert the ``month`` index from :func:`monthly_totals` to the first day of that month."""
    return F.expr("make_date(int(month div 12), month % 12 + 1, 1) AS month_start")


def fill_missing_months(
    totals: DataFrame, key: str, until: int | None = None
) -> DataFrame:
    """Fill gaps in each key's months with zero rows, extending through month ``until`` if given."""
    next_month = f"lead(month) OVER (PARTITION BY {quoted(key)} ORDER BY month)"
    end_month = "month" if until is None else f"greatest(month, {until})"
    return (
        totals.selectExpr(
            "*", f"coalesce({next_month} - 1, {end_month}) - month AS n_quiet"
        )
        .selectExpr("*", "explode(sequence(0, n_quiet)) AS ahead")
        .selectExpr(
            quoted(key),
            "month + ahead AS month",
            "IF(ahead = 0, n, 0) AS n",
            "IF(ahead = 0, total, 0) AS total",
        )
    )


def trailing_mean(key: str, months: int) -> Column:
    """Return the mean target per event over the current and previous ``months - 1`` months."""
    window = (
        f"OVER (PARTITION BY {quoted(key)} ORDER BY month RANGE {months - 1} PRECEDING)"
    )
    return F.expr(f"try_divide(sum(total) {window}, sum(n) {window})")


def with_recent_history(
    df: DataFrame, keys: Sequence[str], date_col: str, target: str, lookback_days: int
) -> DataFrame:
    """Add lookback features from earlier rows with the same ``keys``, excluding the current day.

    Replaces ``date_col`` with ``n_recent`` and ``recent_mean``, both over the previous
    ``lookback_days`` days, and ``days_since_last``.
    """
    df = spool(df.withColumn("_day", F.unix_date(date_col)).drop(date_col)).rows
    window_spec = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY _day"

    def build_rolling_sum(column: str) -> str:
        """Subtract two cumulative sums, since Spark would recompute a sliding frame for each row."""
        frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND"
        return " - ".join(
            f"coalesce(sum({column}) OVER ({window_spec} {frame} {offset} PRECEDING), 0)"
            for offset in (1, lookback_days + 1)
        )

    history = group_totals(df, [*keys, "_day"], target).selectExpr(
        *map(quoted, keys),
        "_day",
        f"{build_rolling_sum('n')} AS n_recent",
        f"try_divide({build_rolling_sum('total')}, {build_rolling_sum('n')}) AS recent_mean",
        f"_day - lag(_day) OVER ({window_spec}) AS days_since_last",
    )
    return LookupTable.measure(history, *keys, "_day").attach(df).drop("_day")
