"""Forecast monthly totals a year ahead, for many series at once.

A forecast starts from the series' level (its trailing twelve-month mean) and adjusts it with three
features: the last quarter, the year before, and the same month a year earlier. Most series are too
sparse to fit their own feature weights, so the weights are pooled across all series and fitted by
backtesting from every historical month.
"""

import numpy as np
from pyspark.sql import DataFrame

from tallyfit.functions.sql_text import array_sql, literal, quoted
from tallyfit.operators.timeseries import fill_missing_months
from tallyfit.sources.workspace import checkpoint

MONTHS_PER_YEAR = 12
# Trends in conflict data rarely persist, so each learned correction is scaled by this factor.
DAMPING = 0.5

_FEATURES = ("last_quarter - level", "year_before - level", "last_year[ahead] - level")


def forecast_last_year(totals_df: DataFrame, key: str) -> DataFrame:
    """Forecast the last twelve monthly totals in ``totals_df`` using only the earlier months.

    Returns ``key``, ``month``, the actual ``total`` and the non-negative ``forecast`` for each
    series that began before the forecast period. Missing months are treated as 0.
    """
    totals_df, metrics = checkpoint(totals_df, last_month="coalesce(max(month), 0)")
    origin = metrics["last_month"] - MONTHS_PER_YEAR
    features_df = _build_horizon_features(
        fill_missing_months(totals_df, key, until=metrics["last_month"]), key
    )
    # Backtest horizons must end by the origin to avoid leaking data from the forecast period.
    weights = _fit_weights(features_df.filter(f"month <= {origin - MONTHS_PER_YEAR}"))
    corrections = (
        f"{literal(DAMPING * weight)} * ({feature})"
        for weight, feature in zip(weights, _FEATURES, strict=True)
    )
    return features_df.filter(f"month = {origin}").selectExpr(
        quoted(key),
        "month + ahead + 1 AS month",
        "outcome AS total",
        f"greatest(level + {' + '.join(corrections)}, 0) AS forecast",
    )


def _build_horizon_features(series_df: DataFrame, key: str) -> DataFrame:
    """Build point-in-time features per month, with a row for each of the next twelve outcomes."""

    def over(start: int, end: int) -> str:
        frame = f"ROWS BETWEEN {start} FOLLOWING AND {end} FOLLOWING"
        return f"OVER (PARTITION BY {quoted(key)} ORDER BY month {frame})"

    return series_df.selectExpr(
        quoted(key),
        "month",
        f"sum(total) {over(1 - MONTHS_PER_YEAR, 0)} / {MONTHS_PER_YEAR} AS level",
        f"sum(total) {over(-2, 0)} / 3 AS last_quarter",
        f"coalesce(sum(total) {over(1 - 2 * MONTHS_PER_YEAR, -MONTHS_PER_YEAR)}, 0) / {MONTHS_PER_YEAR} AS year_before",
        array_sql(
            f"lag(total, {offset}, 0) OVER (PARTITION BY {quoted(key)} ORDER BY month)"
            for offset in reversed(range(MONTHS_PER_YEAR))
        )
        + " AS last_year",
        f"collect_list(total) {over(1, MONTHS_PER_YEAR)} AS next_year",
    ).selectExpr("* EXCEPT (next_year)", "posexplode(next_year) AS (ahead, outcome)")


def _fit_weights(backtest_df: DataFrame) -> list[float]:
    """Fit feature weights by least squares, weighted by inverse level as errors grow with it."""

    def weighted_dot(left: str, right: str) -> str:
        return f"coalesce(sum(({left}) * ({right}) / (abs(level) + 1)), 0)"

    gram_matrix, rhs = backtest_df.selectExpr(
        array_sql(
            array_sql(weighted_dot(left, right) for right in _FEATURES)
            for left in _FEATURES
        ),
        array_sql(weighted_dot(feature, "outcome - level") for feature in _FEATURES),
    ).first()
    return np.linalg.lstsq(np.array(gram_matrix), np.array(rhs))[0].tolist()
