"""Approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import array_sql, literal, quoted, inline_rows_sql
from tallyfit.sources.tables import create_small_df

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14
# A quantile's rank error is at most 1 / RANK_ACCURACY of the row count.
RANK_ACCURACY = 10_000
# A frequent value's count error is at most 3.5 / TRACKED_VALUES of the row count.
TRACKED_VALUES = 10_000
# Top-k sketches are large, so the per-task sketches are first merged into this many groups.
MERGE_GROUPS = 512


def distinct_over_time(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Estimate the per-period and cumulative distinct counts of each key.

    The columns are ``key_name``, the period, the exact row count ``n``, ``distinct_in_period`` and
    ``distinct_so_far``. The latter merges the per-period sketches, so the input is scanned once.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    sketches = array_sql(
        f"({literal(key)} AS key_name,"
        f" hll_sketch_agg(xxhash64({quoted(key)}), {REGISTER_BITS}) AS sketch)"
        for key in keys
    )
    cumulative_sketch = (
        f"hll_union_agg(sketch) OVER (PARTITION BY key_name ORDER BY {quoted(period)})"
    )
    return (
        df.groupBy(period)
        .agg(F.expr("count(*) AS n"), F.expr(f"{sketches} AS sketches"))
        .selectExpr(quoted(period), "n", "inline(sketches)")
        .selectExpr(
            "key_name",
            quoted(period),
            "n",
            "hll_sketch_estimate(sketch) AS distinct_in_period",
            f"hll_sketch_estimate({cumulative_sketch}) AS distinct_so_far",
        )
    )


def frequent_values(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Return the values of each key whose estimated share of rows is at least ``min_share``.

    The columns are ``key_name``, ``key_value``, ``estimate`` and the exact row count ``n_total``.
    """
    top_values = commonest_values(
        df, [f"string({quoted(key)})" for key in keys], int(2 / min_share)
    )
    return (
        top_values.selectExpr("posexplode(commonest) AS (place, of_key)", "n_total")
        .selectExpr(
            f"{literal(list(keys))}[place] AS key_name",
            "inline(of_key) AS (key_value, estimate)",
            "n_total",
        )
        .filter(f"estimate >= {literal(min_share)} * n_total")
    )


def commonest_values(df: DataFrame, exprs: Sequence[str], k: int) -> DataFrame:
    """Estimate the ``k`` most frequent values of each SQL expression.

    Returns one row with the values and their counts in ``commonest`` and the row count in
    ``n_total``, or no rows if the input is empty.
    """
    max_tracked = max(TRACKED_VALUES, 10 * k)
    indices = range(len(exprs))
    sketches = (
        f"approx_top_k_accumulate({exprs[i]}, {max_tracked}) AS sketch_{i}"
        for i in indices
    )
    merged = (f"approx_top_k_combine(sketch_{i}, {max_tracked})" for i in indices)
    top_k_expr = array_sql(f"approx_top_k_estimate({sketch}, {k})" for sketch in merged)
    return (
        df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(F.expr("count(*) AS n"), *map(F.expr, sketches))
        .groupBy(F.lit(0).alias("_all"))
        .agg(F.expr(f"{top_k_expr} AS commonest"), F.expr("sum(n) AS n_total"))
        .drop("_all")
    )


def grouped_quantiles(
    df: DataFrame, column: str, percents: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return approximate quantiles of ``column``: the ``by`` columns, ``pct``, ``n`` and the value."""
    return (
        df.groupBy(*by)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"{_quantiles(quoted(column), percents)} AS points"),
        )
        .selectExpr("*", f"posexplode({literal(list(percents))}) AS (place, pct)")
        .selectExpr(*map(quoted, by), "pct", "n", f"points[place] AS {quoted(column)}")
    )


def approximate_breaks(
    df: DataFrame, column: str, percents: Sequence[int]
) -> DataFrame:
    """Return approximate quantiles of the finite values, with the exact count at or below each.

    The columns are ``pct``, ``n``, ``break_value`` and ``n_at_or_below``. The 0th and 100th
    percentiles are the exact minimum and maximum. The result is empty if no value is finite.
    """
    values = df.selectExpr(f"double({quoted(column)}) AS value")
    values = values.filter("abs(value) < double('inf')")
    min_value, max_value, quantiles = values.selectExpr(
        "min(value)", "max(value)", _quantiles("value", percents)
    ).first()
    if quantiles is None:
        schema = "pct INT, n BIGINT, break_value DOUBLE, n_at_or_below BIGINT"
        return create_small_df(df.sparkSession, [], schema)
    breaks = dict(zip(percents, quantiles, strict=True)) | {
        0: min_value,
        100: max_value,
    }
    summaries = (
        {
            "pct": str(percent),
            "n": "count(*)",
            "break_value": literal(breaks[percent]),
            "n_at_or_below": f"count_if(value <= {literal(breaks[percent])})",
        }
        for percent in percents
    )
    return values.selectExpr(inline_rows_sql(summaries))


def _quantiles(value_expr: str, percents: Sequence[int]) -> str:
    probabilities = literal([percent / 100 for percent in percents])
    return f"percentile_approx({value_expr}, {probabilities}, {RANK_ACCURACY})"
