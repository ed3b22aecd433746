"""Bootstrap confidence intervals for the RMSE of existing predictions."""

import math
from collections.abc import Mapping
from itertools import accumulate, count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import literal, quoted, inline_rows_sql


def rmse_intervals(
    df: DataFrame,
    target: str,
    predictions: Mapping[str, str],
    id_column: str,
    n_resamples: int = 400,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Return ``method``, ``n``, the exact ``rmse``, ``lo`` and ``hi`` per named SQL prediction.

    Uses the Poisson bootstrap. A row's weight is derived from a hash of its id and the resample
    number, so resampling with replacement takes one scan, shuffles one row per task and resample,
    and is deterministic across task retries. All methods are scored on the same resamples.
    """
    squared_error_exprs = [
        f"pow({quoted(target)} - ({sql}), 2) AS error_{i}"
        for i, sql in enumerate(predictions.values())
    ]
    rmse_exprs = [
        F.expr(f"sqrt(try_divide(sum(draws * error_{i}), sum(draws))) AS rmse_{i}")
        for i in range(len(predictions))
    ]
    # Resample 0 is the original data.
    per_resample = (
        df.selectExpr(
            f"xxhash64({quoted(id_column)}) AS row_hash", *squared_error_exprs
        )
        .selectExpr("*", f"explode(sequence(0, {n_resamples})) AS resample")
        .selectExpr("*", "xxhash64(row_hash, resample) / pow(2, 64) + 0.5D AS uniform")
        .selectExpr(
            "*", f"IF(resample = 0, 1, {_uniform_to_poisson('uniform')}) AS draws"
        )
        .groupBy("resample")
        .agg(F.expr("count(*) AS n"), *rmse_exprs)
    )
    tail_prob = (1 - confidence_level) / 2
    summaries = (
        {
            "method": literal(method),
            "n": "coalesce(max(n), 0)",
            "rmse": f"max(IF(resample = 0, rmse_{i}, NULL))",
            "lo": f"percentile(IF(resample > 0, rmse_{i}, NULL), {literal(tail_prob)})",
            "hi": f"percentile(IF(resample > 0, rmse_{i}, NULL), {literal(1 - tail_prob)})",
        }
        for i, method in enumerate(predictions)
    )
    return per_resample.selectExpr(inline_rows_sql(summaries))


def _uniform_to_poisson(uniform: str) -> str:
    """Build SQL mapping a uniform value to a Poisson(1) count by inverse CDF, to double precision."""
    pmf = (math.exp(-1) / math.factorial(k) for k in count())
    cdf = list(accumulate(takewhile(lambda p: 1 - p < 1, pmf)))
    cases = (
        f"WHEN {uniform} < {literal(bound)} THEN {n}" for n, bound in enumerate(cdf)
    )
    return f"CASE {' '.join(cases)} ELSE {len(cdf)} END"
