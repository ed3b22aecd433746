"""Bin a numeric target into strata by exact quantiles. Duplicate quantiles merge strata."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import (
    array_sql,
    count_where,
    literal,
    quoted,
    inline_rows_sql,
)
from tallyfit.operators.ordering import running_total
from tallyfit.operators.profiling import group_count
from tallyfit.sources.tables import create_small_df
from tallyfit.sources.workspace import spool

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# Integers up to this magnitude have low enough cardinality to be aggregated on a single node.
SMALL_COUNT_LIMIT = 1000


def quantile_breaks(
    df: DataFrame, target: str, probabilities: Sequence[float] = QUARTILES
) -> list[float]:
    """Return the distinct exact quantiles of ``target``, or an empty list if it has no values.

    Quantiles are linearly interpolated from cumulative value counts, because Spark's
    ``percentile`` would collect every distinct value in one task.
    """
    return _breaks_from_counts(_value_counts(df, target), probabilities)


def stratum_of(target: str, breaks: Sequence[float]) -> Column:
    """Return the 0-based index of the right-closed interval of ``breaks`` containing ``target``."""
    indicators = (
        f"IF({quoted(target)} > {literal(edge)}, 1, 0)" for edge in breaks[1:]
    )
    return F.expr(" + ".join(indicators) or "0")


def quantile_strata(df: DataFrame, target: str) -> DataFrame:
    """Return one row per quartile bin of ``target``: ``stratum, lo, hi, n``."""
    counts = _value_counts(df, target)
    breaks = _breaks_from_counts(counts, QUARTILES)
    if not breaks:
        return create_small_df(
            df.sparkSession, [], "stratum INT, lo DOUBLE, hi DOUBLE, n BIGINT"
        )
    intervals = list(pairwise(breaks)) or [(breaks[0], breaks[0])]
    strata = (
        {
            "stratum": str(i),
            "lo": literal(lo),
            "hi": literal(hi),
            "n": f"sum(IF(no = {i}, n, 0))",
        }
        for i, (lo, hi) in enumerate(intervals)
    )
    return counts.withColumn("no", stratum_of("value", breaks)).selectExpr(
        inline_rows_sql(strata)
    )


def store_with_strata(df: DataFrame, target: str) -> DataFrame:
    """Materialize ``df`` and add ``stratum``, the quartile bin of ``target``.

    If all target values are small integers, the quartiles are computed during the write.
    """
    value = f"double({quoted(target)})"
    is_small_int = f"abs({value}) <= {SMALL_COUNT_LIMIT} AND {value} = rint({value})"
    materialized_df, metrics = spool(
        df,
        quartiles=f"percentile(IF({is_small_int}, {value}, NULL), {literal(list(QUARTILES))})",
        n_others=count_where(f"NOT ({is_small_int})"),
    )
    breaks = (
        quantile_breaks(materialized_df, target)
        if metrics["n_others"]
        else metrics["quartiles"] or []
    )
    return materialized_df.withColumn(
        "stratum", stratum_of(target, sorted(set(breaks)))
    )


def _value_counts(df: DataFrame, target: str) -> DataFrame:
    values = df.selectExpr(f"double({quoted(target)}) AS value").filter(
        "value IS NOT NULL"
    )
    return running_total(group_count(values, "value"), ["value"], weight="n")


def _breaks_from_counts(
    counts: DataFrame, probabilities: Sequence[float]
) -> list[float]:
    def build_quantile_expr(probability: float) -> str:
        position = f"{literal(float(probability))} * (overall - 1)"
        lower = f"min(IF(through > floor({position}), value, NULL))"
        upper = f"min(IF(through > ceil({position}), value, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    quantiles = counts.selectExpr(
        array_sql(map(build_quantile_expr, probabilities))
    ).first()[0]
    return sorted(set(quantiles) - {None})
