"""Shrinkage estimates for a single key, computed from per-group row counts and totals.

Counts and totals are additive across batches, so the effects can be updated incrementally without
rereading historical events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.metrics import denoised
from tallyfit.functions.sql_text import literal
from tallyfit.sources.workspace import checkpoint


def with_overall_mean(totals_df: DataFrame) -> DataFrame:
    """Add the global mean ``mu``. ``n`` and ``total`` must count every event equally often."""
    checkpointed_df, metrics = checkpoint(
        totals_df, mu="try_divide(sum(total), sum(n))"
    )
    return checkpointed_df.selectExpr("*", f"double({literal(metrics['mu'])}) AS mu")


def shrunk_effect(penalty: float | str, name: str = "effect") -> Column:
    """Return ``(total - n * mu) / (n + penalty)``, where ``penalty`` is a number or column name."""
    return denoised(f"(total - n * mu) / (n + double({penalty}))", name)


def shrunk_mean(penalty: float) -> Column:
    """Return the group mean smoothed towards ``mu``, using ``penalty`` as the pseudo-count."""
    return F.expr(f"(total + double({penalty}) * mu) / (n + double({penalty}))")
