"""Materialize a narrow projection of the training data, since every fit scans it several times."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallyfit.functions.sql_text import count_where, double_or_nan, quoted
from tallyfit.sources.workspace import RollingSpool, StoredTable

# Distinguishes duplicate rows in salted joins, and marks a DataFrame as already materialized.
ROW_NO = "_row_no"


def store_for_fitting(
    df: DataFrame, spooler: RollingSpool | None = None, **metrics: str
) -> StoredTable:
    """Add row IDs and materialize ``df``, unless it already has them, and compute ``metrics``."""
    if ROW_NO not in df.columns:
        return (spooler or RollingSpool()).spool(with_row_numbers(df), **metrics)
    values = df.selectExpr(*metrics.values()).first() if metrics else ()
    return StoredTable(df, dict(zip(metrics, values, strict=True)))


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add row IDs, which also stops later fits from materializing the result.

    If the result is not materialized, ``df`` must be cheap to rescan in a deterministic order.
    """
    return df.selectExpr("*", f"monotonically_increasing_id() AS {ROW_NO}")


def count_missing_targets(target: str) -> str:
    """Return SQL that counts null or NaN targets, for :func:`validate_no_missing_targets`."""
    return count_where(f"nanvl(double({quoted(target)}), NULL) IS NULL")


def validate_no_missing_targets(target: str, n_missing: int) -> None:
    """Raise if any target is missing: its row would add to a group's count but not its total."""
    if n_missing:
        raise ValueError(
            f"{target!r} is null in {n_missing} rows (NaN included); drop them first"
        )


def store_residuals(
    split_df: DataFrame, keys: Iterable[str], target: str, spooler: RollingSpool
) -> DataFrame:
    """Materialize ``keys`` as strings, ``is_test`` and ``residual`` (target minus training mean).

    If there are no training rows, the mean is undefined and every residual is NaN.
    """
    key_exprs = (f"string({quoted(key)}) AS {quoted(key)}" for key in keys)
    stored_df, metrics = store_for_fitting(
        split_df.selectExpr(
            *key_exprs, "is_test", f"double({quoted(target)}) AS _target"
        ),
        spooler,
        mu="avg(IF(is_test, NULL, _target))",
        n_unknown=count_missing_targets("_target"),
    )
    validate_no_missing_targets(target, metrics["n_unknown"])
    residual_expr = f"_target - {double_or_nan(metrics['mu'])} AS residual"
    return stored_df.selectExpr("* EXCEPT (_target)", residual_expr)
