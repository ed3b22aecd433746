"""Evaluate a grid of penalties without refitting for each one.

A group's test error under a shrunk effect depends on five sufficient statistics, its *moments*:
``n_fit`` and ``fit_mean`` for the training rows, and ``n_test``, ``test_mean`` and ``test_scatter``
(the sum of squared deviations from that mean) for the test rows. They are computed in a single
aggregation over the events, and the grid is evaluated on the aggregates only.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import array_sql, double_or_nan, literal, quoted
from tallyfit.models.training_rows import count_missing_targets
from tallyfit.operators.profiling import unpivot_keys
from tallyfit.sources.tables import create_small_df
from tallyfit.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Relative tolerance for ties. Smaller differences are floating-point noise from summation order.
TIE_TOLERANCE = 1e-14


class PenaltySelection(NamedTuple):
    """The selected penalty and its RMSE. Both are ``None`` if no penalty could be scored."""

    lam: float | None
    rmse: float | None


def holdout_moments(
    split_df: DataFrame, keys: Sequence[str], column: str, *extra_aggs: str
) -> DataFrame:
    """Compute the moments of ``column`` per ``key_name`` and ``key_value``, split by ``is_test``.

    ``extra_aggs`` are aliased SQL aggregates of that column to compute in the same pass.
    """
    value = f"double({quoted(column)})"
    moment_aggs = (
        "count_if(NOT is_test) AS n_fit",
        f"avg(IF(is_test, NULL, {value})) AS fit_mean",
        "count_if(is_test) AS n_test",
        f"avg(IF(is_test, {value}, NULL)) AS test_mean",
        f"var_pop(IF(is_test, {value}, NULL)) * count_if(is_test) AS test_scatter",
    )
    unpivoted_df = unpivot_keys(split_df, keys, column, "is_test")
    return unpivoted_df.groupBy("key_name", "key_value").agg(
        *map(F.expr, moment_aggs + extra_aggs)
    )


def penalty_curve(
    moments_df: DataFrame,
    keys: Sequence[str],
    grid: Sequence[float],
    centre: str = "0D",
    strict: bool = False,
) -> DataFrame:
    """Compute the test ``rmse`` per ``key_name`` and ``lam``.

    The prediction is ``centre``, a SQL expression, plus a shrunk effect. A key value unseen in
    training gets a zero effect or, if ``strict``, makes all of its key's scores null.
    """
    # A penalty shrinks a group's effect by the fraction lam / (n_fit + lam), and the squared error is
    # quadratic in that fraction. Equal-sized groups share it, so their coefficients are summed first.
    terms_df = moments_df.filter("n_test > 0").selectExpr(
        "key_name",
        "n_fit",
        "n_test",
        f"coalesce(fit_mean - {centre}, {double_or_nan(None if strict else 0)}) AS effect",
        f"test_mean - {centre} - effect AS bias",
        "test_scatter",
    )
    # Placeholder rows keep a key in the output even if it has no test rows.
    placeholders_df = create_small_df(
        moments_df.sparkSession,
        [(key, 0, 0, 0, 0, 0) for key in keys],
        "key_name STRING, n_fit LONG, n_test LONG, effect DOUBLE, bias DOUBLE, test_scatter DOUBLE",
    )
    squared_error = "greatest(sum(constant + part * (linear + part * square)), 0)"
    return (
        terms_df.unionByName(placeholders_df)
        .groupBy("key_name", "n_fit")
        .agg(
            F.expr("sum(n_test) AS n_test"),
            F.expr("sum(test_scatter + n_test * bias * bias) AS constant"),
            F.expr("sum(2 * n_test * bias * effect) AS linear"),
            F.expr("sum(n_test * effect * effect) AS square"),
        )
        .selectExpr("*", f"explode({literal([float(lam) for lam in grid])}) AS lam")
        .selectExpr("*", "IF(lam = 0, 0, lam / (n_fit + lam)) AS part")
        .groupBy("key_name", "lam")
        .agg(
            F.expr(
                f"nanvl(sqrt(try_divide({squared_error}, sum(n_test))), NULL) AS rmse"
            )
        )
    )


@dataclass(frozen=True)
class KeyMoments:
    """The checkpointed :func:`holdout_moments` of one ``key``, with summary statistics.

    ``mu`` is the mean of the ``n_train`` training rows; ``n_unknown`` counts missing targets.
    """

    key: str
    rows: DataFrame
    mu: float | None
    n_train: int
    n_unknown: int

    @classmethod
    def measure(cls, split_df: DataFrame, key: str, target: str) -> "KeyMoments":
        """Compute and checkpoint the moments in a single pass over ``split_df``."""
        moments_df, metrics = checkpoint(
            holdout_moments(
                split_df, [key], target, f"{count_missing_targets(target)} AS n_unknown"
            ),
            mu="sum(n_fit * fit_mean) / sum(n_fit)",
            n_train="nvl(sum(n_fit), 0)",
            n_unknown="nvl(sum(n_unknown), 0)",
        )
        return cls(key, moments_df, **metrics)

    def curve(self, grid: Sequence[float], strict: bool = False) -> DataFrame:
        """Compute the :func:`holdout_curve` from these moments."""
        curve_df = penalty_curve(
            self.rows, [self.key], grid, double_or_nan(self.mu), strict
        )
        return curve_df.drop("key_name")


def holdout_curve(
    split_df: DataFrame,
    key: str,
    target: str,
    grid: Sequence[float],
    strict: bool = False,
) -> DataFrame:
    """Compute the test ``rmse`` per ``lam`` for the training mean plus one shrunk effect.

    All scores are null if the training or test set is empty or, with ``strict``, if the test set
    contains a key value unseen in training.
    """
    return KeyMoments.measure(split_df, key, target).curve(grid, strict)


def cross_validated_curves(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    grid: Sequence[float],
    fold_by: str,
    n_folds: int,
) -> DataFrame:
    """Compute the pooled ``rmse`` of the mean plus one shrunk effect, per ``key_name`` and ``lam``.

    Folds are assigned by the integer column ``fold_by`` modulo ``n_folds``, and each fold is
    predicted from the others. Its training totals are the overall totals minus its own, so the data
    is aggregated only once.
    """
    folds_df = df.selectExpr("*", f"int(pmod({quoted(fold_by)}, {n_folds})) AS fold")
    fold_stats_df, metrics = checkpoint(
        unpivot_keys(folds_df, keys, target, "fold")
        .groupBy("key_name", "key_value", "fold")
        .agg(
            F.expr("count(*) AS n_test"),
            F.expr(f"sum({quoted(target)}) AS total"),
            F.expr(f"var_pop({quoted(target)}) * count(*) AS test_scatter"),
        ),
        means=array_sql(
            f"sum(IF(fold = {fold}, NULL, total)) / sum(IF(fold = {fold}, NULL, n_test))"
            for fold in range(n_folds)
        ),
    )
    key_window = "OVER (PARTITION BY key_name, key_value)"
    moments_df = fold_stats_df.selectExpr(
        "*",
        f"sum(n_test) {key_window} - n_test AS n_fit",
        f"sum(total) {key_window} - total AS fit_total",
    ).selectExpr(
        "*", "try_divide(fit_total, n_fit) AS fit_mean", "total / n_test AS test_mean"
    )
    train_means = array_sql(map(double_or_nan, metrics["means"]))
    return penalty_curve(moments_df, keys, grid, centre=f"{train_means}[fold]")


def select_best_penalty(curve_df: DataFrame) -> PenaltySelection:
    """Return the smallest penalty with the lowest RMSE. ``curve_df`` has one row per grid point."""
    candidates = [
        PenaltySelection(row.lam, row.rmse)
        for row in curve_df.collect()
        if row.rmse is not None
    ]
    if not candidates:
        log.warning(
            "No penalty has a score: the test set is empty or holds a key value that train lacks. "
            "The penalty and everything fitted with it will be null."
        )
        return PenaltySelection(None, None)
    min_rmse = min(c.rmse for c in candidates)
    return min(c for c in candidates if c.rmse <= min_rmse * (1 + TIE_TOLERANCE))
