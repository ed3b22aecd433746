"""Measure how well key columns predict a numeric target. Both functions work on any table."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.metrics import denoised, rmse_sql
from tallyfit.functions.sql_text import literal, quoted, inline_rows_sql
from tallyfit.models.additive import prediction_sql
from tallyfit.models.fitting import fit_model
from tallyfit.models.spec import ModelSpec
from tallyfit.models.training_rows import with_row_numbers
from tallyfit.operators.cleaning import drop_incomplete
from tallyfit.operators.splitting import stratified_split
from tallyfit.sources.tables import create_small_df


def compare_keys(
    rows: DataFrame,
    target: str,
    keys: Sequence[str],
    id_column: str,
    *,
    penalty: float,
    test_share: Fraction,
    seed: int,
) -> DataFrame:
    """Clean and split ``rows``, then score the mean and each added key's regularized effect.

    Rows that lack a key or a finite ``target`` are dropped first; NaN is treated as null. All
    models share one stratified split by ``id_column``, with ties broken by the target and then by
    the keys in reverse order. Each ``step`` reports its ``key_name`` (``mu`` for the mean),
    ``n_dropped``, ``n_train``, ``n_test`` and the test ``rmse`` (null if train or test is empty).
    """
    # Alias the caller's columns to avoid name collisions with columns added by later steps.
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    key_exprs = [
        f"{quoted(key)} AS {alias}"
        for key, alias in zip(keys, key_aliases, strict=True)
    ]
    projected_df = rows.selectExpr(
        f"{quoted(id_column)} AS id",
        f"double({quoted(target)}) AS target",
        *reversed(key_exprs),
    )
    valid_df = drop_incomplete(projected_df, ["target", *key_aliases]).filter(
        "abs(target) < double('inf')"
    )
    split_df = stratified_split(valid_df, "target", "id", test_share, {"is_test": seed})
    fit = fit_model(
        with_row_numbers(split_df), ModelSpec.of(key_aliases, penalty), "target"
    )

    model = fit.model()
    effects = [f"{key}_effect" for key in key_aliases]
    count_exprs = {
        "n_dropped": f"{rows.count() - model.n_train} - count(*)",
        "n_train": f"{model.n_train}L",
        "n_test": "count(*)",
    }
    steps = (
        {"step": str(n_keys + 1), "key_name": literal(name)}
        | count_exprs
        | {
            "rmse": rmse_sql(
                "target", prediction_sql(model.mu, effects[:n_keys], strict=False)
            )
        }
        for n_keys, name in enumerate(["mu", *keys])
    )
    return fit.predictions().filter("is_test").selectExpr(inline_rows_sql(steps))


def compute_error_lower_bounds(
    rows: DataFrame, target: str, keys: Sequence[str]
) -> DataFrame:
    """Compute the lowest RMSE achievable on these rows using only the first ``n_keys`` keys.

    A cell is a group of rows with equal values, including null, for those keys. Rows without a
    ``target`` are excluded. ``floor_rmse`` is the error of predicting each cell's mean. Single-row
    cells (``n_single``) bias it low, so ``noise_sd`` divides by ``n - n_cells`` instead of ``n``.
    """
    cells_df = (
        drop_incomplete(rows, [target])
        .rollup(*map(quoted, keys))
        .agg(
            F.expr(f"{len(keys)} - bit_count(grouping_id()) AS _n_keys"),
            F.expr("count(*) AS _n"),
            F.expr(f"var_pop({quoted(target)}) * count(*) AS _spread"),
        )
    )
    # A rollup of empty input returns no rows, so add placeholders to report every n_keys.
    placeholder_df = create_small_df(
        rows.sparkSession,
        [(n_keys, 0, 0.0) for n_keys in range(len(keys) + 1)],
        "n_keys INT, size BIGINT, spread DOUBLE",
    )
    return (
        placeholder_df.union(cells_df.select("_n_keys", "_n", "_spread"))
        .groupBy("n_keys")
        .agg(
            F.expr("sum(size) AS n"),
            F.expr("count_if(size > 0) AS n_cells"),
            F.expr("count_if(size = 1) AS n_single"),
            denoised("sqrt(try_divide(sum(spread), sum(size)))", "floor_rmse"),
            denoised(
                "sqrt(try_divide(sum(spread), sum(greatest(size - 1, 0))))", "noise_sd"
            ),
        )
    )
