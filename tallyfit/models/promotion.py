"""Retrain a stored model, and promote the candidate only if it has a lower test error.

Both models, their scores and the active model's name are saved in one :class:`Store`, whose commits
are atomic, so :meth:`AdditiveModel.load` finds a complete model even after an interrupted run.
Each step is idempotent: it records a digest of its rows and settings, and is skipped if it matches.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyfit.concurrency import run_concurrently
from tallyfit.functions.metrics import rmse
from tallyfit.functions.sql_text import literal, quoted
from tallyfit.models.additive import AdditiveModel
from tallyfit.models.fitting import fit_model
from tallyfit.models.spec import ModelSpec
from tallyfit.models.training_rows import store_for_fitting
from tallyfit.sources.store import Store
from tallyfit.sources.tables import create_small_df
from tallyfit.sources.workspace import release_spool

CURRENT, CANDIDATE = "current", "candidate"
COMPARISON_SCHEMA = "model STRING, n_train BIGINT, n_test BIGINT, mu DOUBLE, rmse DOUBLE, in_use BOOLEAN"
# Errors equal to this many decimal places tie, so floating-point noise never promotes a model.
COMPARISON_DECIMALS = 9


def fit_and_promote(
    store: Store, split_df: DataFrame, spec: ModelSpec, target: str
) -> None:
    """Fit the ``CURRENT`` model on the training rows of ``split_df`` and mark it as active."""
    train_df, digest = _materialize_with_digest(
        split_df.filter(spec.train), spec, target
    )
    if store.notes.get("adopted_from") != digest:
        model = fit_model(train_df, spec, target).model()
        model.save_as(
            CURRENT, store, {}, in_use=CURRENT, adopted_from=digest, challenged_on=None
        )
    release_spool(train_df)


def promote_best_model(
    store: Store, split_df: DataFrame, spec: ModelSpec, target: str
) -> DataFrame:
    """Fit a ``CANDIDATE`` on ``split_df``, evaluate both models on it, and promote the better one.

    The lower test RMSE wins. A null RMSE ranks last, and a tie keeps ``CURRENT``.
    Returns the comparison as a DataFrame with ``COMPARISON_SCHEMA``.
    """
    df, digest = _materialize_with_digest(split_df, spec, target)
    if store.notes.get("challenged_on") != digest:
        models = {
            CURRENT: AdditiveModel.load(store, CURRENT),
            CANDIDATE: fit_model(df, spec, target).model(),
        }
        score = partial(_score, df.filter(spec.test), target)
        scores = run_concurrently(
            store.spark, {name: partial(score, models[name]) for name in models}
        )
        best_name = min(models, key=lambda name: _error_sort_key(scores[name].rmse))
        comparison_rows = [
            (
                name,
                model.n_train,
                scores[name].n_test,
                model.mu,
                scores[name].rmse,
                name == best_name,
            )
            for name, model in models.items()
        ]
        tables = {
            "comparison": create_small_df(
                store.spark, comparison_rows, COMPARISON_SCHEMA
            )
        }
        models[CANDIDATE].save_as(
            CANDIDATE, store, tables, in_use=best_name, challenged_on=digest
        )
    release_spool(df)
    return store.read("comparison")


def _materialize_with_digest(
    df: DataFrame, spec: ModelSpec, target: str
) -> tuple[DataFrame, str]:
    """Materialize ``df`` and compute a digest of its rows and the model settings.

    Row hashes are summed, so the digest is independent of row order and partitioning.
    """
    row_json = f"to_json(struct({', '.join(map(quoted, df.columns))}))"
    hash_sum = f"sum(CAST(xxhash64({row_json}) AS DECIMAL(20, 0)))"
    digest_expr = (
        f"md5(concat_ws(' ', {literal(f'{spec} {target}')}, count(*), {hash_sum}))"
    )
    materialized_df, metrics = store_for_fitting(df, digest=digest_expr)
    return materialized_df, metrics["digest"]


def _score(test: DataFrame, target: str, model: AdditiveModel) -> Row:
    rmse_col = rmse(quoted(target), "pred").alias("rmse")
    return model.transform(test).agg(F.expr("count(*) AS n_test"), rmse_col).first()


def _error_sort_key(error: float | None) -> float:
    return math.inf if error is None else round(error, COMPARISON_DECIMALS)
