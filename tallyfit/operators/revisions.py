"""Reconcile incoming records with stored ones, handling duplicate and out-of-order delivery.

Incoming records are deduplicated by aggregation, which reduces hot keys within each task. Stored
records are filtered to ranges around the incoming integer keys, so Parquet can skip the rest if
they are sorted by key. They are not shuffled when the incoming batch is small. Record versions are
compared by ``version_cols`` from left to right, with nulls first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import array_sql, quoted
from tallyfit.operators.lookup import LookupTable, size_in_bytes
from tallyfit.sources.workspace import checkpoint

# Approximate upper limit on the number of ranges that incoming keys are grouped into.
MAX_RANGES = 128

_RANGE_BITS = range(0, 64, 4)


def newest(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest record for each ``key``."""
    value_cols = ", ".join(quoted(name) for name in df.columns if name != key)
    latest_expr = f"max_by(struct({value_cols}), struct({', '.join(map(quoted, version_cols))})) AS _newest"
    return df.groupBy(key).agg(F.expr(latest_expr)).selectExpr(quoted(key), "_newest.*")


def get_new_records(
    incoming: DataFrame, stored: DataFrame | None, key: str
) -> DataFrame:
    """Return the deduplicated incoming records whose ``key`` is not in ``stored``.

    Records that share a key must be exact duplicates.
    """
    if stored is None:
        return incoming.distinct()
    candidates, matched = checkpoint_and_match_stored(
        incoming.distinct(), stored.select(key), key
    )
    return candidates.join(matched, key, "left_anti")


def get_newer_versions(
    incoming: DataFrame, stored: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return each key's latest incoming record if it is newer than all its ``stored`` versions.

    The ``previous`` struct holds the superseded version, and is null for a new key.
    """
    candidates, matched = checkpoint_and_match_stored(
        newest(incoming, key, version_cols), stored, key
    )
    previous = newest(matched, key, version_cols)
    new_version = ", ".join(map(quoted, version_cols))
    old_version = ", ".join(f"previous.{quoted(name)}" for name in version_cols)
    return candidates.join(
        previous.selectExpr(quoted(key), "struct(*) AS previous"), key, "left"
    ).filter(f"previous IS NULL OR struct({new_version}) > struct({old_version})")


def checkpoint_and_match_stored(
    incoming: DataFrame, stored: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed ``incoming`` records and the ``stored`` records with matching keys."""
    quoted_key = quoted(key)
    bucket_exprs = [f"shiftright(bigint({quoted_key}), {bits})" for bits in _RANGE_BITS]
    incoming, metrics = checkpoint(
        incoming,
        size_bytes=size_in_bytes(incoming.selectExpr(quoted_key)),
        n_blocks=array_sql(
            f"approx_count_distinct({expr}, 0.15D)" for expr in bucket_exprs
        ),
    )
    finest_bucket_expr = next(
        expr for expr, n in zip(bucket_exprs, metrics["n_blocks"]) if n <= MAX_RANGES
    )
    keys = LookupTable(
        incoming.selectExpr(quoted_key).dropna(), (key,), metrics["size_bytes"]
    )
    ranges = (
        keys.rows.groupBy(F.expr(finest_bucket_expr))
        .agg(F.min(quoted_key), F.max(quoted_key))
        .collect()
    )
    range_predicates = (
        f"{quoted_key} >= {low} AND {quoted_key} <= {high}" for _, low, high in ranges
    )
    pruned_df = stored.filter(" OR ".join(range_predicates) or "false")
    keys_df = F.broadcast(keys.rows) if keys.broadcastable else keys.rows
    return incoming, pruned_df.join(keys_df, key, "left_semi")
