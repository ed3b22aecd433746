"""Backfitting: refit each key in turn on the partial residuals from the other keys' effects.

The first pass starts from zero and equals the standard sequential fit. Each further pass reduces
the dependence on key order. Passes operate on :class:`Overlaps`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import array_sql, literal
from tallyfit.models.overlaps import Overlaps
from tallyfit.models.scoring import score_numbered
from tallyfit.models.spec import ModelSpec
from tallyfit.operators.lookup import join_lookup_tables
from tallyfit.sources.tables import create_small_df
from tallyfit.sources.workspace import checkpoint

# Maps each key index to a DataFrame of ``place``, ``id``, ``n`` and the effect(s) for each value.
Effects = Mapping[int, DataFrame]


def sweep_penalties(overlaps: Overlaps, grid: Sequence[float]) -> DataFrame:
    """Return ``lam`` and test ``rmse`` after one pass for each penalty, shared by all keys."""
    specs = [ModelSpec.of(overlaps.keys, float(lam)) for lam in grid]
    scores = score_numbered(overlaps, specs, "residual", split_by=["is_test"])
    curve = [(float(lam), score.rmse) for lam, score in zip(grid, scores, strict=True)]
    return create_small_df(overlaps.rows.sparkSession, curve, "lam DOUBLE, rmse DOUBLE")


def trace_passes(overlaps: Overlaps, penalty: float, n_passes: int) -> DataFrame:
    """Run backfitting and return ``train_rmse``, ``test_rmse`` and ``loss`` for each ``pass_no``.

    The loss is the squared training error plus ``penalty`` times the sum of squared effects.
    Refitting an effect reduces the loss by exactly ``n + penalty`` times the squared change, so
    only the test rows need a lookup join. They are scored for all passes in a single scan, with
    each pass treated as a model variant.
    """
    lam = literal(float(penalty))
    n_lookups = (n_passes + 1) * len(overlaps.places)
    effects: Effects = {}
    pass_dfs = []
    for variant in range(n_passes):
        effects = _run_pass(overlaps, effects, penalty, n_lookups)
        effects_df = reduce(DataFrame.union, effects.values())
        pass_dfs.append(effects_df.selectExpr("*", f"{variant} AS variant"))
    effects_by_pass = array_sql(
        f"max(IF(variant = {i}, effect, NULL))" for i in range(n_passes)
    )
    deltas = (f"effects[{i}] - nvl(get(effects, {i - 1}), 0)" for i in range(n_passes))
    history_df, metrics = checkpoint(
        reduce(DataFrame.union, pass_dfs)
        .groupBy("place", "id", "n")
        .agg(F.expr(f"{effects_by_pass} AS effects")),
        squares=array_sql(f"sum(pow(effects[{i}], 2))" for i in range(n_passes)),
        gains=array_sql(
            f"nvl(sum((n + {lam}) * pow({delta}, 2)), 0)" for delta in deltas
        ),
    )
    initial_loss = (
        overlaps.rows.filter("NOT is_test")
        .selectExpr("sum(pow(residual, 2))")
        .first()[0]
    )
    cumulative_gains = literal(list(accumulate(metrics["gains"])))
    loss = f"double({literal(initial_loss)}) - {cumulative_gains}[variant]"
    train_sse = f"{loss} - {lam} * {literal(metrics['squares'])}[variant]"
    effects = {
        key_idx: history_df.filter(f"place = {key_idx}") for key_idx in overlaps.places
    }
    # Floating-point rounding can make the error of a perfect fit slightly negative.
    return _compute_test_rmse(overlaps, effects, n_passes, n_lookups).selectExpr(
        "variant + 1 AS pass_no",
        f"sqrt(try_divide(abs({train_sse}), {overlaps.n_train})) AS train_rmse",
        "test_rmse",
        f"abs({loss}) AS loss",
    )


def _run_pass(
    overlaps: Overlaps, effects: Effects, penalty: float, n_lookups: int
) -> Effects:
    """Refit each key's ``effect`` once. Keys missing from ``effects`` start at zero."""
    agg_exprs = [
        F.expr("sum(total - shared * nvl(effect, 0)) AS left_over"),
        F.expr("sum(IF(id = partner, shared, 0)) AS n"),
    ]
    effect_sql = f"left_over / (n + {literal(float(penalty))})"
    effects = dict(effects)
    for key_idx in overlaps.places:
        self_pairs_df = overlaps.pairs.filter(
            f"place = {key_idx} AND partner_place = {key_idx}"
        )
        pairs_df = self_pairs_df.selectExpr("*", "0D AS effect")
        if others := [i for i in effects if i != key_idx]:
            others_df = reduce(DataFrame.union, (effects[i] for i in others)).drop(
                "place", "n"
            )
            condition = f"place = {key_idx} AND partner_place IN ({', '.join(map(str, others))})"
            partner_lookup = overlaps.by_id(
                others_df, others, n_numbers=1, n_lookups=n_lookups
            )
            pairs_df = pairs_df.unionByName(
                overlaps.with_partners(partner_lookup, condition)
            )
        sums_df = pairs_df.groupBy("id").agg(*agg_exprs)
        effect_df = sums_df.selectExpr(
            f"{key_idx} AS place", "id", "n", f"{effect_sql} AS effect"
        )
        effects[key_idx] = checkpoint(effect_df).rows
    return effects


def _compute_test_rmse(
    overlaps: Overlaps, effects: Effects, n_variants: int, n_lookups: int
) -> DataFrame:
    """Compute ``test_rmse`` by ``variant`` from ``effects`` arrays with one entry per variant."""
    lookups = (
        overlaps.by_id(effect_df, [key_idx], n_variants, n_lookups)
        .select(f"effects AS effects_{key_idx}")
        .keyed_by(f"id_{key_idx}")
        for key_idx, effect_df in effects.items()
    )
    ordered_lookups = sorted(lookups, key=lambda table: table.broadcastable)
    df = join_lookup_tables(overlaps.rows.filter("is_test"), ordered_lookups)
    total_effect = " + ".join(
        f"coalesce(effects_{key_idx}[variant], 0)" for key_idx in effects
    )
    errors_df = df.selectExpr(
        "*", f"explode(sequence(0, {n_variants - 1})) AS variant"
    ).selectExpr(
        "variant", f"nanvl(pow(residual - ({total_effect}), 2), NULL) AS error"
    )
    # Placeholder rows keep every variant in the result even when there are no test rows.
    placeholders_df = create_small_df(
        df.sparkSession,
        [(variant, None) for variant in range(n_variants)],
        "variant INT, error DOUBLE",
    )
    by_variant = errors_df.union(placeholders_df).groupBy("variant")
    return by_variant.agg(F.expr("sqrt(avg(error)) AS test_rmse"))
