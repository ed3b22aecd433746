"""Fit and score many additive models without shuffling their effects with every event.

An effect is computed from the count and residual sum of its key value's training rows. The same two
aggregates over the test rows give the reduction in squared test error:
``effect * (2 * total - n * effect)``. Events are therefore shuffled as just a few ids, and the
arrays with one entry per model are aggregated in the same task that joins them.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import array_sql, double_or_nan, literal, quoted
from tallyfit.models.fitting import SCORES_SCHEMA, any_of, fit_models, shared_key_order
from tallyfit.models.numbering import IndexedRows
from tallyfit.models.spec import ModelSpec
from tallyfit.models.training_rows import (
    ROW_NO,
    count_missing_targets,
    validate_no_missing_targets,
    store_for_fitting,
)
from tallyfit.operators.lookup import (
    SALTS,
    LookupTable,
    join_lookup_tables,
    shuffle_join_lookup,
    choose_partition_count,
)
from tallyfit.sources.tables import create_small_df
from tallyfit.sources.workspace import (
    RollingSpool,
    checkpoint,
    release_spool,
    write_observed,
)

# A squared error below this fraction of the baseline's is floating-point noise from a perfect fit.
_ROUNDING_TOLERANCE = 1e-14


class Score(NamedTuple):
    """A model's row counts, training mean, and test RMSE for the mean baseline and the model."""

    n_train: int
    n_test: int
    mu: float | None
    baseline_rmse: float | None
    rmse: float | None


def score_models(
    df: DataFrame,
    specs: Mapping[Hashable, ModelSpec],
    target: str,
    split_by: Sequence[str],
) -> DataFrame:
    """Compute the same scores as :func:`fit_models` when predictions are not needed.

    ``split_by`` lists the columns referenced by the models' ``train`` and ``test`` conditions.
    """
    keys = shared_key_order(list(specs.values()))
    if (
        not keys
        or set(keys) & set(split_by)
        or not all(map(_can_score_from_aggregates, specs.values()))
    ):
        return fit_models(df, specs, target).scores()
    spooler = RollingSpool()
    key_exprs = (f"string({quoted(key)}) AS {quoted(key)}" for key in keys)
    materialized_df, metrics = store_for_fitting(
        df.selectExpr(
            *key_exprs, *map(quoted, split_by), f"double({quoted(target)}) AS _target"
        ),
        spooler,
        n_unknown=count_missing_targets("_target"),
    )
    validate_no_missing_targets(target, metrics["n_unknown"])
    train_filter = any_of([spec.train for spec in specs.values()])
    indexed = IndexedRows.number(materialized_df, keys, train_filter, spooler)
    scores = score_numbered(indexed, list(specs.values()), "_target", split_by)
    release_spool(indexed.rows)
    scores_df = create_small_df(
        df.sparkSession,
        ((i, *score) for i, score in enumerate(scores)),
        f"no INT, {SCORES_SCHEMA}",
    )
    return scores_df.selectExpr(f"{literal(list(specs))}[no] AS model", *Score._fields)


def score_numbered(
    indexed: IndexedRows,
    specs: Sequence[ModelSpec],
    target: str,
    split_by: Sequence[str],
) -> list[Score]:
    """Score models that fit every effect on training rows and use 0 for unseen key values."""
    models = _ModelBatch(indexed, specs, target, split_by)
    baselines = errors = models.baseline_errors()
    for key_index in indexed.places:
        errors = [
            error - gain
            for error, gain in zip(errors, models.fit(key_index), strict=True)
        ]
    model_stats = zip(
        models.n_train, models.n_test, models.means, baselines, errors, strict=True
    )
    return [
        Score(
            n_train, n_test, mu, _rmse(baseline, n_test), _rmse(error, n_test, baseline)
        )
        for n_train, n_test, mu, baseline, error in model_stats
    ]


class _ModelBatch:
    """A batch of models fitted together, one key at a time."""

    def __init__(
        self,
        events: IndexedRows,
        specs: Sequence[ModelSpec],
        target: str,
        split_by: Sequence[str],
    ):
        self._events, self._specs = events, specs
        self._split_by = list(map(quoted, split_by))
        self._n_parts = choose_partition_count(events.rows, events.n_train)
        self._totals = [
            F.expr("count(*) AS _n"),
            F.expr(f"sum({quoted(target)}) AS _total"),
        ]
        self._small: list[LookupTable] = []
        self._large: list[LookupTable] = []
        subset_filters = [
            f"IF(_is_scored, {spec.test}, {spec.train})" for spec in specs
        ]
        self._on_side = (
            subset_filters if len(set(subset_filters)) > 1 else ["true"] * len(specs)
        )

        sum_squared_deviations = F.expr(
            f"var_pop({quoted(target)}) * count(*) AS _scatter"
        )
        self._groups, metrics = checkpoint(
            events.rows.groupBy(*self._split_by).agg(
                *self._totals, sum_squared_deviations
            ),
            n_train=array_sql(
                f"nvl(sum(IF({spec.train}, _n, 0)), 0)" for spec in specs
            ),
            n_test=array_sql(f"nvl(sum(IF({spec.test}, _n, 0)), 0)" for spec in specs),
            totals=array_sql(f"sum(IF({spec.train}, _total, 0))" for spec in specs),
        )
        self.n_train = metrics["n_train"]
        self.n_test = metrics["n_test"]
        self.means = [
            total / n if n else None
            for total, n in zip(metrics["totals"], self.n_train, strict=True)
        ]

    def baseline_errors(self) -> list[float]:
        """Return each model's sum of squared test errors when predicting its training mean."""
        error_exprs = (
            f"nvl(sum(IF({spec.test},"
            f" _scatter + _n * pow(_total / _n - {double_or_nan(mu)}, 2), 0)), 0)"
            for spec, mu in zip(self._specs, self.means, strict=True)
        )
        return self._groups.selectExpr(array_sql(error_exprs)).first()[0]

    def fit(self, key_index: int) -> list[float]:
        """Fit the next key and return the reduction in each model's squared test error."""
        key = self._events.keys[key_index]
        n_keys = len(self._events.keys)
        penalties = (
            spec.stages[spec.keys.index(key)].penalty if key in spec.keys else None
            for spec in self._specs
        )
        penalty_array = array_sql(
            f"double({literal(penalty)})" for penalty in penalties
        )
        effects = f"transform({penalty_array}, (lam, i) -> nvl(try_divide(fit[i], n_fit[i] + lam), 0D))"
        gains = "transform(effects, (effect, i) -> effect * (2 * test[i] - n_test[i] * effect))"
        fitted_df = (
            self._residual_sums(key_index)
            .selectExpr("*", f"{effects} AS effects")
            .selectExpr("id", "effects", f"IF(test IS NULL, NULL, {gains}) AS gains")
        )
        total_gains = array_sql(
            f"nvl(sum(gains[{i}]), 0)" for i in range(len(self._specs))
        )
        if key_index == n_keys - 1:
            return fitted_df.selectExpr(total_gains).first()[0]
        effects_df, metrics = write_observed(
            fitted_df,
            {"gained": total_gains},
            lambda df: checkpoint(df.drop("gains")).rows,
        )
        table = self._events.by_id(
            effects_df, [key_index], len(self._specs), n_lookups=n_keys**2
        )
        (self._small if table.broadcastable else self._large).append(
            table.keyed_by(f"id_{key_index}")
        )
        return metrics["gained"]

    def _residual_sums(self, key_index: int) -> DataFrame:
        """Compute each model's residual sums (``fit``, ``test``) and row counts per ``id``."""
        id_col = f"id_{key_index}"
        broadcast_keys = [table.keys[0] for table in self._small]
        df = self._events.rows.filter(f"{id_col} IS NOT NULL")
        agg_df = self._by_side(
            df.groupBy(id_col, *broadcast_keys, *self._split_by).agg(*self._totals)
        )
        agg_df = agg_df.selectExpr("*", "CAST(NULL AS ARRAY<DOUBLE>) AS _explained")
        if self._large:
            agg_df = agg_df.unionByName(
                self._explained_by_large(df, id_col), allowMissingColumns=True
            )
        # Join broadcast tables after repartitioning; neither aggregation needs another shuffle.
        agg_df = join_lookup_tables(
            agg_df.repartition(self._n_parts, id_col),
            (
                table.select(f"effects AS _effects_{table.keys[0]}")
                for table in self._small
            ),
        )

        def residual_sum_sql(model_index: int) -> str:
            effects = (
                f"nvl(_effects_{name}[{model_index}], 0)" for name in broadcast_keys
            )
            prediction = " + ".join([double_or_nan(self.means[model_index]), *effects])
            group_residual = (
                f"IF({self._on_side[model_index]}, _total - _n * ({prediction}), 0)"
            )
            return f"sum(coalesce(-_explained[{model_index}], {group_residual}))"

        counts = array_sql(
            f"sum(IF({condition}, _n, 0))" for condition in self._on_side
        )
        totals = array_sql(map(residual_sum_sql, range(len(self._specs))))
        return (
            agg_df.groupBy(id_col, "_is_scored")
            .agg(F.expr(f"{totals} AS totals"), F.expr(f"{counts} AS counts"))
            .groupBy(id_col)
            .agg(
                F.expr("any_value(IF(_is_scored, NULL, totals), true) AS fit"),
                F.expr("any_value(IF(_is_scored, NULL, counts), true) AS n_fit"),
                F.expr("any_value(IF(_is_scored, totals, NULL), true) AS test"),
                F.expr("any_value(IF(_is_scored, counts, NULL), true) AS n_test"),
            )
            .withColumnRenamed(id_col, "id")
        )

    def _explained_by_large(self, df: DataFrame, id_col: str) -> DataFrame:
        """Sum each model's non-broadcast effects per ``id_col`` and train/test subset."""
        joined_dfs = (
            shuffle_join_lookup(
                df.select(id_col, *table.keys, *self._split_by, _salt_source()),
                table,
                self._n_parts,
            ).select(id_col, *self._split_by, F.col("effects").alias("_effects"))
            for table in self._large
        )
        sums = array_sql(
            f"sum(nvl(IF({condition}, _effects[{i}], 0), 0))"
            for i, condition in enumerate(self._on_side)
        )
        grouped = self._by_side(reduce(DataFrame.union, joined_dfs)).groupBy(
            id_col, "_is_scored"
        )
        return grouped.agg(F.expr(f"{sums} AS _explained"))

    def _by_side(self, df: DataFrame) -> DataFrame:
        """Add ``_is_scored``, duplicating rows that one model trains on and another tests on."""
        test_filter = any_of([spec.test for spec in self._specs])
        train_filter = any_of([spec.train for spec in self._specs])
        exploded_df = df.selectExpr("*", "explode(array(false, true)) AS _is_scored")
        return exploded_df.filter(f"IF(_is_scored, {test_filter}, {train_filter})")


def _salt_source() -> Column:
    """Return the row number modulo ``SALTS``, which salts identical rows using less space."""
    return F.expr(f"{ROW_NO} % {SALTS} AS {ROW_NO}")


def _can_score_from_aggregates(spec: ModelSpec) -> bool:
    return not spec.strict and not any(
        stage.penalty is None or stage.fit_on_test or stage.adds_back
        for stage in spec.stages
    )


def _rmse(sse: float, n_test: int, baseline_sse: float = 0.0) -> float | None:
    if not n_test or math.isnan(sse):
        return None
    return 0.0 if sse < _ROUNDING_TOLERANCE * baseline_sse else math.sqrt(sse / n_test)
