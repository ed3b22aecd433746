"""Fit multiple additive models in a single batch.

Models that differ in penalty, training rows or the keys they skip still group by the same columns.
Each key therefore needs only one aggregation and one join for the whole batch: its lookup table
holds an array with one effect per model. Twenty models cost the same scans and shuffles as one.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.metrics import rmse_sql
from tallyfit.functions.sql_text import (
    array_sql,
    count_where,
    double_or_nan,
    literal,
    quoted,
    inline_rows_sql,
)
from tallyfit.models.additive import (
    AdditiveModel,
    effect_term,
    prediction_columns,
    prediction_sql,
)
from tallyfit.models.spec import ModelSpec
from tallyfit.models.training_rows import (
    ROW_NO,
    count_missing_targets,
    validate_no_missing_targets,
    store_for_fitting,
)
from tallyfit.models.tuning import KeyMoments
from tallyfit.operators.lookup import LookupTable
from tallyfit.sources.workspace import RollingSpool

DEFAULT_MODEL_LABEL = "model"
SCORES_SCHEMA = (
    "n_train BIGINT, n_test BIGINT, mu DOUBLE, baseline_rmse DOUBLE, rmse DOUBLE"
)


@dataclass(frozen=True)
class _ModelSlot:
    """A model's index in the effect arrays, with builders for its SQL expressions."""

    place: int
    spec: ModelSpec
    mu: float | None
    n_train: int

    def effect(self, key: str) -> str:
        return f"{_effects_column(key)}[{self.place}]"

    def prediction(self, n_stages: int | None = None) -> str:
        effects = map(self.effect, self.spec.keys[:n_stages])
        return prediction_sql(self.mu, effects, self.spec.strict)

    def fitted_rows(self, key: str) -> str:
        if key not in self.spec.keys:
            return "false"
        stage = self.spec.stages[self.spec.keys.index(key)]
        return self.spec.test if stage.fit_on_test else self.spec.train

    def estimate(self, key: str, target: str, condition: str) -> str:
        if key not in self.spec.keys:
            return "double(NULL)"
        stage_index = self.spec.keys.index(key)
        stage = self.spec.stages[stage_index]
        residual = f"{quoted(target)} - {double_or_nan(self.mu)}"
        for prev_key in self.spec.keys[:stage_index]:
            sign = "+" if prev_key in stage.adds_back else "-"
            residual += (
                f" {sign} {effect_term(self.effect(prev_key), self.spec.strict)}"
            )
        denominator = f"{count_where(condition)} + {double_or_nan(stage.penalty)}"
        return f"sum(IF({condition}, {residual}, NULL)) / ({denominator})"


class FitResult:
    """Fitted models and their input rows, joined with all effects.

    If the final stages are all fitted on test rows, only the test rows are retained.
    """

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        target: str,
        slots: Mapping[Hashable, _ModelSlot],
        tables: Mapping[str, LookupTable],
    ):
        self._rows = rows
        self._columns = list(map(quoted, columns))
        self._target = quoted(target)
        self._slots = slots
        self._tables = tables

    def model(self, label: Hashable = DEFAULT_MODEL_LABEL) -> AdditiveModel:
        """Extract a standalone model that can be saved or used to score other rows."""
        slot = self._slots[label]
        effects = {}
        for key in slot.spec.keys:
            table = self._tables[key].select(
                f"nanvl({slot.effect(key)}, NULL) AS effect",
                f"counts[{slot.place}] AS n",
            )
            effects[key] = LookupTable(
                table.rows.filter("n > 0"), table.keys, table.size_bytes
            )
        return AdditiveModel(slot.spec, slot.mu, slot.n_train, effects)

    def predictions(self, label: Hashable = DEFAULT_MODEL_LABEL) -> DataFrame:
        """Return the rows as :meth:`AdditiveModel.transform` would, plus any ``<key>_n``."""
        slot = self._slots[label]
        effects = {key: slot.effect(key) for key in slot.spec.keys}
        output_exprs = prediction_columns(slot.mu, effects, slot.spec.strict)
        output_exprs += [
            f"nvl({_counts_column(key)}[{slot.place}], 0) AS {quoted(f'{key}_n')}"
            for key in slot.spec.keys
            if _counts_column(key) in map(quoted, self._rows.columns)
        ]
        return self._rows.selectExpr(*self._columns, *output_exprs)

    def held_out_effects(self) -> DataFrame:
        """Return each test row with ``<key>_effect`` from the first model that tests on it."""
        slots = self._slots.values()
        when_clauses = " ".join(
            f"WHEN {slot.spec.test} THEN {slot.place}" for slot in slots
        )
        effects = (
            f"nanvl({_effects_column(key)}[_place], NULL) AS {quoted(f'{key}_effect')}"
            for key in self._tables
        )
        return (
            self._rows.selectExpr("*", f"CASE {when_clauses} END AS _place")
            .filter("_place IS NOT NULL")
            .selectExpr(*self._columns, *effects)
        )

    def scores(self) -> DataFrame:
        """Return ``n_train``, ``n_test``, ``mu``, ``baseline_rmse`` and ``rmse`` per ``model``."""
        scores = [
            {
                "model": literal(label),
                "n_train": f"{slot.n_train}L",
                "n_test": count_where(slot.spec.test),
                "mu": f"double({literal(slot.mu)})",
                "baseline_rmse": rmse_sql(
                    self._target, slot.prediction(0), slot.spec.test
                ),
                "rmse": rmse_sql(self._target, slot.prediction(), slot.spec.test),
            }
            for label, slot in self._slots.items()
        ]
        return self._rows_of_sides(["test"]).selectExpr(inline_rows_sql(scores))

    def scores_by_stage(self, subsets: Sequence[str] = ("test",)) -> DataFrame:
        """Return ``train_rmse``, ``test_rmse`` or both per ``model`` and ``n_stages`` (from 0)."""
        scores = [
            {"model": literal(label), "n_stages": str(n_stages)}
            | {
                f"{subset}_rmse": rmse_sql(
                    self._target, slot.prediction(n_stages), getattr(slot.spec, subset)
                )
                for subset in subsets
            }
            for label, slot in self._slots.items()
            for n_stages in range(len(slot.spec.stages) + 1)
        ]
        return self._rows_of_sides(subsets).selectExpr(inline_rows_sql(scores))

    def _rows_of_sides(self, subsets: Sequence[str]) -> DataFrame:
        slots = self._slots.values()
        conditions = [
            getattr(slot.spec, subset) for slot in slots for subset in subsets
        ]
        return self._rows.filter(any_of(conditions))


def fit_model(
    rows: DataFrame,
    spec: ModelSpec,
    target: str,
    with_counts: bool = False,
    moments: KeyMoments | None = None,
) -> FitResult:
    """Fit a single model under the default label, so the result's methods need no label."""
    return fit_models(rows, {DEFAULT_MODEL_LABEL: spec}, target, with_counts, moments)


def fit_models(
    rows: DataFrame,
    specs: Mapping[Hashable, ModelSpec],
    target: str,
    with_counts: bool = False,
    moments: KeyMoments | None = None,
) -> FitResult:
    """Fit the labelled models to ``target``, which must be numeric, in one pass per key.

    All models must follow the key order of the model with the most keys, but may skip keys.
    ``rows`` is evaluated once and materialized, so it should contain only the required columns.
    With ``with_counts``, the same joins also add ``<key>_n``, the row count behind each effect.

    If tuning has already computed the ``moments`` of these rows by their first key (a string
    column), the mean and that key's effects are derived from them, which saves two scans.
    """
    keys = shared_key_order(list(specs.values()))
    columns = [name for name in rows.columns if name != ROW_NO]
    spooler = RollingSpool()
    if moments:
        validate_no_missing_targets(target, moments.n_unknown)
        slots, rows = (
            _build_slots_from_moments(moments, specs),
            store_for_fitting(rows, spooler).rows,
        )
    else:
        rows, slots = _materialize_with_means(rows, specs, target, spooler)
    models = list(slots.values())
    joined = _JoinedRows(rows, spooler)
    tables = {}
    for i, key in enumerate(keys):
        if i and (
            row_filter := _required_rows_sql(models, keys[i:])
        ) != _required_rows_sql(models, keys[i - 1 :]):
            joined.keep(row_filter, store=len(keys) - i > 2)
        if moments and key == moments.key:
            estimates_df = _estimate_effects_from_moments(moments, models)
        else:
            estimates_df = _estimate_effects(joined.reusable(), key, target, models)
        tables[key] = LookupTable.measure(estimates_df, key)
        count_exprs = [f"counts AS {_counts_column(key)}"] if with_counts else []
        joined.add(tables[key].select(_effects_column(key), *count_exprs))
    return FitResult(joined.rows, columns, target, slots, tables)


class _JoinedRows:
    """Materialized rows that are joined to successive lookup tables and scanned after each join.

    Broadcast joins are cheap to recompute on every scan, but shuffle joins are not. Shuffle joins
    are therefore applied to the base rows and materialized, with broadcast joins reapplied on top.
    """

    def __init__(self, materialized_df: DataFrame, spooler: RollingSpool):
        self.rows = self._base = materialized_df
        self._copies = spooler
        self._base_is_stored = True
        self._broadcast: list[LookupTable] = []

    def keep(self, condition: str, store: bool) -> None:
        """Filter the rows. Set ``store`` to rematerialize them if many scans remain."""
        self.rows, self._base = self.rows.filter(condition), self._base.filter(
            condition
        )
        self._base_is_stored &= not store

    def add(self, table: LookupTable) -> None:
        if table.broadcastable:
            self._broadcast.append(table)
            self.rows = table.attach(self.rows)
        else:
            self._rebase(table.attach(self._base), is_stored=False)

    def reusable(self) -> DataFrame:
        if not self._base_is_stored:
            self._rebase(self._copies.spool(self._base).rows, is_stored=True)
        return self.rows

    def _rebase(self, base_df: DataFrame, is_stored: bool) -> None:
        self.rows = self._base = base_df
        self._base_is_stored = is_stored
        for table in self._broadcast:
            self.rows = table.attach(self.rows)


def _required_rows_sql(models: Sequence[_ModelSlot], keys: Sequence[str]) -> str:
    """Build a SQL predicate for the rows needed for scoring or for fitting any of ``keys``."""
    filters = (
        model.fitted_rows(key)
        for model in models
        for key in keys
        if key in model.spec.keys
    )
    return any_of([*(model.spec.test for model in models), *filters])


def shared_key_order(specs: Sequence[ModelSpec]) -> tuple[str, ...]:
    """Return the longest key sequence, validating that every model follows its order."""
    order = max((spec.keys for spec in specs), key=len)
    for spec in specs:
        if spec.keys != tuple(key for key in order if key in spec.keys):
            raise ValueError(f"the keys {spec.keys} do not follow the order {order}")
    return order


def _materialize_with_means(
    rows: DataFrame,
    specs: Mapping[Hashable, ModelSpec],
    target: str,
    spooler: RollingSpool,
) -> tuple[DataFrame, dict[Hashable, _ModelSlot]]:
    train_filters = list(dict.fromkeys(spec.train for spec in specs.values()))
    materialized_df, metrics = store_for_fitting(
        rows,
        spooler,
        means=array_sql(
            f"avg(IF({cond}, double({quoted(target)}), NULL))" for cond in train_filters
        ),
        counts=array_sql(map(count_where, train_filters)),
        n_unknown=count_missing_targets(target),
    )
    validate_no_missing_targets(target, metrics["n_unknown"])
    slots = {}
    for i, (label, spec) in enumerate(specs.items()):
        filter_index = train_filters.index(spec.train)
        slots[label] = _ModelSlot(
            i, spec, metrics["means"][filter_index], metrics["counts"][filter_index]
        )
    return materialized_df, slots


def _build_slots_from_moments(
    moments: KeyMoments, specs: Mapping[Hashable, ModelSpec]
) -> dict[Hashable, _ModelSlot]:
    slots = {}
    for i, (label, spec) in enumerate(specs.items()):
        slots[label] = slot = _ModelSlot(i, spec, moments.mu, moments.n_train)
        if (
            spec.keys[:1] != (moments.key,)
            or slot.fitted_rows(moments.key) != ModelSpec.train
        ):
            raise ValueError(
                f"model {label!r} does not start with {moments.key!r} fitted on train"
            )
    return slots


def _estimate_effects_from_moments(
    moments: KeyMoments, slots: Sequence[_ModelSlot]
) -> DataFrame:
    """Compute the result of :func:`_estimate_effects` for the first key without scanning rows."""
    residual_sum = f"n_fit * (fit_mean - {double_or_nan(moments.mu)})"
    penalties = (double_or_nan(slot.spec.stages[0].penalty) for slot in slots)
    effects = array_sql(
        f"{residual_sum} / (n_fit + {penalty})" for penalty in penalties
    )
    return moments.rows.filter("n_fit > 0").selectExpr(
        f"key_value AS {quoted(moments.key)}",
        f"{effects} AS {_effects_column(moments.key)}",
        f"array_repeat(n_fit, {len(slots)}) AS counts",
    )


def _estimate_effects(
    rows: DataFrame, key: str, target: str, slots: Sequence[_ModelSlot]
) -> DataFrame:
    """Compute each model's effect (null if it has no rows) and row count per value of ``key``."""
    conditions = [slot.fitted_rows(key) for slot in slots]
    rows = rows.filter(any_of(conditions))
    if len(set(conditions)) == 1:
        conditions = ["true"] * len(slots)
    effects = array_sql(
        slot.estimate(key, target, condition)
        for slot, condition in zip(slots, conditions, strict=True)
    )
    counts = array_sql(map(count_where, conditions))
    return rows.groupBy(quoted(key)).agg(
        F.expr(f"{effects} AS {_effects_column(key)}"), F.expr(f"{counts} AS counts")
    )


def _effects_column(key: str) -> str:
    return quoted(f"_effects_{key}")


def _counts_column(key: str) -> str:
    return quoted(f"_counts_{key}")


def any_of(conditions: Sequence[str]) -> str:
    """Combine the distinct SQL conditions with ``OR``."""
    return " OR ".join(f"({condition})" for condition in dict.fromkeys(conditions))
