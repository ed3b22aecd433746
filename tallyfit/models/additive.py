"""Scoring and persistence for fitted additive models."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.metrics import denoised
from tallyfit.functions.sql_text import double_or_nan, literal, quoted
from tallyfit.models.spec import ModelSpec, Stage
from tallyfit.operators.lookup import LookupTable, join_lookup_tables
from tallyfit.sources.store import Store
from tallyfit.sources.tables import create_small_df

COEFFICIENTS_SCHEMA = (
    "stage INT, key_name STRING, key_value STRING, effect DOUBLE, n BIGINT"
)
# Name used in the store when a model is saved without one.
DEFAULT_MODEL_NAME = "model"


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: training mean ``mu`` and a lookup table of ``effect`` and ``n`` per key."""

    spec: ModelSpec
    mu: float | None
    n_train: int
    effects: Mapping[str, LookupTable]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``mu``, each ``<key>_effect``, the number of ``unseen`` values, and ``pred``."""
        effect_cols = {key: f"_found_{i}" for i, key in enumerate(self.effects)}
        lookups = (
            table.select(f"coalesce(effect, double('NaN')) AS {effect_cols[key]}")
            for key, table in self.effects.items()
        )
        output_exprs = prediction_columns(self.mu, effect_cols, self.spec.strict)
        return join_lookup_tables(df, lookups).selectExpr(
            *map(quoted, df.columns), *output_exprs
        )

    def coefficients(self) -> DataFrame:
        """Return all coefficients. Stage 0 is the mean, with ``mu`` as its key name and value."""
        dfs = [
            table.rows.selectExpr(
                f"{stage} AS stage",
                f"{literal(key)} AS key_name",
                f"string({quoted(key)}) AS key_value",
                "effect",
                "n",
            )
            for stage, (key, table) in enumerate(self.effects.items(), start=1)
        ]
        spark = dfs[0].sparkSession if dfs else SparkSession.active()
        mean_df = create_small_df(
            spark, [(0, "mu", "mu", self.mu, self.n_train)], COEFFICIENTS_SCHEMA
        )
        return reduce(DataFrame.unionByName, dfs, mean_df).withColumn(
            "effect", denoised("effect")
        )

    def save(self, store: Store, **other_tables: DataFrame) -> None:
        """Overwrite the model and any additional tables in ``store`` in a single commit."""
        self.save_as(DEFAULT_MODEL_NAME, store, other_tables, in_use=DEFAULT_MODEL_NAME)

    def save_as(
        self,
        name: str,
        store: Store,
        tables: Mapping[str, DataFrame],
        in_use: str,
        **metadata: Any,
    ) -> None:
        """Save the model alongside any others and mark ``in_use`` as active in the same commit."""
        model_metadata = {
            "spec": asdict(self.spec),
            "mu": self.mu,
            "n_train": self.n_train,
            "size_bytes": {
                key: table.size_bytes for key, table in self.effects.items()
            },
        }
        effects = {
            _table_name(name, key): table.rows for key, table in self.effects.items()
        }
        store.save(
            {**effects, **tables}, in_use=in_use, **{name: model_metadata}, **metadata
        )

    @classmethod
    def load(cls, store: Store, name: str | None = None) -> "AdditiveModel":
        """Load the named model from ``store``, defaulting to the active model."""
        name = name or store.notes.get("in_use", DEFAULT_MODEL_NAME)
        if name not in store.notes:
            raise FileNotFoundError(
                f"{store.path} holds no model under the name {name!r}"
            )
        meta = store.notes[name]
        stages = tuple(
            Stage(**stage | {"adds_back": tuple(stage["adds_back"])})
            for stage in meta["spec"]["stages"]
        )
        spec = ModelSpec(**meta["spec"] | {"stages": stages})
        effects = {
            key: LookupTable(
                store.read(_table_name(name, key)), (key,), meta["size_bytes"][key]
            )
            for key in spec.keys
        }
        return cls(spec, meta["mu"], meta["n_train"], effects)


def effect_term(effect: str, strict: bool) -> str:
    """Return SQL for a joined effect's contribution to the prediction.

    The effect is null for an unseen value. An effect that could not be computed is encoded as NaN,
    which propagates through sums and means where null would be skipped, and becomes null on output.
    """
    return f"coalesce({effect}, {double_or_nan(None if strict else 0)})"


def prediction_sql(mu: float | None, effects: Iterable[str], strict: bool) -> str:
    """Return SQL for the mean plus the joined effects, which is NaN if there is no prediction."""
    return " + ".join(
        [double_or_nan(mu), *(effect_term(effect, strict) for effect in effects)]
    )


def prediction_columns(
    mu: float | None, effects: Mapping[str, str], strict: bool
) -> list[str]:
    """Return SQL for the columns :meth:`AdditiveModel.transform` adds, given each key's effect."""
    unseen_count_sql = " + ".join(
        f"int({effect} IS NULL)" for effect in effects.values()
    )
    return [
        f"double({literal(mu)}) AS mu",
        *(
            f"nanvl({sql}, NULL) AS {quoted(f'{key}_effect')}"
            for key, sql in effects.items()
        ),
        f"{unseen_count_sql or 0} AS unseen",
        f"nanvl({prediction_sql(mu, effects.values(), strict)}, NULL) AS pred",
    ]


def _table_name(model_name: str, key: str) -> str:
    return (
        f"{key}_effects"
        if model_name == DEFAULT_MODEL_NAME
        else f"{model_name}_{key}_effects"
    )
