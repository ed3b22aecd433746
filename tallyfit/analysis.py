"""Compare ten models that predict fatalities from country, event type, location and actors.

Six plain models start from the mean and add one effect at a time. Four regularized models start
from a country effect that is shrunk with a tuned penalty, and exclude the event type.

The *classic* protocol has two known flaws, preserved for comparability with published results:
every effect after country is fitted on the test set, and the regularized ``actor1`` effect is
fitted with the wrong sign on the location effect. The *train-only* protocol has neither flaw, so
use it to estimate how well a model generalizes to new events.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.events import (
    EFFECT_KEYS,
    MODEL_COLUMNS,
    OUTLIER_LIMIT,
    TARGET,
    clean_records,
    select_complete_events,
)
from tallyfit.functions.sql_text import literal, quoted
from tallyfit.models.fitting import FitResult, fit_models
from tallyfit.models.spec import ModelSpec, Stage
from tallyfit.models.training_rows import ROW_NO, store_for_fitting
from tallyfit.models.tuning import KeyMoments, select_best_penalty, holdout_curve
from tallyfit.operators.cleaning import drop_outliers
from tallyfit.operators.splitting import stratified_split
from tallyfit.sources.store import Store
from tallyfit.sources.workspace import checkpoint

TEST_SHARE = Fraction(1, 10)
SEED = 1
PENALTY_GRID = tuple(step / 4 for step in range(81))
# Default penalty for jobs that do not tune their own.
PENALTY = 16

# The persisted scoring model: five regularized effects, fitted on the training set only.
STANDARD_MODEL = ModelSpec.of(EFFECT_KEYS, PENALTY)

PLAIN = "plain"
REGULARIZED = "regularized"
PLAIN_METHODS = (
    "model_baseline",
    "model_country",
    "model_event",
    "model_location",
    "model_actor1",
    "model_actor2",
)
REGULARIZED_METHODS = (
    "model_reg_country",
    "model_reg_location",
    "model_reg_actor1",
    "model_reg_actor2",
)
RESUMABLE_STAGES = ("split", "plain_models", "tuning", "regularized_models")


def plain_models() -> ModelSpec:
    """Return the classic protocol's full plain model; its stage prefixes are the smaller models."""
    later_stages = (Stage(key, fit_on_test=True) for key in EFFECT_KEYS[1:])
    return ModelSpec((Stage("country"), *later_stages), strict=True)


def regularized_models(lam: float | None, slip: bool = True) -> ModelSpec:
    """Return the classic protocol's full regularized model; ``slip`` reproduces the sign error."""
    stages = (
        Stage("country", penalty=lam),
        Stage("location", fit_on_test=True),
        Stage("actor1", fit_on_test=True, adds_back=("location",) if slip else ()),
        Stage("actor2", fit_on_test=True),
    )
    return ModelSpec(stages, strict=True)


def to_train_only_spec(spec: ModelSpec) -> ModelSpec:
    """Convert ``spec`` to the train-only protocol, keeping its keys and penalties.

    Each effect is fitted on the training set and subtracted from the residual. Unseen values get 0.
    """
    return ModelSpec(tuple(Stage(stage.key, stage.penalty) for stage in spec.stages))


@dataclass(frozen=True)
class ModelComparison:
    """The tuning ``curve``, the chosen ``lam``, both model families, and their ``leaderboard``."""

    curve: DataFrame
    lam: float | None
    fit: FitResult
    leaderboard: DataFrame


def select_complete_records(
    records: DataFrame, id_column: str | None = "id"
) -> DataFrame:
    """Clean CSV records and return the ``id`` and modelling columns of complete records.

    For files without an ``id_column``, pass ``None`` to use a content hash as the id.
    """
    content_hash_sql = f"md5(to_json(struct({', '.join(MODEL_COLUMNS)})))"
    record_id = F.expr(quoted(id_column) if id_column else content_hash_sql)
    return select_complete_events(
        clean_records(records).withColumn("id", record_id), ["id"]
    )


def split_train_test(complete_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Drop outliers and flag a stratified 10% sample as ``is_test``.

    Expects the output of :func:`select_complete_records`.
    """
    filtered_df = drop_outliers(complete_df, TARGET, OUTLIER_LIMIT)
    return stratified_split(filtered_df, TARGET, "id", TEST_SHARE, {"is_test": seed})


def compute_country_moments(split_df: DataFrame) -> KeyMoments:
    """Compute the single aggregation shared by the tuning curve, mean and country effects."""
    return KeyMoments.measure(split_df, "country", TARGET)


def tuning_curve(split_df: DataFrame, strict: bool = True) -> DataFrame:
    """Return the test ``rmse`` of the regularized country model for each ``lam`` in the grid."""
    return holdout_curve(split_df, "country", TARGET, PENALTY_GRID, strict)


def materialize_split(
    split_df: DataFrame, keys: Sequence[str] = EFFECT_KEYS
) -> DataFrame:
    """Materialize the data for tuning and fitting on ``keys`` to avoid recomputing the split."""
    return store_for_fitting(_prune_columns(split_df, keys)).rows


def fit_families(
    split_df: DataFrame,
    families: Mapping[str, ModelSpec],
    moments: KeyMoments | None = None,
) -> FitResult:
    """Fit the ``PLAIN`` family, the ``REGULARIZED`` family, or both in shared data passes."""
    keys = [key for spec in families.values() for key in spec.keys]
    return fit_models(_prune_columns(split_df, keys), families, TARGET, moments=moments)


def leaderboard(
    fit: FitResult, lam: float | None, sides: Sequence[str] = ("test",)
) -> DataFrame:
    """Return ``step``, ``method``, ``lam`` and ``<side>_rmse`` for each fitted model."""
    is_plain_sql = f"model = '{PLAIN}'"
    return (
        fit.scores_by_stage(sides)
        .filter(f"{is_plain_sql} OR n_stages > 0")
        .selectExpr(
            f"n_stages + IF({is_plain_sql}, 1, {len(PLAIN_METHODS)}) AS step",
            f"{literal([*PLAIN_METHODS, *REGULARIZED_METHODS])}[step - 1] AS method",
            f"IF({is_plain_sql}, NULL, double({literal(lam)})) AS lam",
            *(f"{side}_rmse" for side in sides),
        )
    )


def get_classic_scores(fit: FitResult, lam: float | None) -> DataFrame:
    """Return the :func:`leaderboard` with the test error as its only metric, named ``rmse``."""
    return leaderboard(fit, lam).withColumnRenamed("test_rmse", "rmse")


def compare_models(split_df: DataFrame) -> ModelComparison:
    """Tune the penalty, then fit and score all ten models using the classic protocol."""
    split_df = materialize_split(split_df)
    moments = compute_country_moments(split_df)
    curve_df = checkpoint(moments.curve(PENALTY_GRID, strict=True)).rows
    lam = select_best_penalty(curve_df).lam
    families = {PLAIN: plain_models(), REGULARIZED: regularized_models(lam)}
    fit = fit_families(split_df, families, moments)
    return ModelComparison(curve_df, lam, fit, get_classic_scores(fit, lam))


def compare_models_on_train(split_df: DataFrame) -> DataFrame:
    """Return the train-only protocol's leaderboard, with ``train_rmse`` and ``test_rmse``."""
    split_df = materialize_split(split_df)
    moments = compute_country_moments(split_df)
    lam = select_best_penalty(moments.curve(PENALTY_GRID)).lam
    families = {
        PLAIN: to_train_only_spec(plain_models()),
        REGULARIZED: to_train_only_spec(regularized_models(lam)),
    }
    return leaderboard(
        fit_families(split_df, families, moments), lam, sides=("train", "test")
    )


def run_resumable(
    store: Store, read_records: Callable[[], DataFrame], stop_after: str | None = None
) -> None:
    """Run the ``RESUMABLE_STAGES`` whose output is not yet in ``store``.

    A stage's output is committed only when complete, so an interrupted stage is simply rerun.
    ``read_records`` is called only if the split is missing. Each score is tagged with the
    ``run_no`` that computed it; a run with no pending stages is a no-op and does not increment it.
    """
    if stop_after not in (None, *RESUMABLE_STAGES):
        raise ValueError(f"{stop_after!r} is none of the stages {RESUMABLE_STAGES}")
    run_no = store.notes.get("run_no", 0) + 1

    def score_family(
        family: str, spec: ModelSpec, lam: float | None = None
    ) -> DataFrame:
        fit = fit_families(store.read("split"), {family: spec})
        return get_classic_scores(fit, lam).selectExpr("*", f"{run_no} AS run_no")

    def score_regularized_family() -> DataFrame:
        lam = select_best_penalty(store.read("tuning")).lam
        return score_family(REGULARIZED, regularized_models(lam), lam)

    stage_builders = {
        "split": lambda: split_train_test(select_complete_records(read_records())),
        "plain_models": lambda: score_family(PLAIN, plain_models()),
        "tuning": lambda: tuning_curve(store.read("split")),
        "regularized_models": score_regularized_family,
    }
    for stage in RESUMABLE_STAGES:
        if stage not in store:
            store.save({stage: stage_builders[stage]()}, run_no=run_no)
        if stage == stop_after:
            return


def read_leaderboard(store: Store) -> DataFrame:
    """Read the ten model scores written by a completed :func:`run_resumable`."""
    return store.read("plain_models").unionByName(store.read("regularized_models"))


def _prune_columns(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return split_df.drop(*set(split_df.columns) - {*keys, TARGET, "is_test", ROW_NO})
