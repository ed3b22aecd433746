"""MLlib estimators stacked on group effects.

Keys with millions of values cannot be one-hot encoded, so each key is target-encoded with its shrunk
effect. The estimator is trained on out-of-fold effects to prevent target leakage, which would make
rare values look far more predictive than they are on new events.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import array_sql, literal, quoted
from tallyfit.models.additive import AdditiveModel
from tallyfit.models.fitting import fit_models
from tallyfit.models.spec import ModelSpec
from tallyfit.sources.workspace import spool

N_FOLDS = 5
RIDGE = 0.01


@dataclass(frozen=True)
class StackedModel:
    """An additive model that encodes the keys, and a fitted SQL formula over its effects."""

    encoder: AdditiveModel
    formula: str

    def transform(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction as ``output_column``. It is never null, even for unseen or null keys."""
        return self.encoder.transform(df).selectExpr(
            *map(quoted, df.columns), f"{self.formula} AS {quoted(output_column)}"
        )


def fit_regressor(
    train: DataFrame, keys: Sequence[str], target: str, id_column: str, penalty: float
) -> StackedModel:
    """Fit a ridge regression for ``target``, clipping predictions to its observed range.

    The features are the effects plus interaction terms: each effect times the sum of the earlier
    ones. This lets a key have a multiplicative effect on the count.
    """
    effects = _effects(keys)
    interactions = [
        f"{effects[i]} * ({' + '.join(effects[:i])})" for i in range(1, len(effects))
    ]
    encoder, encoded_df = _cross_fit(train, keys, target, id_column, penalty)
    formula = _fit_learner_as_sql(
        encoded_df,
        target,
        [*effects, *interactions],
        LinearRegression(solver="normal", regParam=RIDGE),
        lambda score, low, high: f"greatest({literal(low)}, least({literal(high)}, {score}))",
    )
    return StackedModel(encoder, formula)


def fit_classifier(
    train: DataFrame, keys: Sequence[str], target: str, id_column: str, penalty: float
) -> StackedModel:
    """Fit a logistic regression that predicts the probability that a 0/1 ``target`` is 1."""
    encoder, encoded_df = _cross_fit(train, keys, target, id_column, penalty)
    formula = _fit_learner_as_sql(
        encoded_df,
        target,
        _effects(keys),
        LogisticRegression(family="binomial", regParam=RIDGE / 10, tol=1e-5),
        lambda score, low, high: f"1 / (1 + exp(-({score})))",
    )
    return StackedModel(encoder, formula)


def _effects(keys: Sequence[str]) -> list[str]:
    return [f"coalesce({quoted(f'{key}_effect')}, 0D)" for key in keys]


def _cross_fit(
    train: DataFrame, keys: Sequence[str], target: str, id_column: str, penalty: float
) -> tuple[AdditiveModel, DataFrame]:
    """Return the full-data model and the rows with out-of-fold effects, from one combined fit."""
    fold_expr = f"pmod(xxhash64({quoted(id_column)}), {N_FOLDS}) AS _fold"
    specs = {
        fold: ModelSpec.of(
            keys, penalty, train=f"_fold <> {fold}", test=f"_fold = {fold}"
        )
        for fold in range(N_FOLDS)
    }
    specs["all"] = ModelSpec.of(keys, penalty, train="true", test="false")
    fit = fit_models(
        train.selectExpr(*map(quoted, keys), quoted(target), fold_expr), specs, target
    )
    return fit.model("all"), fit.held_out_effects()


def _fit_learner_as_sql(
    encoded_df: DataFrame,
    target: str,
    features: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
    inverse_link: Callable[[str, float, float], str],
) -> str:
    """Fit ``estimator`` and return its prediction as a SQL expression.

    ``inverse_link`` builds that expression from the linear score and the target's min and max.
    """
    train_df, bounds = spool(
        encoded_df.selectExpr(
            f"double({quoted(target)}) AS label", f"{array_sql(features)} AS features"
        ),
        low="coalesce(min(label), 0)",
        high="coalesce(max(label), 0)",
    )
    if bounds["low"] == bounds["high"]:
        return literal(bounds["low"])
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("features")))
    )
    terms = (
        f"{literal(weight)} * {feature}"
        for weight, feature in zip(model.coefficients.toArray(), features, strict=True)
    )
    return inverse_link(
        " + ".join([literal(model.intercept), *terms]), bounds["low"], bounds["high"]
    )
