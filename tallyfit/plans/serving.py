"""Jobs that update saved models and tables and use them to score new events."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.analysis import PENALTY, STANDARD_MODEL
from tallyfit.events import (
    EFFECT_KEYS,
    LOCATION_AND_ACTOR_KEYS,
    TARGET,
    clean_event_type,
    model_frame,
)
from tallyfit.functions.metrics import denoised
from tallyfit.history import EventHistory
from tallyfit.models import promotion
from tallyfit.models.additive import AdditiveModel
from tallyfit.models.running import IncrementalEffects
from tallyfit.plans.inputs import (
    fit_standard_model,
    load_events,
    load_model_inputs,
    load_stored_model,
    mark_holdout,
)
from tallyfit.sources.store import Store
from tallyfit.sources.tables import read_files, read_table, table_files


def fit_and_save_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the standard model, overwrite any saved model, and return the reloaded coefficients."""
    store = Store(spark, output_dir)
    fit_standard_model(spark, data_dir).model().save(store)
    return AdditiveModel.load(Store(spark, store.path)).coefficients()


def score_pending_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict fatalities for pending events with a saved model, and save the predictions.

    An unseen or null key contributes 0 to ``pred`` and makes ``strict_pred`` null.
    """
    model = load_stored_model(spark, data_dir, model_dir)
    pending_df = read_table(spark, data_dir, "pending_events").selectExpr(
        "pending_id", *EFFECT_KEYS
    )
    predictions = model.transform(clean_event_type(pending_df)).select(
        "pending_id",
        "unseen",
        denoised("pred"),
        denoised("IF(unseen = 0, pred, NULL)", "strict_pred"),
    )
    store = Store(spark, output_dir)
    store.save({"predictions": predictions})
    return store.read("predictions")


def upsert_event_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected events into the stored history, and return it."""
    return _build_revised_history(Store(spark, output_dir), data_dir)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed, retrain, and promote the new model only if it scores better.

    ``current`` is the standard model fitted on the original history and ``candidate`` is fitted on
    the revised history. Both are evaluated on the revised test set. Jobs that are given
    ``output_dir`` as their ``model_dir`` score with the model marked ``in_use``.
    """
    store = Store(spark, output_dir)
    original_df = load_model_inputs(spark, data_dir)
    promotion.fit_and_promote(store, original_df, STANDARD_MODEL, TARGET)
    revised_df = mark_holdout(
        model_frame(_build_revised_history(store, data_dir), ["row_id"]), data_dir
    )
    return promotion.promote_best_model(
        store, revised_df.select(original_df.columns), STANDARD_MODEL, TARGET
    )


def refresh_effect_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored effect tables without rereading processed events.

    The batch consists of the files added to the history since the last run, regardless of event
    year. An empty ``output_dir`` is first backfilled with all years before the latest, and the
    latest year becomes the batch. The same full refresh runs if any processed file has been
    rewritten or removed, because the stored totals are then stale.
    """
    files = table_files(spark, data_dir, "conflict_events")
    effects = IncrementalEffects(
        Store(spark, output_dir), LOCATION_AND_ACTOR_KEYS, TARGET
    )
    processed = effects.sources()
    is_incremental = bool(processed) and processed <= files.keys()
    new_files = {
        name: path
        for name, path in files.items()
        if not (is_incremental and name in processed)
    }
    batch_df = model_frame(
        read_files(spark, data_dir, "conflict_events", new_files.values()), []
    )
    if not is_incremental:
        latest_year = batch_df.selectExpr("coalesce(max(year), 0)").first()[0]
        effects.start(batch_df.filter(f"year < {latest_year}"))
        batch_df = batch_df.filter(f"year = {latest_year}")
    effects.add(batch_df, new_files)
    return effects.effects(PENALTY)


def _build_revised_history(store: Store, data_dir: str) -> DataFrame:
    history = EventHistory(store)
    if not history.exists():
        history.start(load_events(store.spark, data_dir))
    history.merge(read_table(store.spark, data_dir, "event_feed"))
    return history.read()
