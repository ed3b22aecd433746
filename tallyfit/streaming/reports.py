"""Streaming jobs on the event report feed, which has unordered, at-least-once delivery.

A duplicate may arrive arbitrarily late, so any watermark could change the results. Without one,
Spark's ``dropDuplicates`` would keep every ID in executor state and shuffle all copies of a report
to one task. These jobs instead deduplicate each batch against the stored table, which is sorted by
ID so that only the ranges around the batch's IDs are read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.events import (
    EFFECT_KEYS,
    TARGET,
    clean_event_type,
    model_frame,
    rejection_reason,
)
from tallyfit.functions.metrics import denoised
from tallyfit.history import REPORT_ORDER_COLUMNS, add_reported_micros
from tallyfit.models.additive import AdditiveModel
from tallyfit.models.shrinkage import shrunk_effect, with_overall_mean
from tallyfit.operators.revisions import get_new_records, get_newer_versions
from tallyfit.sources.store import Change, Store
from tallyfit.streaming.runner import StoredStream

_MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_DAY = timedelta(days=1) // _MICROSECOND


def clean_reports(feed: DataFrame) -> StoredStream:
    """Clean and deduplicate valid reports and append them to the ``reports`` table."""

    def process_batch(batch: DataFrame, store: Store, txn: Change) -> None:
        txn.append(
            "reports", _get_new_reports(batch, store, "reports"), sorted_by="report_id"
        )

    return StoredStream(model_frame(feed, ["report_id", "row_id"]), process_batch)


def score_reports(feed: DataFrame, model: AdditiveModel) -> StoredStream:
    """Append each report's ``pred`` and ``residual`` to the ``scores`` table exactly once."""
    reports = clean_event_type(
        feed.selectExpr("report_id", "row_id", *EFFECT_KEYS, TARGET)
    )

    def process_batch(batch: DataFrame, store: Store, txn: Change) -> None:
        scores = model.transform(_get_new_reports(batch, store, "scores")).select(
            "report_id",
            "row_id",
            denoised("pred"),
            denoised(f"{TARGET} - pred", "residual"),
        )
        txn.append("scores", scores, sorted_by="report_id")

    return StoredStream(reports, process_batch)


def track_weekly_errors(
    feed: DataFrame, model: AdditiveModel, max_delay: timedelta
) -> StoredStream:
    """Maintain running error totals per week and country for :func:`weekly_errors`.

    Only valid reports received within ``max_delay`` of their report time are included. Unlike a
    watermark, this lateness check is per record and does not depend on arrival order.
    """
    # Epoch days are UTC days, regardless of the session time zone.
    epoch_day = f"(reported_micros - pmod(reported_micros, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}"
    on_time_reports = (
        add_reported_micros(feed)
        .filter(
            f"unix_micros(received_at) - reported_micros <= {max_delay // _MICROSECOND}"
        )
        .selectExpr(
            "*", f"trunc(date_from_unix_date(int({epoch_day})), 'week') AS week_start"
        )
    )
    reports = model_frame(on_time_reports, ["report_id", "week_start"]).selectExpr(
        "report_id", "week_start", *EFFECT_KEYS, TARGET
    )

    def process_batch(batch: DataFrame, store: Store, txn: Change) -> None:
        errors = model.transform(_get_new_reports(batch, store, "errors")).selectExpr(
            "report_id", "week_start", "country", f"{TARGET} - pred AS error"
        )
        deltas = txn.append("errors", errors, sorted_by="report_id").selectExpr(
            "* EXCEPT (report_id)", "error * error AS squared_error", "1L AS n"
        )
        totals = _merge_with_stored_totals(
            store, "error_sums", deltas, by=["week_start", "country"]
        )
        txn.replace("error_sums", totals)

    return StoredStream(reports, process_batch)


def weekly_errors(store: Store) -> DataFrame:
    """Return ``n``, ``rmse`` and ``bias`` per week and country as of the last committed batch."""
    return store.read("error_sums").select(
        "week_start",
        "country",
        "n",
        denoised("sqrt(squared_error / n)", "rmse"),
        denoised("error / n", "bias"),
    )


def track_country_effects(feed: DataFrame, penalty: float) -> StoredStream:
    """Incrementally update ``effects`` to match a full refit on each event's latest report.

    A newer report retracts the previous version's fatalities from that version's country totals
    and, if valid, adds its own. Duplicate and stale reports are ignored.
    """
    reports = add_reported_micros(feed).select(
        "row_id",
        *REPORT_ORDER_COLUMNS,
        "country",
        TARGET,
        rejection_reason().isNull().alias("kept"),
    )

    def process_batch(batch: DataFrame, store: Store, txn: Change) -> None:
        applied = (
            store.read("applied").drop("previous")
            if "applied" in store
            else batch.limit(0)
        )
        updates = get_newer_versions(batch, applied, "row_id", REPORT_ORDER_COLUMNS)
        updates = txn.append("applied", updates, sorted_by="row_id")
        additions = updates.filter("kept").selectExpr(
            "country", "1L AS n", f"{TARGET} AS total"
        )
        retractions = updates.filter("previous.kept").selectExpr(
            "previous.country", "-1L", f"-bigint(previous.{TARGET})"
        )
        totals = _merge_with_stored_totals(
            store, "effects", additions.union(retractions), by=["country"]
        )
        effects = with_overall_mean(totals.filter("n > 0")).select(
            "*", shrunk_effect(penalty)
        )
        txn.replace("effects", effects)

    return StoredStream(reports, process_batch)


def _get_new_reports(batch: DataFrame, store: Store, table: str) -> DataFrame:
    return get_new_records(
        batch, store.read(table) if table in store else None, "report_id"
    )


def _merge_with_stored_totals(
    store: Store, table: str, deltas: DataFrame, by: list[str]
) -> DataFrame:
    """Sum the non-key columns of ``deltas`` per ``by``, adding any existing totals in ``table``."""
    if table in store:
        deltas = deltas.unionByName(store.read(table).selectExpr(*deltas.columns))
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}") for name in deltas.columns if name not in by
    )
    return deltas.groupBy(*by).agg(*sum_exprs)
