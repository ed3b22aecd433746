"""Merge-on-read event history, updated by reports that insert or correct events.

A merge appends only reports that cause a change, and reads apply these revisions to the base table.
Both tables are sorted by id, so a merge scans only the affected id ranges and its cost scales with
the reports rather than the history. :meth:`EventHistory.compact` merges revisions into the base.
"""

from pyspark.sql import DataFrame

from tallyfit.events import MODEL_COLUMNS
from tallyfit.operators.revisions import newest, get_newer_versions
from tallyfit.sources.store import Store
from tallyfit.sources.workspace import checkpoint

# Reports are ordered by timestamp; on a tie, the one with the higher id is the later report.
REPORT_ORDER_COLUMNS = ("reported_micros", "report_id")


def add_reported_micros(reports: DataFrame) -> DataFrame:
    """Add ``reported_micros``, an epoch value that unlike a timestamp is storable for any year."""
    return reports.selectExpr("*", "unix_micros(reported_at) AS reported_micros")


class EventHistory:
    """The modelling columns of all events, keyed by ``row_id`` and saved in a :class:`Store`."""

    def __init__(self, store: Store):
        self._store = store

    def exists(self) -> bool:
        """Return whether the history has been initialized."""
        return "base" in self._store

    def start(self, events: DataFrame) -> None:
        """Initialize or overwrite the history with ``events``. Any report supersedes these rows."""
        null_report_columns = (
            f"bigint(NULL) AS {name}" for name in REPORT_ORDER_COLUMNS
        )
        self._rebase(
            events.selectExpr(
                "row_id", *MODEL_COLUMNS, *null_report_columns, "'kept' AS outcome"
            )
        )

    def merge(self, reports: DataFrame) -> None:
        """Upsert each event's latest report, unless the stored version is at least as recent."""
        incoming_df = add_reported_micros(reports).selectExpr(
            "row_id", *MODEL_COLUMNS, *REPORT_ORDER_COLUMNS
        )
        versions_df = self._store.read("base").unionByName(
            self._store.read("revisions")
        )
        existing_df = versions_df.selectExpr("row_id", *REPORT_ORDER_COLUMNS, "outcome")
        upserts_df = get_newer_versions(
            incoming_df, existing_df, "row_id", REPORT_ORDER_COLUMNS
        ).selectExpr(
            "* EXCEPT (previous)",
            "IF(previous.outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
        )
        upserts_df, metrics = checkpoint(upserts_df, n="count(*)")
        if metrics["n"]:
            with self._store.change() as txn:
                txn.append("revisions", upserts_df)

    def read(self) -> DataFrame:
        """Return the current events, each with its applied ``report_id`` and ``outcome``.

        ``outcome`` is ``kept``, ``updated`` or ``inserted``, relative to the initial load.
        """
        return self._current().drop("reported_micros")

    def compact(self) -> None:
        """Rewrite the base table with all revisions applied. :meth:`read` results are unchanged."""
        self._rebase(self._current())

    def _current(self) -> DataFrame:
        revisions_df = self._store.read("revisions")
        revised_ids_df = revisions_df.select("row_id").distinct()
        unchanged_df = self._store.read("base").join(
            revised_ids_df, "row_id", "left_anti"
        )
        return unchanged_df.unionByName(
            newest(revisions_df, "row_id", REPORT_ORDER_COLUMNS)
        )

    def _rebase(self, events: DataFrame) -> None:
        with self._store.change() as txn:
            txn.replace("base", events, sorted_by="row_id")
            txn.replace("revisions", events.filter("false"), sorted_by="row_id")
