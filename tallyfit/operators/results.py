"""An append-only table of model scores."""

from pyspark.sql import DataFrame

from tallyfit.functions.sql_text import quoted
from tallyfit.sources.store import Store


def append_scores(store: Store, scores: DataFrame, table: str = "results") -> DataFrame:
    """Append labelled ``scores`` to a results table and return the full table.

    Columns are matched by name, and those missing on either side are null. Duplicates are kept, so
    every model run is recorded. The append neither reads nor rewrites existing rows.
    """
    with store.change() as transaction:
        transaction.extend(table, scores)
    return store.read(table)


def log_run(
    store: Store, scores: DataFrame, order: str, table: str = "log"
) -> DataFrame:
    """Append like :func:`append_scores`, adding the next ``run_no`` and a sequential ``entry_no``.

    ``entry_no`` starts at 1 and continues across runs. ``scores`` has one row per model. Its
    ``order`` column determines the entry order and is then dropped.
    """
    run_no = store.notes.get(f"{table}_runs", 0) + 1
    entries = scores.selectExpr(
        f"{store.n_rows(table)}L + row_number() OVER (ORDER BY {quoted(order)}) AS entry_no",
        f"{run_no} AS run_no",
        f"* EXCEPT ({quoted(order)})",
    )
    with store.change() as transaction:
        transaction.extend(table, entries)
        transaction.notes[f"{table}_runs"] = run_no
    return store.read(table)
