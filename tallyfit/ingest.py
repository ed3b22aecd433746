"""Ingest CSV records into a stored event table, or convert them into job input tables."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.analysis import SEED, TEST_SHARE
from tallyfit.events import (
    COORDINATE_COLUMNS,
    INTEGER_COLUMNS,
    TARGET,
    clean_records,
    model_frame,
)
from tallyfit.functions.sql_text import count_where
from tallyfit.operators.cleaning import (
    fails_integer,
    matching_column_names,
    cast_integer_columns,
)
from tallyfit.operators.splitting import stratified_split
from tallyfit.sources.csv_folders import read_csv_folder
from tallyfit.sources.store import Store
from tallyfit.sources.tables import column_names, read_table, write_table
from tallyfit.sources.workspace import write_observed

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


def ingest_records(records: DataFrame, store: Store) -> dict[str, int]:
    """Cast and clean the records, then overwrite the ``events`` table in ``store``.

    Returns the number of cast failures (non-null values that became null) per integer or coordinate
    column. Counts are collected during the write, logged, and saved in the store's metadata under
    ``type_failures``.
    """
    cast_columns = [
        name
        for name in (*INTEGER_COLUMNS, *COORDINATE_COLUMNS)
        if name in records.columns
    ]
    with store.change() as txn:
        failure_counts = _write_typed(
            records.drop("n_fields", "n_header_fields"),
            cast_columns,
            clean_records,
            lambda events: txn.replace("events", events),
        )
        txn.notes["type_failures"] = failure_counts
    return failure_counts


def ingest_all_columns(records: DataFrame, store: Store) -> dict[str, int]:
    """Like :func:`ingest_records`, but allow any column name and track failed integer casts by row.

    Undeclared columns remain strings. An extra column lists the integer columns whose non-null
    value became null. It is named ``blanked``, prefixed with underscores as needed to avoid a
    collision, and its name is saved in the store's metadata under ``blanked_column``. The returned
    and stored failure counts are derived from this column.
    """
    integer_columns = sorted(set(INTEGER_COLUMNS) & set(records.columns))
    failure_column = "blanked"
    while failure_column in records.columns:
        failure_column = f"_{failure_column}"
    with store.change() as txn:
        failure_counts = _write_with_failure_counts(
            clean_records(
                records.withColumn(
                    failure_column,
                    matching_column_names(fails_integer, integer_columns),
                )
            ),
            {
                name: f"array_contains({failure_column}, '{name}')"
                for name in integer_columns
            },
            lambda events: txn.replace("events", events),
        )
        txn.notes.update(type_failures=failure_counts, blanked_column=failure_column)
    return failure_counts


def import_history(
    spark: SparkSession,
    csv_path: str,
    data_dir: str,
    seed: int = SEED,
    **csv_options: bool,
) -> dict[str, int]:
    """Import CSV files into a new ``conflict_events`` table and sample its ``holdout_rows``.

    Events are assigned ids and cast, but not cleaned. The holdout is a stratified 10% sample of the
    events eligible for modelling. ``csv_options`` are passed to :func:`read_csv_folder`; an extra
    source column named ``row_id`` is preserved as ``given_row_id``. Returns and logs the number of
    cast failures (non-null values that became null) per integer column.
    """
    _, *columns = column_names("conflict_events")
    records = read_csv_folder(spark, csv_path, columns, path_column=None, **csv_options)
    records = records.withColumnRenamed("row_id", "given_row_id")
    failure_counts = _write_typed(
        records.selectExpr("monotonically_increasing_id() AS row_id", "*"),
        INTEGER_COLUMNS,
        lambda events: cast_integer_columns(events, INTEGER_COLUMNS),
        lambda events: write_table(events, data_dir, "conflict_events"),
    )

    model_df = model_frame(read_table(spark, data_dir, "conflict_events"), ["row_id"])
    split_df = stratified_split(
        model_df.select("row_id", TARGET),
        TARGET,
        "row_id",
        TEST_SHARE,
        {"is_test": seed},
    )
    write_table(split_df.filter("is_test").select("row_id"), data_dir, "holdout_rows")
    return failure_counts


def _write_typed(
    records: DataFrame, columns: Sequence[str], convert: Transform, write: Transform
) -> dict[str, int]:
    """Convert and write the records, counting the values that became null in each column."""
    not_null_flags = {name: f"_given_{name}" for name in columns}
    flagged_df = records.withColumns(
        {flag: F.isnotnull(name) for name, flag in not_null_flags.items()}
    )
    return _write_with_failure_counts(
        convert(flagged_df),
        {name: f"{flag} AND {name} IS NULL" for name, flag in not_null_flags.items()},
        lambda events: write(events.drop(*not_null_flags.values())),
    )


def _write_with_failure_counts(
    events: DataFrame, failure_conditions: Mapping[str, str], write: Transform
) -> dict[str, int]:
    """Write the events, counting and logging how many rows meet each column's failure condition."""
    count_exprs = {
        name: count_where(condition) for name, condition in failure_conditions.items()
    }
    failure_counts = write_observed(events, count_exprs, write).metrics
    if any(failure_counts.values()):
        log.warning(
            "Values that failed their type were stored as null: %s", failure_counts
        )
    return failure_counts
