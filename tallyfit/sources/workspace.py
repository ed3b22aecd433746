"""Intermediate tables, stored in the cluster's shared directory to survive executor loss.

:func:`checkpoint` and :func:`spool` both truncate a plan's lineage. Both can also evaluate
aggregates during the write, which avoids a separate pass for a mean or a row count.
"""

import tempfile
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import quoted
from tallyfit.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Observed metrics are delivered as a listener event, which a busy application may drop.
METRICS_PATIENCE_SECONDS = 30

_scratch_roots: dict[str, Folder] = {}
_spools: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = WeakKeyDictionary()


class StoredTable(NamedTuple):
    """A table read back from storage, with the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]


class RollingSpool:
    """Spools successive versions of an iteratively updated table, retaining only the latest."""

    def __init__(self):
        self._last: list[DataFrame] = []

    def spool(self, rows: DataFrame, **metrics: str) -> StoredTable:
        """Write the next version with :func:`spool`, then delete the previous one."""
        stored = spool(rows, **metrics)
        release_spool(*self._last)
        self._last = [stored.rows]
        return stored


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder; the executors of
    a cluster could not see it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyfit-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for files deleted on application exit."""
    return f"{_scratch_root(spark).path}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, **metrics: str) -> StoredTable:
    """Store a summary table as a reliable checkpoint. ``metrics`` are named SQL aggregates."""
    shared_folder(rows.sparkSession)
    return write_observed(rows, metrics, lambda observed_df: observed_df.checkpoint())


def spool(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
    **metrics: str,
) -> StoredTable:
    """Materialize an event-level table as Parquet, so later passes benefit from column pruning."""
    spark = rows.sparkSession
    root = _scratch_root(spark)
    name = f"spool-{uuid.uuid4().hex}"
    path = f"{root.path}/{name}"

    def write_parquet(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=codec
        )
        stored_df = spark.read.schema(rows.schema).parquet(path)
        _spools[stored_df] = root, name
        return stored_df

    return write_observed(rows, metrics, write_parquet)


def release_spool(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`spool`. Call after their last read.

    Any other DataFrame is ignored, including one derived from a spooled DataFrame.
    """
    for df in dfs:
        if df in _spools:
            root, name = _spools.pop(df)
            root.remove(name)


def write_bucketed(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n_buckets: int
) -> DataFrame:
    """Write ``rows`` as a bucketed table, so joins on ``keys`` shuffle only the other side.

    Each bucket is sorted by ``order``, which enables data skipping for filters on those columns.
    """
    spark = rows.sparkSession
    name = f"tallyfit_{uuid.uuid4().hex}"
    writer = (
        rows.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*order)
    )
    writer.saveAsTable(name, "parquet", path=scratch_folder(spark, "buckets"))
    # Bucketing metadata requires a catalog entry, but the DataFrame stays valid after the drop.
    bucketed_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


def write_observed(
    rows: DataFrame,
    metrics: Mapping[str, str],
    write_fn: Callable[[DataFrame], DataFrame],
) -> StoredTable:
    """Store ``rows`` with ``write_fn`` and evaluate the named SQL aggregates in the same pass."""
    if not metrics:
        return StoredTable(write_fn(rows), {})
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {quoted(name)}") for name, sql in metrics.items()]
    stored_df = write_fn(rows.observe(observation, *aggregates))
    if _wait_for_metrics(observation):
        return StoredTable(stored_df, observation.get)
    fallback_df = stored_df if set(rows.columns) <= set(stored_df.columns) else rows
    return StoredTable(stored_df, fallback_df.agg(*aggregates).first().asDict())


def _wait_for_metrics(observation: Observation) -> bool:
    """Return whether metrics arrive before the timeout; ``Observation.get`` can block forever."""
    future = observation._jo.future()
    deadline = time.monotonic() + METRICS_PATIENCE_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.002)
    return False


def _scratch_root(spark: SparkSession) -> Folder:
    shared_dir = shared_folder(spark)
    if shared_dir not in _scratch_roots:
        root = Folder(spark, f"{shared_dir}/scratch-{uuid.uuid4().hex}")
        root.create_for_this_run()
        _scratch_roots[shared_dir] = root
    return _scratch_roots[shared_dir]
