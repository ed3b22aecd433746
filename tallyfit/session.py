"""Spark session with settings tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative fits checkpoint every step, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics are delivered as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # One fit generates more classes than Spark caches by default, and later fits can reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each expression costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SETTINGS``. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyfit").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
