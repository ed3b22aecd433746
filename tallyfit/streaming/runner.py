"""Write a stream to a :class:`Store` with exactly-once semantics.

Spark replays any micro-batch that it has not recorded as committed. Each batch's writes are
therefore committed together with its batch ID, so replaying a committed batch is a no-op.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyfit.sources.folders import Folder
from tallyfit.sources.store import Change, Store

# Receives a micro-batch, the store as it was before that batch, and the transaction to write to.
BatchWriter = Callable[[DataFrame, Store, Change], None]

AVAILABLE_NOW_TRIGGER = {"availableNow": True}


class StoredStream:
    """A stateless streaming DataFrame paired with a batch writer that keeps all state in the store."""

    def __init__(self, rows: DataFrame, write_batch: BatchWriter):
        self._rows = rows
        self._write_batch = write_batch

    def start(
        self, path: str, trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start the stream, or resume it if ``path`` holds the output of an earlier run."""
        spark = self._rows.sparkSession
        store = Store(spark, path)
        checkpoint_dir = Folder(spark, f"{path}/stream-checkpoint")
        if "last_batch" in store.notes and not checkpoint_dir.names("offsets"):
            # Spark would restart batch IDs at 0, and new batches would be skipped as replays.
            raise FileNotFoundError(
                f"{checkpoint_dir.path} is gone; start over in a new output folder"
            )

        def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= store.notes.get("last_batch", -1):
                return
            with store.change() as transaction:
                self._write_batch(batch_df, store, transaction)
                transaction.notes["last_batch"] = batch_id

        return (
            self._rows.writeStream.foreachBatch(write_batch_once)
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, path: str | None = None) -> Store:
        """Process all available data, stop the query, and return the store with the results."""
        spark = self._rows.sparkSession
        path = Store(spark, path).path
        query = self.start(path)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        store = Store(spark, path)
        if store.version == 0:
            # No input yet: write an empty batch so readers see empty tables instead of missing ones.
            with store.change() as transaction:
                self._write_batch(
                    spark.createDataFrame([], self._rows.schema), store, transaction
                )
        return store
