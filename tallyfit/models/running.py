"""Incrementally update stored effect tables with new batches, without rereading earlier events."""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.models.shrinkage import shrunk_effect, with_overall_mean
from tallyfit.operators.profiling import totals_by_key
from tallyfit.sources.store import Store


class IncrementalEffects:
    """One regularized effect per key value over all batches so far, fitted independently per key.

    Only counts and totals are stored. A batch shifts the overall mean and thus every effect, even
    for values not in the batch, so effects are computed on read to match a full refit.

    A batch is identified by the names of its *sources*, such as its files, rather than by its rows.
    It may therefore contain late-arriving events from any year.
    """

    def __init__(self, store: Store, keys: Sequence[str], target: str):
        self._store = store
        self._keys = keys
        self._target = target

    def sources(self) -> set[str]:
        """Return the sources of all batches already merged into the totals."""
        if "sources" not in self._store:
            return set()
        return {row.source for row in self._store.read("sources").collect()}

    def start(self, df: DataFrame) -> None:
        """Overwrite the stored state with the totals of ``df`` and an empty source list."""
        self._save(self._summarize(df), ())

    def add(self, batch_df: DataFrame, sources: Collection[str]) -> None:
        """Merge a batch into the totals, unless all of its ``sources`` were already processed."""
        processed_sources = self.sources()
        if processed_sources.issuperset(sources):
            return
        if duplicate_sources := processed_sources.intersection(sources):
            raise ValueError(
                f"a part of this batch was added before: {min(duplicate_sources)}"
            )
        totals_df = self._summarize(batch_df)
        if "totals" in self._store:
            totals_df = (
                totals_df.unionByName(
                    self._store.read("totals").withColumn("n_new", F.lit(0))
                )
                .groupBy("key_name", "key_value")
                .agg(
                    *(F.sum(column).alias(column) for column in ("n", "total", "n_new"))
                )
            )
        self._save(totals_df, processed_sources.union(sources))

    def effects(self, penalty: float) -> DataFrame:
        """Return ``key_name, key_value, n, n_new, effect``; ``n_new`` counts latest-batch rows."""
        return with_overall_mean(self._store.read("totals")).select(
            "key_name", "key_value", "n", "n_new", shrunk_effect(penalty)
        )

    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        return totals_by_key(batch_df, self._keys, self._target).selectExpr(
            "*", "n AS n_new"
        )

    def _save(self, totals_df: DataFrame, sources: Collection[str]) -> None:
        sources_table = pa.table({"source": pa.array(sorted(sources), pa.string())})
        self._store.save(
            {
                "totals": totals_df,
                "sources": self._store.spark.createDataFrame(sources_table),
            }
        )
