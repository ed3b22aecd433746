"""Encode key values as integer ids to make events cheaper to shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from tallyfit.functions.sql_text import array_sql, count_where, literal
from tallyfit.operators.lookup import (
    LookupTable,
    join_lookup_tables,
    is_hot_key,
    size_in_bytes,
)
from tallyfit.operators.profiling import group_count, unpivot_keys
from tallyfit.sources.workspace import RollingSpool, checkpoint


@dataclass(frozen=True)
class IndexedRows:
    """Events with key values encoded as ids. Keys are referenced by their index in fitting order.

    Attributes:
        keys: The names of the encoded key columns.
        values: ``key_name``, ``key_value``, ``n`` and ``id`` of each value in the training set.
        n_values: The cardinality of each key in the training set.
        n_train: The number of training rows.
        rows: The events with each key replaced by ``id_<index>``, which is null for unseen values.
    """

    keys: Sequence[str]
    values: DataFrame
    n_values: Sequence[int]
    n_train: int
    rows: DataFrame

    @classmethod
    def number(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        train_filter: str,
        spooler: RollingSpool,
    ) -> Self:
        """Index the string columns ``keys`` of a materialized ``df`` by their training values."""
        counts_df = group_count(
            unpivot_keys(df.filter(train_filter), keys), "key_name", "key_value"
        )
        key_filters = [f"key_name = {literal(key)}" for key in keys]
        values_df, metrics = checkpoint(
            counts_df.selectExpr("*", "monotonically_increasing_id() AS id"),
            n_values=array_sql(map(count_where, key_filters)),
            n_train=f"coalesce(sum(n), 0) div {len(keys)}",
            size_bytes=array_sql(
                size_in_bytes(counts_df, condition) for condition in key_filters
            ),
        )
        id_lookups = (
            LookupTable(
                values_df.filter(key_filters[i]),
                ("key_value",),
                metrics["size_bytes"][i],
            )
            .select(f"id AS id_{i}")
            .keyed_by(key)
            for i, key in enumerate(keys)
        )
        df = spooler.spool(join_lookup_tables(df, id_lookups).drop(*keys)).rows
        return cls(keys, values_df, metrics["n_values"], metrics["n_train"], df)

    @property
    def places(self) -> range:
        """The indices of all keys."""
        return range(len(self.keys))

    def by_id(
        self,
        df: DataFrame,
        key_indices: Sequence[int],
        n_numbers: int,
        n_lookups: int = 1,
    ) -> LookupTable:
        """Wrap a materialized ``df`` as a lookup table for the values of the given keys.

        Each row holds an ``id`` and ``n_numbers`` doubles.
        """
        size_bytes = sum(self.n_values[i] for i in key_indices) * 8 * (5 + n_numbers)
        lookup = LookupTable(
            df, ("id",), size_bytes, null_keys=False, n_lookups=n_lookups
        )
        return (
            lookup
            if lookup.broadcastable
            else replace(lookup, hot_hashes=self._hot_hashes)
        )

    @cached_property
    def _hot_hashes(self) -> list[int]:
        """Hot key hashes, derived from the known value counts to avoid scanning events or pairs."""
        hot_df = self.values.filter(is_hot_key("n", str(self.n_train))).selectExpr(
            "xxhash64(id)"
        )
        return [row[0] for row in hot_df.collect()]
