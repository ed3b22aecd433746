"""Pairwise co-occurrence counts of key values in the training rows.

These counts form the sparse normal equations of an additive model, so fitting does not need to
rescan the events. The contribution of other keys' effects to a value's rows takes one join and one
sum over integer ids, whereas the events would need a string join for every key. This pays off for
fits with many iterations.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from tallyfit.models.numbering import IndexedRows
from tallyfit.models.training_rows import store_residuals
from tallyfit.operators.lookup import (
    BucketedEvents,
    LookupTable,
    choose_partition_count,
)
from tallyfit.operators.profiling import group_totals
from tallyfit.sources.workspace import RollingSpool, spool


class Overlaps(IndexedRows):
    """An indexed split whose ``rows`` hold ``is_test`` and the ``residual`` from the train mean."""

    @classmethod
    def count(cls, split_df: DataFrame, keys: Sequence[str], target: str) -> "Overlaps":
        """Index the values of ``keys`` in a train/test split. Co-occurrences are counted lazily."""
        spooler = RollingSpool()
        return cls.number(
            store_residuals(split_df, keys, target, spooler),
            keys,
            "NOT is_test",
            spooler,
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """Training row counts (``shared``) by ``place``, ``id``, ``partner_place`` and ``partner``.

        Each value is also paired with itself; only that diagonal row holds its residual ``total``.
        """
        counts_df = _count_pairs(self.rows.filter("NOT is_test"), len(self.keys))
        return spool(counts_df, partition_by=["place"]).rows

    def with_partners(self, table: LookupTable, condition: str = "true") -> DataFrame:
        """Join the pairs matching ``condition`` to a :meth:`by_id` lookup table on ``partner``."""
        partner_lookup = table.keyed_by("partner")
        if table.broadcastable:
            return partner_lookup.attach(self.pairs.filter(condition))
        return self._pairs_by_partner.attach(partner_lookup, condition)

    @cached_property
    def _pairs_by_partner(self) -> BucketedEvents:
        sort_cols = ["place", "partner_place"]
        n_partitions = choose_partition_count(self.rows, self.n_train)
        return BucketedEvents(
            self.pairs, "partner", self._hot_hashes, sort_cols, n_partitions
        )


def _count_pairs(train_df: DataFrame, n_keys: int) -> DataFrame:
    """Aggregate each unordered pair of key columns once, then add the symmetric entries."""
    index_pairs = combinations_with_replacement(range(n_keys), 2)
    pair_cols = ["place", "id", "partner_place", "partner"]
    pair_exprs = [f"{i}, id_{i}, {j}, id_{j}" for i, j in index_pairs]
    stack_expr = (
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS ({', '.join(pair_cols)})"
    )
    return (
        group_totals(train_df.selectExpr(stack_expr, "residual"), pair_cols, "residual")
        .selectExpr(
            "*",
            "explode(IF(id = partner, array(false), array(false, true))) AS mirrored",
        )
        .selectExpr(
            "IF(mirrored, partner, id) AS id",
            "IF(mirrored, id, partner) AS partner",
            "n AS shared",
            "IF(id = partner, total, 0) AS total",
            "IF(mirrored, place, partner_place) AS partner_place",
            "IF(mirrored, partner_place, place) AS place",
        )
    )
