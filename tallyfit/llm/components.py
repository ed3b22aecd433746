"""Compute the connected components of a graph and assign component ids.

Each task contracts its edges into star graphs, then a pointer-jumping lookup replaces each parent
with its own parent. This is the alternating algorithm of Kiveris et al. ("Connected Components in
MapReduce and Beyond", 2014) with a union-find in place of its small-star step. Edges into a
high-degree node are never grouped together, so component sizes may be arbitrarily skewed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.workers import prepare_workers
from tallyfit.operators.lookup import LookupTable
from tallyfit.sources.workspace import StoredTable, checkpoint

EDGES_PER_SHARD = 500_000
EDGE_SCHEMA = "node BIGINT, parent BIGINT"


class UnionFind:
    """A union-find over ``range(size)``; ``roots`` maps each element to the minimum of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(
    links: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as its ``parent``.

    ``links`` is an undirected edge list with the same two columns and may contain duplicates.
    """
    prepare_workers(links.sparkSession)
    oriented = links.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    edges = checkpoint(oriented.filter("node != parent").distinct(), n="count(*)")
    # Until its first contraction, a node may have too many parents for one shard.
    shard_key = "node, parent"
    while True:
        n_shards = max(math.ceil(edges.metrics["n"] / edges_per_shard), 1)
        shards = edges.rows.groupBy(F.expr(f"pmod(xxhash64({shard_key}), {n_shards})"))
        contracted = checkpoint(
            shards.applyInArrow(_contract_edges, EDGE_SCHEMA), n="count(*)"
        )
        if n_shards == 1:
            return contracted.rows
        edges = _compress_paths(contracted.rows)
        shard_key = "node"
        if not edges.metrics["moved"] and _has_single_parent_per_node(contracted):
            return contracted.rows


def add_component_ids(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Add the component's ``root`` node and ``component_id`` to each group of identical rows.

    Each row of ``groups`` has a unique ``node`` and ``first_id``, the group's smallest row id. The
    component id is the minimum ``first_id`` in the component.
    """
    with_roots = groups.join(connected_components(links), "node", "left")
    with_roots = checkpoint(
        with_roots.selectExpr("* EXCEPT (parent)", "nvl(parent, node) AS root")
    ).rows
    min_ids = with_roots.groupBy("root").agg(
        F.expr("min(first_id) AS id"), F.expr("count(*) AS n")
    )
    with_ids = LookupTable.measure(min_ids.filter("n > 1").drop("n"), "root").attach(
        with_roots
    )
    return with_ids.selectExpr("* EXCEPT (id)", "nvl(id, first_id) AS component_id")


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique([links["node"], links["parent"]], return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.link(*endpoints)
    parents = nodes[union_find.roots]
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)


def _compress_paths(links: DataFrame) -> StoredTable:
    min_parents = links.groupBy("node").agg(F.min("parent").alias("grandparent"))
    with_grandparents = (
        LookupTable.measure(min_parents, "node").keyed_by("parent").attach(links)
    )
    compressed = with_grandparents.selectExpr(
        "node", "nvl(grandparent, parent) AS parent", "grandparent IS NOT NULL AS moved"
    )
    return checkpoint(compressed, n="count(*)", moved="any(moved)")


def _has_single_parent_per_node(links: StoredTable) -> bool:
    return links.rows.select("node").distinct().count() == links.metrics["n"]
