"""Find near-duplicate embeddings with an exact range join over the Voronoi cells of pivots.

For unit vectors, a cosine similarity of at least ``t`` means a distance of at most
``r = sqrt(2 - 2t)``. A vector's home cell is that of its nearest pivot. A match in another cell lies
across the hyperplane bisecting the two pivots, so by the triangle inequality only vectors within
``r`` of that hyperplane can have one. Only these vectors are replicated across the boundary, and
only in one direction, so each pair is found once. Cells are then joined independently (Das Sarma et
al., "ClusterJoin", 2014).

How much the pivots prune depends on the data. Vectors spread uniformly over many dimensions are all
close to a boundary, and their exact join takes quadratic time with any method.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.arrays import distinct, lengths_to_offsets
from tallyfit.llm.components import EDGE_SCHEMA, UnionFind, add_component_ids
from tallyfit.llm.tiles import group_by_tile
from tallyfit.llm.workers import prepare_workers
from tallyfit.operators.lookup import LookupTable
from tallyfit.sources.workspace import spool

ROWS_PER_CELL = 1024
TILE_ROWS = 4096
MIN_PIVOTS = 32
# The pivots are broadcast, so their total number of components is capped (32 MiB).
MAX_PIVOT_COMPONENTS = 2**22

_MAX_BATCH_ELEMENTS = 2**20
# Tolerance so that floating-point error never excludes a vector from a cell.
_EPSILON = 1e-6
_VALID_VECTOR_CONDITION = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) < double('inf'))"""


class Pivots:
    """The pivot vectors for one label and dimension. Each pivot's ``node`` is its cell id."""

    def __init__(self, rows: pa.Table):
        self.cells = rows["node"].to_numpy()
        self._points = _l2_normalize(
            _to_scaled_matrix(rows["embedding"].combine_chunks())
        )

    def place(self, vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
        """Assign vectors to cells, returning each replica's row index, cell id and home flag."""
        similarities = _l2_normalize(vectors) @ self._points.T
        home = similarities.argmax(1, keepdims=True)
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * self._points[home[:, 0]] @ self._points.T, 0)
        )
        margins = similarities.max(1, keepdims=True) - similarities
        near_boundary = (
            margins <= math.sqrt(2 - 2 * threshold) * pivot_distances + _EPSILON
        )
        # Replicate in one direction per pair of cells, alternating by parity to balance the load.
        target = np.arange(len(self.cells))
        can_replicate = (home < target) == ((home + target) % 2 == 0)
        row_indices, cell_indices = np.nonzero(
            (target == home) | near_boundary & can_replicate
        )
        return (
            row_indices,
            self.cells[cell_indices],
            cell_indices == home[row_indices, 0],
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    rows_per_cell: int = ROWS_PER_CELL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Match rows with equal ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    For each row, return ``vec_id``, ``n_links`` (its number of direct matches), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether it has that id). Similarities
    are computed in double precision. ``rows_per_cell`` and ``tile_rows`` (the rows on each side of
    a tile) do not affect the result.

    Rows with a null label match nothing, nor do vectors that are null, empty or zero or contain a
    null or non-finite value. Vectors of different lengths never match. Identical vectors are
    deduplicated for the join but counted individually, even if they share an id. A null id is kept
    only if all ids in its component are null. Empty input returns no rows, and other columns are
    ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    prepare_workers(vectors.sparkSession)
    digest = f"IF({_VALID_VECTOR_CONDITION}, sha2(to_json(struct(label, embedding)), 256), NULL) AS digest"
    hashed = vectors.selectExpr("vec_id", "label", "embedding", digest)
    distinct_vectors, stats = spool(
        _group_identical_vectors(hashed), n="count(*)", width="max(size(embedding))"
    )
    n_pivots = max(math.ceil(stats["n"] / rows_per_cell), MIN_PIVOTS)
    n_pivots = min(n_pivots, MAX_PIVOT_COMPONENTS // (stats["width"] or 1))

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join(tile, threshold)

    tiles = group_by_tile(
        _assign_cells(distinct_vectors, n_pivots, threshold), tile_rows, tile_rows
    )
    edges = spool(tiles.applyInArrow(join_tile, f"{EDGE_SCHEMA}, partners BIGINT")).rows
    match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = distinct_vectors.drop("space", "embedding").join(
        match_counts, "node", "left"
    )
    nodes = nodes.withColumn("n_links", F.expr("copies - 1 + nvl(partners, 0)"))
    components = add_component_ids(nodes.filter("n_links > 0"), edges)
    lookup = LookupTable.measure(
        components.select("digest", "n_links", "component_id"), "digest"
    )
    return lookup.attach(hashed.select("vec_id", "digest")).selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
        "vec_id <=> nvl(component_id, vec_id) AS kept",
    )


def _group_identical_vectors(rows: DataFrame) -> DataFrame:
    """Return one row per distinct valid vector. ``node`` ids are stable only once materialized."""
    return (
        rows.filter(_VALID_VECTOR_CONDITION)
        .groupBy("digest")
        .agg(
            F.expr("first(to_json(struct(label, size(embedding) AS size))) AS space"),
            F.expr("first(embedding) AS embedding"),
            F.expr("min(vec_id) AS first_id"),
            F.expr("count(*) AS copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _assign_cells(
    distinct_vectors: DataFrame, n_pivots: int, threshold: float
) -> DataFrame:
    """Return one row per vector and assigned cell. Labels get pivots in proportion to size."""
    vectors = distinct_vectors.select("space", "node", "copies", "embedding")
    sample = (
        distinct_vectors.orderBy("digest")
        .limit(n_pivots)
        .select(vectors.columns)
        .toArrow()
    )
    pivots_by_space = {
        space: Pivots(rows) for space, rows in _group_by_vector_space(sample)
    }
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(
        pivots_by_space
    )

    def replicate_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, rows in _group_by_vector_space(pa.table(batch)):
                yield from _copies(
                    rows.to_batches()[0], broadcast_pivots.value.get(space), threshold
                )

    schema = f"{vectors.schema.toDDL()}, pivot BIGINT, home BOOLEAN"
    replicated = vectors.mapInArrow(replicate_to_cells, schema)
    return replicated.selectExpr(
        "concat(space, pivot) AS cell", "* EXCEPT (space, pivot)"
    )


def _group_by_vector_space(rows: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    spaces, indices = distinct(rows["space"].combine_chunks())
    sorted_rows = rows.take(np.argsort(indices, kind="stable"))
    offsets = lengths_to_offsets(np.bincount(indices))
    for space, start, end in zip(spaces.to_pylist(), offsets, offsets[1:]):
        yield space, sorted_rows[start:end]


def _copies(
    rows: pa.RecordBatch, pivots: Pivots | None, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Replicate one label's rows to their cells. A label too small to have pivots uses one cell."""
    n_cells = len(pivots.cells) if pivots else 1
    chunk_size = max(
        4 * _MAX_BATCH_ELEMENTS // (n_cells * len(rows["embedding"][0])), 1
    )
    for start in range(0, len(rows), chunk_size):
        chunk = rows[start : start + chunk_size]
        cells = np.zeros(len(chunk), np.int64)
        is_home = np.ones(len(chunk), bool)
        if pivots:
            row_indices, cells, is_home = pivots.place(
                _to_scaled_matrix(chunk["embedding"]), threshold
            )
            chunk = chunk.take(row_indices)
        yield chunk.append_column("pivot", pa.array(cells)).append_column(
            "home", pa.array(is_home)
        )


def _join(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched vector's component root and match count within the tile."""
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    nodes, row_counts, is_home = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    anchors = np.flatnonzero(tile["anchor"])
    probes = np.flatnonzero(tile["probe"])
    union_find = UnionFind(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    probe_matrix = vectors[probes].T
    for block in np.array_split(
        anchors, len(anchors) * len(probes) // _MAX_BATCH_ELEMENTS + 1
    ):
        similarities = (
            vectors[block] @ probe_matrix / np.outer(norms[block], norms[probes])
        )
        rows, columns = np.nonzero(similarities >= threshold)
        left, right = block[rows], probes[columns]
        is_canonical_pair = ~is_home[right] | (nodes[left] < nodes[right])
        left = left[is_canonical_pair]
        right = right[is_canonical_pair]
        np.add.at(match_counts, left, row_counts[right])
        np.add.at(match_counts, right, row_counts[left])
        union_find.link(left, right)
    edges = pa.table(
        {"node": nodes, "parent": nodes[union_find.roots], "partners": match_counts}
    )
    return edges.filter(match_counts > 0)


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
