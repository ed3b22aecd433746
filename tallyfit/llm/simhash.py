"""Find near-duplicate documents whose SimHash fingerprints differ in at most four bits.

Each fingerprint is split into three segments. By the pigeonhole principle, with at most four
differing bits either one segment matches exactly or two segments differ by one bit each. To cover
the first case, each segment is a bucket key. To cover the second, pairs of segments are decoded to
their nearby Golay codewords, and each combination of two codeword indices is a 24-bit bucket key.
The two nearest codewords identify the fingerprint's *home* bucket. Home rows are joined with all
rows that share their key, and candidate pairs are verified by Hamming distance. There are no false
negatives, and each task emits only enough edges to connect the components it finds.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyfit.functions.sql_text import inline_rows_sql
from tallyfit.llm.arrays import lengths_to_offsets, concat_ranges, iter_chunk_slices
from tallyfit.llm.components import EDGE_SCHEMA, UnionFind, add_component_ids
from tallyfit.llm.golay import INDEX_BITS, nearby_codewords
from tallyfit.llm.tables import VALID_TEXT_SQL
from tallyfit.llm.tiles import group_by_tile
from tallyfit.llm.workers import chunked_udf, prepare_workers
from tallyfit.operators.lookup import LookupTable
from tallyfit.sources.workspace import spool

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# The (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Keys are hashed into cells of about this many rows; a fingerprint has 90 keys on average.
MAX_BUCKET_ROWS = 8192
_KEYS_PER_FINGERPRINT = 90
_COMPARISON_BATCH_SIZE = 2**20
# An odd multiplier that spreads keys over 64 bits.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1).astype(
    np.float64
)


def simhash(
    spark: SparkSession, text: Column, shingle_size: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's 64-bit SimHash from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. Words are split on ASCII whitespace,
    and only A to Z are lowercased. Repeated shingles count each time. A text with fewer than
    ``shingle_size`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    bin_offsets = np.arange(0, 8 * 256, 256, dtype=np.uint16)

    def fingerprint_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(*(words[i:] for i in range(min(shingle_size, len(words)))))
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        byte_counts = np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + bin_offsets).ravel(), None, 8 * 256
        )
        return np.packbits(
            byte_counts.reshape(8, 256) @ _BYTE_TO_BITS > len(hashes) / 2
        ).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(np.frombuffer(b"".join(map(fingerprint_text, contents)), "<i8"))

    return chunked_udf(spark, fingerprint_batch, "BIGINT")(text)


def near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    ``component_id`` is the smallest id in the document's connected component, and is null only if
    all of those ids are null. Null and empty texts have fingerprint 0 and are matched like any
    other text. Long texts are not truncated. Every row is returned, including rows with duplicate
    ids. Empty input returns no rows, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_size)
    with_components = _groups(fingerprints, max_distance).attach(fingerprints)
    return with_components.selectExpr(
        "doc_id", "fingerprint", "nvl(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per component of :func:`near_duplicates`, preserving all columns.

    The row with the smallest id is kept. Ties go to the row whose JSON encoding sorts first.
    """
    fingerprints = _compute_fingerprints(docs, shingle_size)
    component_lookup = _groups(fingerprints, max_distance)
    id_flags = component_lookup.attach(fingerprints).groupBy("doc_id")
    id_flags = id_flags.agg(
        F.expr("count(*) > 1 AS shared"),
        F.expr("any(doc_id <=> nvl(component_id, doc_id)) AS stays"),
    )
    duplicate_lookup = LookupTable.measure(
        id_flags.filter("shared OR NOT stays"), "doc_id"
    )
    flagged = duplicate_lookup.attach(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    retained_docs = flagged.filter("stays IS NULL").select("row.*")
    if duplicate_lookup.rows.filter("stays").isEmpty():
        return retained_docs
    # Rows that share a doc_id cannot be identified by it, so recompute their fingerprints.
    fingerprint = simhash(docs.sparkSession, F.expr(VALID_TEXT_SQL), shingle_size)
    candidates = component_lookup.attach(
        flagged.filter("stays").withColumn("fingerprint", fingerprint)
    )
    candidates = candidates.filter("doc_id <=> nvl(component_id, doc_id)")
    by_component = candidates.groupBy(F.nvl("root", "fingerprint"))
    return retained_docs.union(
        by_component.agg(F.expr("min_by(row, to_json(row)) AS row")).select("row.*")
    )


def build_fingerprint_edges(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    rows_per_cell: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Build enough edges to connect the near duplicates among the distinct ``node`` fingerprints.

    Each edge links a ``node`` to a ``parent`` that is reachable in steps of Hamming distance at
    most ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find every link only up to {MAX_DISTANCE} differing bits"
        )
    prepare_workers(nodes.sparkSession)
    n_cells = max(math.ceil(nodes.count() * _KEYS_PER_FINGERPRINT / rows_per_cell), 1)
    keyed = _explode_bucket_keys(nodes).withColumn(
        "cell", F.expr(f"pmod(hash(key), {n_cells})")
    )

    def build_edges(tile: pa.Table) -> pa.Table:
        return _build_tile_edges(tile, max_distance)

    return group_by_tile(
        keyed, max(rows_per_cell // 2, 1), 2 * rows_per_cell
    ).applyInArrow(build_edges, EDGE_SCHEMA)


def _compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    fingerprint = simhash(docs.sparkSession, F.expr(VALID_TEXT_SQL), shingle_size)
    return spool(docs.select("doc_id", fingerprint.alias("fingerprint"))).rows


def _groups(fingerprints: DataFrame, max_distance: int) -> LookupTable:
    """Build a lookup from fingerprint to ``root`` and ``component_id``.

    Unique fingerprints that are their own root and already hold the component's id are omitted.
    """
    nodes = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = nodes.agg(F.expr("min(doc_id) AS first_id"), F.expr("count(*) AS copies"))
    nodes = spool(nodes).rows
    components = add_component_ids(
        nodes, build_fingerprint_edges(nodes.select("node"), max_distance)
    )
    components = components.filter(
        "copies > 1 OR root != node OR NOT component_id <=> first_id"
    )
    lookup = LookupTable.measure(
        components.select("node", "root", "component_id"), "node"
    )
    return lookup.keyed_by("fingerprint")


def _explode_bucket_keys(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and bucket key, with ``home`` flagging its home buckets."""
    segments = [
        f"int(shiftright(node, {offset}) & {2**width - 1})"
        for offset, width in SEGMENTS
    ]
    pairs_sql = inline_rows_sql(
        {"pair": str(i), "segment": segment, "partner": segments[i - 1]}
        for i, segment in enumerate(segments)
    )
    # Each row explodes into about 90, so repartition first to spread the work across all tasks.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segment_pairs = nodes.repartition(n_partitions, "node").selectExpr(
        "node", pairs_sql
    )
    table_size = 2 ** (2 * INDEX_BITS)
    exact_keys = segment_pairs.selectExpr(
        "node", f"~(pair * {table_size} + segment) AS key", "true AS home"
    )
    fuzzy_keys = (
        segment_pairs.selectExpr(
            "*", f"posexplode({nearby_codewords('segment')}) AS (rank, index)"
        )
        .selectExpr(
            "*", f"posexplode({nearby_codewords('partner')}) AS (rank_2, index_2)"
        )
        .selectExpr(
            "node",
            f"pair * {table_size} + index * {2**INDEX_BITS} + index_2 AS key",
            "rank + rank_2 = 0 AS home",
        )
    )
    return fuzzy_keys.union(exact_keys)


def _build_tile_edges(tile: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest one in its connected component within the tile.

    In a large corpus, thousands of unrelated fingerprints share each key. To limit comparisons, the
    bits are split into ``max_distance + 1`` interleaved bands, and only rows that match on a whole
    band are compared.
    """
    keys = tile["key"].to_numpy().astype(np.int64)
    nodes = tile["node"].to_numpy()
    anchors = np.flatnonzero(tile["anchor"])
    probes = np.flatnonzero(tile["probe"])
    union_find = UnionFind(len(nodes))
    for first_bit in range(max_distance + 1):
        band_mask = sum(1 << bit for bit in range(first_bit, 63, max_distance + 1))
        for left, right in _iter_candidate_pairs(
            keys * _HASH_MULTIPLIER + (nodes & band_mask), anchors, probes
        ):
            is_match = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            union_find.link(left[is_match], right[is_match])
    min_by_root = nodes.copy()
    np.minimum.at(min_by_root, union_find.roots, nodes)
    parents = min_by_root[union_find.roots]
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)


def _iter_candidate_pairs(
    join_keys: np.ndarray, anchors: np.ndarray, probes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (probe, anchor) index pairs with equal join keys, in batches of bounded size."""
    anchors = anchors[np.argsort(join_keys[anchors])]
    anchor_keys = join_keys[anchors]
    probes = probes[np.asarray(pc.is_in(join_keys[probes], pa.array(anchor_keys)))]
    starts, ends = (
        np.searchsorted(anchor_keys, join_keys[probes], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    for chunk in iter_chunk_slices(
        lengths_to_offsets(counts), _COMPARISON_BATCH_SIZE, len(probes)
    ):
        yield np.repeat(probes[chunk], counts[chunk]), anchors[
            concat_ranges(starts[chunk], counts[chunk])
        ]
