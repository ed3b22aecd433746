"""Pack documents into training sequences so that related documents share a sequence.

Each document's hashed token counts are projected into a low-dimensional space. Documents are sorted
along a Hilbert curve through that space, which preserves locality. Their token ids are concatenated
in that order and split every ``sequence_length`` tokens, so only the final sequence needs padding.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.arrays import binary_array, get_bytes_and_offsets
from tallyfit.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe
from tallyfit.llm.hilbert import hilbert_index
from tallyfit.llm.ranges import Ranges, constant
from tallyfit.llm.tables import VALID_TEXT_SQL
from tallyfit.llm.workers import chunked_udf
from tallyfit.sources.workspace import spool

HASH_BITS = 10
DIMENSIONS = 6
BITS_PER_AXIS = 6
# Duplicates share a Hilbert index. These bits of the doc_id hash let them span range partitions.
TIEBREAK_BITS = 63 - DIMENSIONS * BITS_PER_AXIS

_PROJECTION = np.random.RandomState(0).standard_normal((2**HASH_BITS, DIMENSIONS))
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


def pack_documents(
    docs: DataFrame, bpe: ByteBpe, sequence_length: int, separator_id: int
) -> DataFrame:
    """Split documents into segments that fill sequences of ``sequence_length`` tokens.

    Each document is encoded as its token ids followed by ``separator_id``. Return one row per
    segment: ``doc_id``, ``start`` (token offset in the document), ``length``, the packed ``ids``,
    ``doc_tokens``, a zero-based ``sequence_id`` and the ``offset`` in that sequence. Texts are
    tokenized once and shuffled once.

    Null or empty text produces only the separator, and long texts span as many sequences as needed.
    Hilbert index ties are broken by a hash of ``doc_id``. Every row is packed, even if its id is
    null or duplicated. Empty input returns no rows, and other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    # Store and shuffle token ids in the smallest dtype that fits the vocabulary.
    compact_dtype = np.min_scalar_type(max(bpe.size - 1, separator_id))

    def upcast_ids(ids: pa.Array) -> pa.Array:
        content, byte_offsets = get_bytes_and_offsets(ids)
        return binary_array(
            content.view(compact_dtype).astype(TOKEN_ID_DTYPE),
            byte_offsets // compact_dtype.itemsize,
        )

    seq_len = f"{sequence_length}L"
    itemsize = compact_dtype.itemsize
    sequence_ids = (
        f"sequence(position DIV {seq_len}, (position + doc_tokens - 1) DIV {seq_len})"
    )
    return (
        _add_token_offsets(
            spool(
                _add_hilbert_key(docs, bpe, separator_id, compact_dtype), codec="zstd"
            ).rows
        )
        .selectExpr("*", f"explode({sequence_ids}) AS sequence_id")
        .selectExpr(
            "doc_id",
            f"greatest(sequence_id * {seq_len} - position, 0) AS start",
            f"least((sequence_id + 1) * {seq_len} - position, doc_tokens) - start AS length",
            f"substring(ids, int(start * {itemsize} + 1), int(length * {itemsize})) AS ids",
            "doc_tokens",
            "sequence_id",
            f"position + start - sequence_id * {seq_len} AS offset",
        )
        .withColumn("ids", chunked_udf(docs.sparkSession, upcast_ids, "BINARY")("ids"))
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int, padding_id: int
) -> DataFrame:
    """Concatenate the segments from :func:`pack_documents` into one row per sequence.

    Return ``sequence_id``, ``doc_ids``, ``n_tokens`` and ``ids``. The packed ids are padded to
    ``sequence_length`` unless the token count is a power of two.
    """
    padding_hex = np.array(padding_id, TOKEN_ID_DTYPE).tobytes().hex()
    padded_size = f"int(IF(bit_count(n_tokens) = 1, n_tokens, {sequence_length}) * {TOKEN_ID_DTYPE.itemsize})"
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (before, piece) -> concat(before, piece))"
    )
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
            F.expr("sum(length) AS n_tokens"),
        )
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "n_tokens",
            f"rpad({concatenated_ids}, {padded_size}, X'{padding_hex}') AS ids",
        )
    )


def compute_hilbert_indices(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert index from its token ids."""
    n_docs = len(offsets) - 1
    buckets = np.repeat(np.arange(n_docs) << HASH_BITS, np.diff(offsets))
    buckets += ids * _HASH_MULTIPLIER >> 32 - HASH_BITS
    counts = np.bincount(buckets, minlength=n_docs << HASH_BITS).reshape(n_docs, -1)
    # Square roots of relative frequencies form a unit vector, so the projection is approximately
    # standard normal, and the logistic function spreads it evenly over the grid.
    points = np.sqrt(counts / np.maximum(np.diff(offsets), 1)[:, None]) @ _PROJECTION
    cells = np.minimum(
        2**BITS_PER_AXIS / (1 + np.exp(-1.7 * points)), 2**BITS_PER_AXIS - 1
    )
    return hilbert_index(cells, BITS_PER_AXIS)


def _add_hilbert_key(
    docs: DataFrame, bpe: ByteBpe, separator_id: int, compact_dtype: np.dtype
) -> DataFrame:
    spark = docs.sparkSession
    broadcast_bpe = spark.sparkContext.broadcast(bpe)

    def tokenize_and_index(texts: pa.Array) -> pa.Array:
        content, byte_offsets = get_bytes_and_offsets(broadcast_bpe.value.encode(texts))
        ids = content.view(TOKEN_ID_DTYPE)
        offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        delimited_ids = np.insert(ids.astype(compact_dtype), offsets[1:], separator_id)
        packed_ids = binary_array(delimited_ids, offsets + np.arange(len(offsets)))
        return pa.StructArray.from_arrays(
            [packed_ids, compute_hilbert_indices(ids, offsets)], ["ids", "place"]
        )

    encoded_col = chunked_udf(spark, tokenize_and_index, "ids BINARY, place BIGINT")(
        F.expr(VALID_TEXT_SQL)
    )
    return docs.select("doc_id", encoded_col.alias("placed")).selectExpr(
        "doc_id",
        f"shiftleft(placed.place, {TIEBREAK_BITS}) + pmod(xxhash64(doc_id), {2**TIEBREAK_BITS}) AS key",
        f"length(placed.ids) DIV {compact_dtype.itemsize} AS doc_tokens",
        "placed.ids",
    )


def _add_token_offsets(keyed_df: DataFrame) -> DataFrame:
    """Range-partition and sort the documents, adding each one's global token offset as ``position``."""
    ranges = Ranges.of(keyed_df, "key", weight="doc_tokens")
    ranged_df = keyed_df.withColumn("range", F.expr(ranges.number("key")))
    token_counts = dict(ranged_df.groupBy("range").sum("doc_tokens").collect())
    range_offsets = list(
        accumulate(
            (token_counts.get(range_id, 0) for range_id in range(len(ranges))),
            initial=0,
        )
    )
    window_spec = (
        "PARTITION BY range ORDER BY key, doc_id, ids ROWS UNBOUNDED PRECEDING"
    )
    end_offset = f"{constant(range_offsets, 'ARRAY<BIGINT>')}[range] + sum(doc_tokens) OVER ({window_spec})"
    partitioned_df = ranged_df.repartitionById(len(ranges), "range")
    return partitioned_df.withColumn("position", F.expr(f"{end_offset} - doc_tokens"))
