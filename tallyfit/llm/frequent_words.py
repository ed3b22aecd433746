"""Find the frequent pre-tokens of a corpus without shuffling individual pre-tokens.

Each task reduces its partition to a fixed-size Misra-Gries summary, and the summaries are combined
by tree aggregation (Agarwal et al., "Mergeable Summaries", 2012). The tree grows with the number
of partitions, so the work per merge task does not depend on corpus size.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.llm import pretokens
from tallyfit.llm.arrays import (
    distinct,
    get_bytes_and_offsets,
    list_array,
    iter_chunk_slices,
)
from tallyfit.llm.byte_bpe import ByteBpe
from tallyfit.llm.tables import VALID_TEXT_SQL
from tallyfit.llm.workers import CHUNK_BYTES, CHUNK_ROWS, prepare_workers

# These two limits bound the size of a summary and of anything built from it.
MAX_FREQUENT_WORDS = 2**16
MAX_WORD_BYTES = 64
# Average number of summaries merged per task.
FAN_IN = 8

_SUMMARY_SCHEMA = "words ARRAY<BINARY>, counts ARRAY<BIGINT>"
WordCounts = tuple[pa.Array, np.ndarray]


def find_frequent_words(
    docs: DataFrame, bpe: ByteBpe, capacity: int = MAX_FREQUENT_WORDS
) -> pa.Array:
    """Return at most ``capacity`` frequent pre-tokens of up to ``MAX_WORD_BYTES`` bytes each.

    Every such word that exceeds ``1 / capacity`` of all pre-tokens in ``docs`` is included.
    """
    spark = docs.sparkSession
    special_tokens = bpe.special_tokens
    prepare_workers(spark)

    def count_words(texts: pa.Array) -> Iterator[WordCounts]:
        for chunk in iter_chunk_slices(
            get_bytes_and_offsets(texts)[1], CHUNK_BYTES, CHUNK_ROWS
        ):
            words, word_indices, _ = pretokens.split(texts[chunk], special_tokens)
            is_short = np.diff(get_bytes_and_offsets(words)[1]) <= MAX_WORD_BYTES
            yield words.filter(is_short), np.bincount(word_indices)[is_short]

    def summarize_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _build_summary(
            (counts for batch in batches for counts in count_words(batch[0])), capacity
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["words"], batch["counts"])
        )
        yield _build_summary(
            ((words.values, n.values.to_numpy()) for words, n in rows), capacity
        )

    texts = docs.selectExpr(f"{VALID_TEXT_SQL} AS text")
    summaries = texts.mapInArrow(summarize_texts, _SUMMARY_SCHEMA)
    for n_partitions in merge_levels(texts.rdd.getNumPartitions()):
        summaries = summaries.repartition(n_partitions).mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    return pa.array(summaries.select("words").first().words, pa.large_binary())


def merge_levels(n_summaries: int) -> Iterator[int]:
    """Yield the partition count for each level of the aggregation tree, ending with 1."""
    while (n_summaries := math.ceil(n_summaries / FAN_IN)) > 1:
        yield n_summaries
    yield 1


def _build_summary(partials: Iterable[WordCounts], capacity: int) -> pa.RecordBatch:
    buffer = [(pa.array([], pa.large_binary()), np.zeros(0, np.int64))]
    for partial in partials:
        buffer.append(partial)
        if sum(len(words) for words, _ in buffer) > 8 * capacity:
            buffer = [_merge_counts(buffer, capacity)]
    words, counts = _merge_counts(buffer, capacity)
    row_offsets = np.array([0, len(words)])
    columns = [
        list_array(words.cast(pa.binary()), row_offsets),
        list_array(counts, row_offsets),
    ]
    return pa.record_batch(columns, ["words", "counts"])


def _merge_counts(partials: list[WordCounts], capacity: int) -> WordCounts:
    """Sum partial counts by word, then decrement all until at most ``capacity`` are positive."""
    words, word_indices = distinct(
        pa.concat_arrays([w.cast(pa.large_binary()) for w, _ in partials])
    )
    counts = np.bincount(word_indices, np.concatenate([n for _, n in partials])).astype(
        np.int64
    )
    if len(counts) > capacity:
        counts -= np.partition(counts, -capacity - 1)[-capacity - 1]
    return words.filter(counts > 0), counts[counts > 0]
