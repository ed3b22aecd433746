"""Count each document's tokens in the task that reads it.

BPE never merges across pre-tokens, so a document's count is the sum of its pre-tokens' counts.
Frequent pre-tokens are looked up in a broadcast hash table. The rest go through a per-worker cache
that falls back to the exact BPE merge. Caching affects only performance; every count is exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.arrays import get_bytes_and_offsets, lengths_to_offsets
from tallyfit.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe
from tallyfit.llm.frequent_words import MAX_FREQUENT_WORDS, find_frequent_words
from tallyfit.llm.tables import VALID_TEXT_SQL
from tallyfit.llm.word_index import WordIndex
from tallyfit.llm.workers import chunked_udf


class LengthTable:
    """A hash table mapping pre-tokens to their token counts. Long pre-tokens are excluded."""

    def __init__(self, words: pa.Array, bpe: ByteBpe):
        short_words = words.filter(WordIndex.takes(words))
        self._index = WordIndex(len(short_words))
        self._index.add(short_words)
        self._lengths = np.append(0, _token_counts(bpe.merge(short_words))).astype(
            np.uint8
        )

    @classmethod
    def of_corpus(
        cls, docs: DataFrame, bpe: ByteBpe, max_words: int = MAX_FREQUENT_WORDS
    ) -> "LengthTable":
        """Build a table of up to ``max_words`` frequent pre-tokens (2.2 MB by default)."""
        return cls(find_frequent_words(docs, bpe, max_words), bpe)

    def get(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word, or 0 if it is not in the table."""
        return self._lengths[self._index.find(words)].astype(np.int64)


def count_tokens(
    docs: DataFrame, bpe: ByteBpe, length_table: LengthTable | None = None
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, matching the tokenizers library.

    No BOS or EOS token is added, and a special token's string inside a text counts as one token.
    If ``length_table`` is omitted, one is first built from ``docs``. Passing a table from any other
    corpus gives the same counts in a single pass. Null and empty texts count as 0. Rows are neither
    deduplicated nor truncated. Empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_state = spark.sparkContext.broadcast(
        (length_table or LengthTable.of_corpus(docs, bpe), bpe)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        lookup, encoder = broadcast_state.value
        words, word_indices, offsets = encoder.split(texts)
        lengths = lookup.get(words)
        is_missing = lengths == 0
        lengths[is_missing] = _token_counts(
            encoder.encode_words(words.filter(is_missing))
        )
        return pa.array(np.diff(lengths_to_offsets(lengths[word_indices])[offsets]))

    text = F.expr(VALID_TEXT_SQL)
    return docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        chunked_udf(spark, count_batch_tokens, "BIGINT")(text).alias("n_tokens"),
    )


def _token_counts(packed_ids: pa.Array) -> np.ndarray:
    return np.diff(get_bytes_and_offsets(packed_ids)[1]) // TOKEN_ID_DTYPE.itemsize
