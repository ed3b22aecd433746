"""Encode documents to token ids and decode them, matching the output of the tokenizers library.

Frequent words in the corpus are encoded once and compiled into a transducer that executors
memory-map. Other words fall back to exact BPE merging, so the lexicon only affects performance.
"""

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm.arrays import get_bytes_and_offsets, concat_binary_groups, list_array
from tallyfit.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe
from tallyfit.llm.frequent_words import MAX_FREQUENT_WORDS, find_frequent_words
from tallyfit.llm.lexicon import Lexicon, compile_lexicon
from tallyfit.llm.workers import chunked_udf, distribute_file


class _Encoder(NamedTuple):
    bpe: ByteBpe
    lexicon_file: str

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_indices, offsets = self.bpe.split(texts)
        ids = Lexicon(SparkFiles.get(self.lexicon_file)).look_up(words)
        is_missing = ids.is_null()
        ids = pc.replace_with_mask(
            ids, is_missing, self.bpe.encode_words(words.filter(is_missing))
        )
        return concat_binary_groups(ids.take(word_indices), offsets)


class Codec:
    """Column functions that encode and decode with one vocabulary and a lexicon of ``words``.

    Ids are *packed* as little-endian uint32 in a binary value, the format training jobs read. Use
    :func:`unpack_token_ids` to get an array. Values are converted independently and in full, so
    duplicates, empty tables and other columns need no special handling. Null is treated as empty.
    """

    def __init__(self, spark: SparkSession, bpe: ByteBpe, words: pa.Array):
        self._spark = spark
        lexicon_file = distribute_file(
            spark, "lexicon", compile_lexicon(words, bpe.merge(words))
        )
        self._encoder = spark.sparkContext.broadcast(_Encoder(bpe, lexicon_file))

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, bpe: ByteBpe, max_words: int = MAX_FREQUENT_WORDS
    ) -> "Codec":
        """Build a codec for any text, tuned for up to ``max_words`` frequent words in ``docs``."""
        return cls(docs.sparkSession, bpe, find_frequent_words(docs, bpe, max_words))

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed ids. Special tokens in the text are recognized; none are added."""
        encoder = self._encoder

        def encode(texts: pa.Array) -> pa.Array:
            return encoder.value.encode(texts)

        return chunked_udf(self._spark, encode, "BINARY")(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to text, including special tokens.

        Unknown ids are skipped, and truncated UTF-8 sequences become U+FFFD.
        """
        encoder = self._encoder

        def decode(packed_ids: pa.Array) -> pa.Array:
            return encoder.value.bpe.decode(packed_ids)

        return chunked_udf(self._spark, decode, "STRING")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF, returning a struct of ``ids`` and ``decoded``."""
        encoder = self._encoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            decoded = encoder.value.bpe.decode(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        round_trip_udf = chunked_udf(
            self._spark, encode_and_decode, "ids BINARY, decoded STRING"
        )
        return round_trip_udf(F.make_valid_utf8(text))


def unpack_token_ids(spark: SparkSession, ids: Column | str) -> Column:
    """Convert packed ids to an integer array. Null becomes an empty array."""

    def unpack_ids(packed_ids: pa.Array) -> pa.Array:
        content, offsets = get_bytes_and_offsets(packed_ids)
        return list_array(content.view("<i4"), offsets // TOKEN_ID_DTYPE.itemsize)

    return chunked_udf(spark, unpack_ids, "ARRAY<INT>")(ids)
