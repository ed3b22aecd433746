"""Test pre-tokenization, BPE merges, token counts and the codec against the tokenizers library."""

import os
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import jobs
from tallyfit.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe
from tallyfit.llm.encoding import Codec, unpack_token_ids
from tallyfit.llm.frequent_words import FAN_IN, find_frequent_words, merge_levels
from tallyfit.llm.lexicon import Lexicon, compile_lexicon
from tallyfit.llm.tables import read_table
from tallyfit.llm.token_counts import LengthTable, count_tokens
from tallyfit.llm.word_index import WordCache, WordIndex
from tests.llm.support import (
    assert_plan_lacks,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_sample_dir

FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "  ",
    "\n",
    "aaa",
    "é",
    "1",
    "!",
    "\u2003",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
    "".join
)
LONG_WORDS = [
    "a" * 255,
    "é" * 100_001,
    " " * 5000 + "x",
    generate_text(2, 20_000).replace(" ", ""),
]
ROWS = with_edge_case_rows(
    [generate_text(0, 50), generate_text(1, 500_000), *LONG_WORDS]
)


def packed(token_ids) -> bytes:
    return np.array(token_ids, TOKEN_ID_DTYPE).tobytes()


def to_binary_array(values) -> pa.Array:
    return pa.array(values, pa.large_binary())


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_encode_matches_reference_tokenizer(bpe, library, texts):
    encoded = bpe.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [packed(library.encode(text).ids) for text in texts]
    assert bpe.decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_tokenizer(bpe, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert bpe.decode(to_binary_array([packed(ids)])).to_pylist() == [expected]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(deadline=None)
@given(st.lists(st.binary(max_size=23), unique=True), st.lists(st.binary(max_size=30)))
def test_word_index_matches_dict_lookup(words, others):
    index = WordIndex(len(words))
    index.add(to_binary_array(words))
    queries = [*words, *others, *(word + b"\0" for word in words)]
    id_by_word = {word: word_id for word_id, word in enumerate(words, 1)}
    assert index.find(to_binary_array(queries)).tolist() == [
        id_by_word.get(word, 0) for word in queries
    ]


def test_cache_resets_when_full():
    cache = WordCache(2)
    for words in ([b"a", b"b"], [b"c", b"x" * 40]):
        cache.put(
            to_binary_array(words), to_binary_array([word.upper() for word in words])
        )
    assert cache.get(to_binary_array([b"a", b"c", b"x" * 40])).to_pylist() == [
        None,
        b"C",
        None,
    ]


def test_lexicon_shares_suffixes_and_matches_only_compiled_words(tmp_path):
    entries = {
        stem + suffix: packed([stem_id, *suffix_ids])
        for stem, stem_id in ((b"walk", 1), (b"talk", 2))
        for suffix, suffix_ids in ((b"", []), (b"ed", [3]), (b"ing", [4]))
    }
    path = tmp_path / "lexicon"
    path.write_bytes(
        compile_lexicon(to_binary_array(entries), to_binary_array(entries.values()))
    )
    lexicon = Lexicon(str(path))
    queries = [*entries, b"", b"wal", b"walke", b"walkeds", b"\xff"]
    assert lexicon.look_up(to_binary_array(queries)).to_pylist() == list(
        map(entries.get, queries)
    )
    # States: start, four for "?alk", one inside "ed", two inside "ing", one after either, and end.
    assert lexicon.n_states == 10


def test_frequent_words_include_every_heavy_hitter(spark, bpe):
    texts = [" " + generate_text(seed, 2000) for seed in range(20)]
    counts = Counter(f" {word}".encode() for text in texts for word in text.split())
    actual = find_frequent_words(
        documents(spark, enumerate(texts)).repartition(5), bpe, 50
    ).to_pylist()
    heavy_hitters = {
        word for word, count in counts.items() if count * 50 > counts.total()
    }
    assert heavy_hitters and heavy_hitters <= set(actual) and len(actual) <= 50


def test_multilevel_merge_retains_word_that_is_only_globally_frequent(spark, bpe):
    docs_df = spark.range(FAN_IN + 1, numPartitions=FAN_IN + 1)
    docs_df = docs_df.selectExpr(
        "concat(repeat(concat(' ', id), 3), ' all all') AS text"
    )
    assert b" all" in find_frequent_words(docs_df, bpe, 3).to_pylist()


@pytest.mark.parametrize("n_tasks", [0, 1, FAN_IN, FAN_IN + 1, 800_000])
def test_merge_fan_in_is_bounded_for_any_corpus_size(n_tasks):
    levels = [n_tasks, *merge_levels(n_tasks)]
    assert levels[-1] == 1
    assert all(
        n_inputs <= FAN_IN * n_outputs for n_inputs, n_outputs in pairwise(levels)
    )


@pytest.mark.parametrize("table_size", [0, 100, 10_000])
def test_token_counts_are_independent_of_length_table_size(
    spark, bpe, library, table_size
):
    docs_df = documents(spark, ROWS)
    counts_df = count_tokens(
        docs_df, bpe, LengthTable.of_corpus(docs_df, bpe, table_size)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in ROWS
    ]
    assert_same_rows(counts_df.collect(), expected)
    assert_plan_lacks(counts_df, "Exchange")


@pytest.mark.parametrize("lexicon_size", [0, 100])
def test_codec_round_trips_with_any_lexicon_size(spark, bpe, library, lexicon_size):
    docs_df = documents(spark, ROWS)
    codec = Codec.for_corpus(docs_df, bpe, lexicon_size)
    encoded_df = docs_df.withColumn("ids", codec.encode("text"))
    rows = encoded_df.select(
        "doc_id", unpack_token_ids(spark, "ids"), codec.decode("ids")
    ).collect()
    assert_same_rows(
        rows,
        [(doc_id, library.encode(text or "").ids, text or "") for doc_id, text in ROWS],
    )


def test_codec_handles_invalid_utf8_and_null_token_ids(spark, bpe):
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, string(X'61FF62') AS text, binary(NULL) AS ids"
    )
    codec = Codec.for_corpus(docs_df, bpe)
    decoded_df = docs_df.select(codec.decode(codec.encode("text")), codec.decode("ids"))
    assert tuple(decoded_df.first()) == ("a\ufffdb", "")


def test_empty_input_returns_no_tokens(spark, bpe):
    docs_df = documents(spark, [])
    assert count_tokens(docs_df, bpe).collect() == []
    assert docs_df.select(Codec.for_corpus(docs_df, bpe).encode("text")).collect() == []


def test_jobs_match_reference_tokenizer_on_sample_documents(spark, library):
    data_dir = get_sample_dir("sf0.001")
    docs = read_table(spark, data_dir, "documents").collect()
    rows = [
        (doc.doc_id, doc.text.encode(), library.encode(doc.text).ids) for doc in docs
    ]
    assert_same_rows(
        jobs.document_token_counts(spark, data_dir).collect(),
        [(doc_id, len(text), len(ids), len(ids) > 512) for doc_id, text, ids in rows],
    )
    assert_same_rows(
        jobs.document_round_trips(spark, data_dir).collect(),
        [
            (
                doc_id,
                len(ids),
                sha256(packed(ids)).hexdigest(),
                sha256(text).hexdigest(),
            )
            for doc_id, text, ids in rows
        ],
    )
