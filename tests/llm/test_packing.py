"""Test that sequence packing preserves all tokens, leaves no gaps and clusters similar documents."""

import zlib
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from tallyfit.llm import jobs
from tallyfit.llm.byte_bpe import TOKEN_ID_DTYPE
from tallyfit.llm.hilbert import hilbert_index
from tallyfit.llm.packing import assemble_sequences, pack_documents
from tallyfit.llm.tables import read_table
from tests.llm.support import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan, get_sample_dir


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    positions = hilbert_index(cells, bits)
    assert sorted(positions) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(1) == 1).all()


def test_sequences_are_full_and_contain_each_document_once(
    spark, bpe, library, at_any_size
):
    rows = with_edge_case_rows(
        [generate_text(seed, 5 * seed) for seed in range(1, 40)]
        + [generate_text(0, 50_000)]
    )
    packed_df = pack_documents(documents(spark, rows), bpe, 64, 7)
    assert get_physical_plan(packed_df).count("Exchange") == 1
    rebuilt_docs, position = [], 0
    for chunk in packed_df.orderBy("sequence_id", "offset").collect():
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 64)
        assert (
            0 < chunk.length <= 64 - chunk.offset and len(chunk.ids) == 4 * chunk.length
        )
        if chunk.start == 0:
            rebuilt_docs.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist())
        position += chunk.length
    expected = [(doc_id, [*library.encode(text or "").ids, 7]) for doc_id, text in rows]
    assert_same_rows(
        rebuilt_docs, [(doc_id, len(ids), ids) for doc_id, ids in expected]
    )


def test_adjacent_documents_mostly_share_a_vocabulary(spark, bpe):
    syllable_sets = [
        "ta ri mon el",
        "zug ach keit ung",
        "oui eau que lle",
        "sky ov ich na",
    ]
    rows = [
        (doc_id, generate_text(doc_id, 300, syllable_sets[doc_id % 4]))
        for doc_id in range(200)
    ]
    chunks = (
        pack_documents(documents(spark, rows), bpe, 1024, 0)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    doc_order = [doc_id for doc_id, _ in groupby(chunk.doc_id for chunk in chunks)]
    assert np.mean([a % 4 == b % 4 for a, b in pairwise(doc_order)]) > 0.8


def test_duplicate_texts_do_not_skew_partitions(spark, bpe):
    packed_df = pack_documents(
        documents(spark, [(n, "the same text") for n in range(4000)]), bpe, 1024, 0
    )
    partition_sizes = Counter(
        row[0]
        for row in packed_df.selectExpr("spark_partition_id()", "offset").collect()
    )
    assert max(partition_sizes.values()) < 1000


@pytest.mark.parametrize(("more", "last"), [(4, [257, 0]), (5, [257, 257, 0, 9])])
def test_pads_only_an_odd_length_final_sequence(spark, bpe, more, last):
    packed_df = pack_documents(documents(spark, [(5, "a" + " a" * more)]), bpe, 4, 0)
    sequences_df = assemble_sequences(packed_df, 4, 9).orderBy("sequence_id")
    actual = [
        (row.doc_ids, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in sequences_df.collect()
    ]
    assert actual == [([5], [64, 257, 257, 257]), ([5], last)]


def test_empty_input_returns_no_chunks(spark, bpe):
    assert pack_documents(documents(spark, []), bpe, 1024, 0).collect() == []


def test_job_returns_checksum_of_each_chunk(spark, library):
    data_dir = get_sample_dir("sf0.001")
    docs = read_table(spark, data_dir, "documents").collect()
    tokens_by_doc = {
        doc.doc_id: np.array([*library.encode(doc.text).ids, 0], TOKEN_ID_DTYPE)
        for doc in docs
    }
    chunks = jobs.document_packing(spark, data_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
