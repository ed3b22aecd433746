"""Test that each pipeline stage is applied and clean documents pass through unchanged."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tallyfit.llm.byte_bpe import TOKEN_ID_DTYPE
from tallyfit.llm.tables import DOCUMENT_COLUMNS
from tests.llm.support import documents, generate_text, table, with_edge_case_rows
from tests.support import assert_same_rows

# The insult and the credential are synthetic test data.
TOXIC = [
    f"{generate_text(n, 20)} snarfwit {generate_text(-n, 20)} snarfwit"
    for n in range(200, 220)
]
CLEAN = [*(generate_text(n, 40) for n in range(100)), generate_text(100, 100_000)]
TEXT_WITH_SECRET = "the password: hunter2hunter2 is mine"
ROWS = with_edge_case_rows(
    [*CLEAN, *TOXIC, TEXT_WITH_SECRET, CLEAN[5], f"{CLEAN[-1]} more"]
)


def corpus(spark, rows):
    metadata_exprs = (
        "'xx' AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    return documents(spark, rows).selectExpr("*", *metadata_exprs)


def expected_retained_rows() -> list[tuple]:
    first_row_by_key = {}
    for doc_id, text in ROWS:
        if text not in TOXIC:
            dedup_key = (text or "").removesuffix(" more").strip()
            redacted = "the [REDACTED] is mine" if text == TEXT_WITH_SECRET else text
            first_row_by_key.setdefault(dedup_key, (doc_id, redacted))
    return list(first_row_by_key.values())


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    corpus(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    label_rows = [(doc_id, int(text in TOXIC)) for doc_id, text in ROWS[::2]]
    table(spark, label_rows, doc_id="int64", toxic="int32").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_cleaning_stages_retain_exactly_the_clean_deduplicated_rows(spark, data_dir):
    docs_df = corpus(spark, ROWS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spark.createDataFrame(stage(spark, docs_df, data_dir).toArrow())
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        docs_df = docs_df.selectExpr("*", "1 AS before", "2 AS row", "3 AS spans")
    expected = [
        (n, t, "xx", "web", None if t is None else len(t))
        for n, t in expected_retained_rows()
    ]
    assert_same_rows(docs_df.select(*DOCUMENT_COLUMNS).collect(), expected)


def test_packed_sequences_decode_to_retained_documents(spark, data_dir, library):
    chunks = (
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset").collect()
    )
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        doc_start = chunk.sequence_id * 1024 + chunk.offset - chunk.start
        tokens_by_doc[chunk.doc_id, doc_start] += np.frombuffer(
            chunk.ids, TOKEN_ID_DTYPE
        ).tolist()
    decoded = [
        (doc_id, library.decode(ids[:-1], skip_special_tokens=False))
        for (doc_id, _), ids in tokens_by_doc.items()
    ]
    assert_same_rows(
        decoded, [(doc_id, text or "") for doc_id, text in expected_retained_rows()]
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, corpus(spark, []), data_dir).collect() == []
