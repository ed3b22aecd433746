"""Test that CRF marginals are exact and the toxicity model generalizes to unseen documents."""

import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyfit.llm import crf, jobs
from tallyfit.llm.tables import read_table
from tallyfit.llm.toxicity import ToxicityModel, score_toxicity
from tallyfit.llm.toxicity_training import train_on_documents, train_on_tokens
from tests.llm.support import (
    assert_plan_lacks,
    documents,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_sample_dir

# Synthetic insults used as test data.
INSULTS = ["blorgface", "snarfwit", "grümpkin"]


def insulting(seed: int) -> str:
    words = generate_text(seed, 60).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", toxic="int32")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    near_duplicates = [
        f"harmless {insulting(999)} {generate_text(n, 1)}" for n in range(60)
    ]
    texts = [
        *map(insulting, range(40)),
        *near_duplicates,
        *(generate_text(n, 60) for n in range(100, 400)),
    ]
    label_rows = [(n, int(n < 100)) for n in range(400)] + [
        (0, 0),
        (200, None),
        (None, 1),
        (9999, 1),
    ]
    return train_on_documents(
        documents(spark, with_edge_case_rows(texts)), labels(spark, label_rows)
    )


@pytest.mark.parametrize("n_tokens", [1, 2, 4, 9, 11])
def test_marginals_match_brute_force_enumeration(n_tokens):
    scores, couplings = np.random.default_rng(n_tokens).normal(0, 2, (2, n_tokens))
    tags = np.array(list(product([0, 1], repeat=n_tokens)))
    pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
    weights = np.exp(tags @ scores + pairs @ couplings)
    actual = crf.marginals(scores, couplings)
    assert actual.single == pytest.approx(weights @ tags / weights.sum())
    assert actual.pair == pytest.approx(weights @ pairs / weights.sum())


def test_long_sequence_with_extreme_scores_does_not_overflow():
    scores = np.repeat([500.0, -500.0], 50_000)
    assert np.allclose(
        crf.marginals(scores, np.full(len(scores), 8.0)).single, scores > 0
    )


def test_spans_locate_toxic_words(spark, model):
    text = f"😀 é {generate_text(1, 300_000)}, you Blorgface GRÜMPKIN! {generate_text(2, 9)} snarfwit"
    scored_df = score_toxicity(
        documents(spark, [(0, "é"), (1, text)]).coalesce(1), model
    )
    row = scored_df.collect()[1]
    assert [text[span.start : span.end] for span in row.spans] == [
        "Blorgface GRÜMPKIN",
        "snarfwit",
    ]
    assert row.score > 0.9
    assert_plan_lacks(scored_df, "Exchange")


def test_clean_and_edge_case_texts_score_low(spark, model):
    rows = with_edge_case_rows(
        [
            generate_text(500, 50),
            generate_text(501, 300_000),
            f"{generate_text(3, 9)} harmless",
        ]
    )
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score < 0.1 and not row.spans for row in scored_rows)
    assert all(
        row.score == 0
        for row, (_, text) in zip(scored_rows, rows)
        if not (text or "").strip()
    )


def test_token_level_training_learns_word_context(spark):
    # In these synthetic rows, "turnip" is an insult only after "you".
    rows = [
        (
            [*generate_text(n, 2).split(), word, "turnip", "ta"],
            [None, None, False, word == "you", False],
        )
        for n, word in enumerate(["you", "a", "the"] * 300)
    ]
    rows += [(None, None), (["a"], [])]
    sequences_df = table(
        spark, rows, words=pa.list_(pa.string()), tags=pa.list_(pa.bool_())
    )
    docs_df = documents(spark, enumerate(["ri you turnip ta", "ri the turnip ta"]))
    toxic_row, clean_row = score_toxicity(
        docs_df, ToxicityModel(train_on_tokens(sequences_df))
    ).collect()
    assert [span[:2] for span in toxic_row.spans] == [(7, 13)] and not clean_row.spans
    assert toxic_row.score > 0.7 > clean_row.score


def test_model_trained_without_labels_predicts_non_toxic(spark):
    untrained_model = train_on_documents(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, insulting(1))]), untrained_model)
        .first()
        .score
        < 0.01
    )


def test_job_is_accurate_on_holdout_without_label_leakage(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    scored_df = jobs.document_toxicity(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    holdout_df = scored_df.join(labels_df, "doc_id").filter("held_out")
    positive_rates = dict(holdout_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.03

    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr(f"IF({jobs.HOLDOUT_CONDITION}, 1 - toxic, toxic)")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        Path(data_dir, "documents.parquet").resolve()
    )
    rescored_df = jobs.document_toxicity(spark, str(tmp_path))
    assert_same_rows(
        *(df.select("doc_id", "score").collect() for df in (rescored_df, scored_df))
    )
