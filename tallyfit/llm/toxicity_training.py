"""Train the toxicity model on a bounded sample of labelled rows.

The tagger is trained on token-level labels. When only document-level labels are available, token
labels are derived from the words and stems that distinguish toxic documents from clean ones.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import array_sql, literal
from tallyfit.llm.arrays import list_array, lengths_to_offsets
from tallyfit.llm.tables import VALID_TEXT_SQL
from tallyfit.llm.tagger import STEM_LENGTHS, Tagger, Tokens, tokenize
from tallyfit.llm.toxicity import ToxicityModel, compute_document_features
from tallyfit.llm.workers import chunked_udf
from tallyfit.sources.workspace import checkpoint, release_spool, spool

# Training limits: documents and token windows per class, and candidate toxic words.
DOCS_PER_CLASS = 10_000
WINDOWS_PER_CLASS = 8_000
MAX_CANDIDATE_WORDS = 20_000
WINDOW_TOKENS = 16
# A candidate word must be this many times more common in toxic than in clean documents.
MIN_LIFT = 20
MIN_WEIGHT = 0.01

_SKETCH_SIZE = 15
_WEIGHT_VARIANCE = 10.0
_NEWTON_STEPS = 50


def train_on_documents(
    docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS
) -> ToxicityModel:
    """Fit a model to document-level ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``docs_per_class`` documents are sampled from each class by a hash of their ids. Null
    labels and labels without a matching document are ignored, and conflicting labels resolve to
    toxic. Exact and near duplicates count once. Unless both classes have documents, the model flags
    nothing as toxic.
    """

    def split_words(texts: pa.Array) -> pa.Array:
        words, word_indices, offsets = tokenize(texts)[0]
        return list_array(words.take(word_indices), offsets)

    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    sampled_labels = _sample_per_class(doc_labels, "doc_id", "toxic", docs_per_class)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    words = chunked_udf(docs.sparkSession, split_words, "ARRAY<STRING>")(
        F.expr(VALID_TEXT_SQL)
    )
    sample = labelled_docs.select(
        F.monotonically_increasing_id(), "doc_id", "toxic", words
    )
    spooled = spool(sample.toDF("doc", "doc_id", "toxic", "words")).rows
    sample = spooled.join(
        F.broadcast(_deduplicate_sample(spooled, 2 * docs_per_class)), "doc"
    )
    model = _calibrate(
        train_on_tokens(label_tokens(sample), of_interest="suspect"), sample
    )
    release_spool(spooled)
    return model


def train_on_tokens(
    sequences: DataFrame,
    windows_per_class: int = WINDOWS_PER_CLASS,
    of_interest: str = "tags",
) -> Tagger:
    """Fit a tagger to equal-length arrays of ``words`` and boolean ``tags``; null tags are false.

    Sequences are split into windows of ``WINDOW_TOKENS``. Training samples at most
    ``windows_per_class`` windows that contain a token flagged in the ``of_interest`` column, and at
    most as many that do not.
    """
    columns = {"words": "words", "tags": "tags", "marks": of_interest}
    starts_sql = f"explode(sequence(1, size(words), {WINDOW_TOKENS})) AS start"
    windows = (
        sequences.select(
            *(F.col(source).alias(name) for name, source in columns.items())
        )
        .filter("size(words) > 0")
        .selectExpr("*", starts_sql)
        .selectExpr(
            *(f"slice({name}, start, {WINDOW_TOKENS}) AS {name}" for name in columns)
        )
        .filter("size(words) = size(tags)")
    )
    sample = _sample_per_class(
        windows, "words", "array_contains(marks, true) <=> true", windows_per_class
    )
    words, tags = (
        column.combine_chunks() for column in sample.select("words", "tags").toArrow()
    )
    tokens = Tokens.of(
        words.flatten().fill_null(""), lengths_to_offsets(words.value_lengths())
    )
    tagger = Tagger.fit(
        tokens, tags.flatten().fill_null(False).to_numpy(zero_copy_only=False)
    )
    return tagger.pruned(MIN_WEIGHT)


def label_tokens(sample: DataFrame) -> DataFrame:
    """Derive token labels from rows with a unique ``doc``, its ``words`` and a boolean ``toxic``.

    Words from :func:`find_candidate_words` are flagged in ``suspect`` for all documents, but in
    ``tags`` only for toxic ones.
    """
    is_candidate = (
        f"word IN ({', '.join(map(literal, find_candidate_words(sample) or [None]))})"
    )
    return sample.selectExpr(
        "words",
        f"transform(words, word -> {is_candidate}) AS suspect",
        "IF(toxic, suspect, array_repeat(false, size(words))) AS tags",
    )


def find_candidate_words(sample: DataFrame) -> list[str]:
    """Return the words whose full form or stem is associated with toxic rows in ``sample``.

    A word's log-likelihood ratio must either exceed a multiple-testing threshold or be the highest
    in some toxic document, since every toxic document must contain something toxic.
    """
    doc_words = sample.selectExpr(
        "doc", "toxic", "explode(array_distinct(words)) AS word"
    )
    counts = doc_words.groupBy("word").agg(
        F.expr("count_if(toxic) AS in_toxic"), F.expr("count_if(NOT toxic) AS in_clean")
    )
    counts, totals = checkpoint(
        counts, toxic="sum(in_toxic)", clean="sum(in_clean)", n="count(*)"
    )
    if not totals["toxic"] or not totals["clean"]:
        return []
    candidates = checkpoint(
        _compute_log_likelihood_ratios(counts, totals["toxic"] / totals["clean"])
    ).rows
    by_toxic_doc = (
        doc_words.filter("toxic").join(F.broadcast(candidates), "word").groupBy("doc")
    )
    top_words = by_toxic_doc.agg(
        F.expr("max(struct(evidence, word)).word AS word")
    ).select("word")
    threshold = math.log(totals["n"] * (1 + len(STEM_LENGTHS)))
    significant = candidates.filter(F.col("evidence") > threshold).select("word")
    return sorted(row.word for row in top_words.union(significant).distinct().collect())


def _compute_log_likelihood_ratios(counts: DataFrame, prior_odds: float) -> DataFrame:
    """Return each word's highest log-likelihood ratio across its full form and stems.

    Only forms with sufficient lift are considered.
    """
    forms = array_sql(
        ["word", *(f"concat(left(word, {length}), '-')" for length in STEM_LENGTHS)]
    )
    word_forms = counts.selectExpr("*", f"explode(array_distinct({forms})) AS form")
    llr_sql = " + ".join(
        f"IF({column} > 0, {column} * ln({column} / (in_toxic + in_clean) / {prior}D), 0)"
        for column, prior in (
            ("in_toxic", prior_odds / (1 + prior_odds)),
            ("in_clean", 1 / (1 + prior_odds)),
        )
    )
    top_forms = (
        word_forms.groupBy("form")
        .agg(F.expr("sum(in_toxic) AS in_toxic"), F.expr("sum(in_clean) AS in_clean"))
        .filter(f"in_toxic >= greatest(3, in_clean * {MIN_LIFT * prior_odds}D)")
        .selectExpr("form", f"{llr_sql} AS evidence")
        .orderBy(F.desc("evidence"), "form")
        .limit(MAX_CANDIDATE_WORDS)
    )
    return (
        word_forms.join(F.broadcast(top_forms), "form")
        .groupBy("word")
        .agg(F.expr("max(evidence) AS evidence"))
        .orderBy(F.desc("evidence"), "word")
        .limit(MAX_CANDIDATE_WORDS)
    )


def _sample_per_class(df: DataFrame, key: str, condition: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows each where ``condition`` is true and false, by ``key`` hash."""
    ordered = df.withColumn("lot", F.xxhash64(key)).orderBy("lot", *df.columns)
    positives, negatives = (
        ordered.filter(f"{prefix} ({condition})").limit(limit) for prefix in ("", "NOT")
    )
    return positives.union(negatives).drop("lot")


def _deduplicate_sample(sample: DataFrame, limit: int) -> DataFrame:
    """Return the ``doc`` ids to keep after removing near duplicates within each class.

    A document is kept if it is the first in its class to have most of the shingles in its bottom-k
    sketch. Without this step, every rare word in a heavily duplicated toxic text would look toxic.
    """
    shingles = "transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))"
    sketch = (
        f"slice(sort_array(array_distinct({shingles})), 1, {_SKETCH_SIZE}) AS sketch"
    )
    deduplicated = (
        sample.selectExpr("doc_id", "doc", "toxic", sketch)
        .selectExpr("*", "explode_outer(sketch) AS phrase")
        .groupBy("toxic", "phrase")
        .agg(F.expr("min(struct(doc_id, doc, size(sketch) AS size)) AS first"))
        .groupBy("first.doc", "first.size")
        .count()
        .filter("2 * count > size")
    )
    return checkpoint(deduplicated.select("doc").orderBy("doc").limit(limit)).rows


def _calibrate(tagger: Tagger, sample: DataFrame) -> ToxicityModel:
    """Fit a logistic regression that predicts document toxicity from the tagger's marginals."""
    broadcast_tagger = sample.sparkSession.sparkContext.broadcast(tagger)

    def aggregate_marginals(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)[0]
        return pa.array(
            compute_document_features(
                broadcast_tagger.value.marginals(tokens), tokens.offsets
            ).tolist()
        )

    features_udf = chunked_udf(
        sample.sparkSession, aggregate_marginals, "ARRAY<DOUBLE>"
    )
    rows = sorted(
        sample.select(features_udf(F.array_join("words", " ")), "toxic").collect()
    )
    model = ToxicityModel(tagger)
    if len({row.toxic for row in rows}) < 2:
        return model
    features, labels = map(np.array, zip(*rows))
    weights = np.array(model.weights)
    for _ in range(_NEWTON_STEPS):
        predictions = 1 / (1 + np.exp(-features @ weights))
        gradient = (labels - predictions) @ features - (
            weights - model.weights
        ) / _WEIGHT_VARIANCE
        hessian = features.T * predictions * (1 - predictions) @ features
        step = np.linalg.solve(
            hessian + np.eye(len(weights)) / _WEIGHT_VARIANCE, gradient
        )
        weights += step / max(np.abs(step).max(), 1)
    return ToxicityModel(tagger, tuple(weights.tolist()))
