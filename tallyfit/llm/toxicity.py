"""Tag toxic spans with a conditional random field, and score documents from its marginals."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm.arrays import get_bytes_and_offsets, list_array
from tallyfit.llm.characters import is_continuation_byte
from tallyfit.llm.tables import VALID_TEXT_SQL
from tallyfit.llm.tagger import Tagger, tokenize
from tallyfit.llm.workers import chunked_udf

_RESULT_SCHEMA = (
    "score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, probability: DOUBLE>>"
)


class ToxicityModel(NamedTuple):
    """A tagger and the weights that map :func:`compute_document_features` output to log odds.

    With the default weights, a single word with toxic probability 1 gives a score of 0.98.
    """

    tagger: Tagger
    weights: tuple[float, ...] = (-6.0, 7.0, 4.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` with the ``score`` and ``spans`` from :func:`toxicity`.

    Every row is scored independently, including duplicates. Empty input returns no rows, and only
    the text column affects scoring.
    """
    prediction = toxicity(docs.sparkSession, F.expr(VALID_TEXT_SQL), model)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Return a struct column with a text's overall ``score`` (0 to 1) and its toxic ``spans``.

    A span is a run of words with marginals above 0.5. It has a ``start`` and an exclusive ``end``
    in code points, and its highest marginal as ``probability``. A text without words, such as a
    null or empty one, scores 0.
    """
    broadcast_model = spark.sparkContext.broadcast(model)

    def tag_spans(texts: pa.Array) -> pa.Array:
        return _score_texts(texts, broadcast_model.value)

    return chunked_udf(spark, tag_spans, _RESULT_SCHEMA)(text)


def compute_document_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Aggregate token marginals into one feature vector per text.

    The features are an intercept, the maximum marginal, log1p of the sum of squared marginals, and
    an interaction between the maximum and log length, which can discount a match in a long text.
    Squaring keeps thousands of near-zero marginals from adding up to a significant total.
    """
    max_marginal, sum_squares = np.zeros((2, len(offsets) - 1))
    non_empty = np.flatnonzero(np.diff(offsets))
    max_marginal[non_empty] = np.maximum.reduceat(marginals, offsets[non_empty])
    sum_squares[non_empty] = np.add.reduceat(marginals**2, offsets[non_empty])
    length_interaction = max_marginal * np.log1p(np.diff(offsets) / 256)
    return np.column_stack(
        [
            np.ones_like(max_marginal),
            max_marginal,
            np.log1p(sum_squares),
            length_interaction,
        ]
    )


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    tokens, byte_starts, byte_ends = tokenize(texts)
    marginals = model.tagger.marginals(tokens)
    log_odds = compute_document_features(marginals, tokens.offsets) @ model.weights
    scores = (np.diff(tokens.offsets) > 0) / (1 + np.exp(-log_odds))

    is_toxic = marginals > 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & tokens.follows_another()
    first_tokens = np.flatnonzero(is_toxic & ~continues_span)
    last_tokens = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    starts, ends = _to_code_point_spans(
        texts, byte_starts[first_tokens], byte_ends[last_tokens]
    )
    probabilities = np.maximum.reduceat(marginals, first_tokens)
    spans = pa.StructArray.from_arrays(
        [starts, ends, probabilities], ["start", "end", "probability"]
    )
    spans_by_text = list_array(spans, np.searchsorted(first_tokens, tokens.offsets))
    return pa.StructArray.from_arrays([scores, spans_by_text], ["score", "spans"])


def _to_code_point_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to code point offsets within each text."""
    content, offsets = get_bytes_and_offsets(texts)
    positions = np.array(
        [offsets[np.searchsorted(offsets, starts, "right") - 1], starts, ends]
    )
    positions -= np.searchsorted(
        np.flatnonzero(is_continuation_byte(content)), positions
    )
    return positions[1:] - positions[0]
