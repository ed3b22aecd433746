"""Detect and redact credentials using only SQL expressions, without a shuffle.

Three regex rules detect known secret formats. Any other long, key-like string is checked with the
tests in :mod:`tallyfit.llm.randomness`. More candidates mean more false positives, so the false
discovery rate is controlled across all candidates in a document.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import literal
from tallyfit.llm.randomness import randomness_tests_sql, fdr_cutoff_sql
from tallyfit.llm.sql_arrays import let, running_max, running_sum, with_values
from tallyfit.llm.tables import VALID_TEXT_SQL


class SecretRule(NamedTuple):
    """A rule that flags ``pattern`` matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Match assignments to credential-like names, cloud access key ids and long hex strings.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
RANDOM_STRING_RULE = SecretRule(
    "random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
)
KINDS = [rule.kind for rule in (*RULES, RANDOM_STRING_RULE)]

FALSE_DISCOVERY_RATE = 0.05
# Fraction of truly random strings that the randomness tests may reject (false negatives).
MISS_RATE = 0.002
REDACTED = "[REDACTED]"


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``spans`` of its detected secrets.

    Each span has a ``kind``, and ``start`` and exclusive ``end`` offsets in code points. It covers
    a rule's full match; matches are leftmost and non-overlapping within a kind. Strings flagged by
    the randomness tests have kind ``random`` and are included unless a single rule span contains
    them. Spans are sorted by start, with ties in ``KINDS`` order.

    Null and empty texts have no spans, and long texts are scanned in full. Rows are scanned
    independently and not deduplicated. Empty input returns no rows, and other columns are ignored.
    """
    scanned_df = _with_spans(
        docs.selectExpr("doc_id", f"{VALID_TEXT_SQL} AS whole"), false_discovery_rate
    )
    return scanned_df.select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    marker: str = REDACTED,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each span found by :func:`scan_secrets` with ``marker``, keeping all rows and columns.

    Overlapping spans are merged into one marker. Null texts and texts without secrets are unchanged.
    """
    redacted_text = F.expr(f"IF(size(spans) = 0, row.text, {_redact_sql(marker)})")
    columns = (
        redacted_text if name == "text" else F.col("row")[name] for name in docs.columns
    )
    nested_df = docs.selectExpr("struct(*) AS row", f"{VALID_TEXT_SQL} AS whole")
    return (
        _with_spans(nested_df, false_discovery_rate)
        .select(*columns)
        .toDF(*docs.columns)
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _with_spans(df: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Add the secret ``spans`` found in the ``whole`` text column, plus intermediate columns."""
    is_candidate = f"m.rank = {KINDS.index(RANDOM_STRING_RULE.kind)}"
    test_result = randomness_tests_sql("replace(m.value, '=')")
    is_random = f"c.result.p_ordinary <= cutoff AND c.result.p_random >= {MISS_RATE}D"
    rule_matches = f"filter(matches, m -> NOT {is_candidate})"
    span = f"struct({literal(KINDS)}[m.rank] AS kind, m.start AS start, m.end AS end)"
    return with_values(
        df,
        matches=f"sort_array(concat({', '.join(map(_matches, (*RULES, RANDOM_STRING_RULE)))}))",
        reached=running_max("matches.end"),
        candidates=f"filter(matches, (m, i) -> {is_candidate} AND m.end > reached[i])",
        tested=f"transform(candidates, m -> struct(m AS m, {test_result} AS result))",
        cutoff=fdr_cutoff_sql(
            "array_compact(tested.result.p_ordinary)", false_discovery_rate
        ),
        secrets=f"sort_array(concat({rule_matches}, filter(tested, c -> {is_random}).m))",
        spans=f"transform(secrets, m -> {span})",
    )


def _matches(rule: SecretRule) -> str:
    """Build SQL for a rule's matches in ``whole``, with offsets from cumulative match and gap lengths."""
    pattern = literal(rule.pattern)
    match_spans = let(
        {
            "gaps": f"split(whole, {pattern})",
            "ends": running_sum(
                "transform(found, (value, i) -> length(gaps[i]) + length(value))"
            ),
        },
        f"""transform(found, (value, i) -> struct(ends[i + 1] - length(value) AS start,
            {KINDS.index(rule.kind)} AS rank, ends[i + 1] AS end, value AS value))""",
    )
    if rule.min_length:
        group = f"regexp_extract(m.value, {pattern}, {rule.group})"
        match_spans = (
            f"filter({match_spans}, m -> length({group}) >= {rule.min_length})"
        )
    bindings = {"found": f"regexp_extract_all(whole, {pattern}, 0)"}
    return let(bindings, f"IF(size(found) = 0, array(), {match_spans})")


def _redact_sql(marker: str) -> str:
    """Build SQL that replaces the ``spans`` in ``whole`` with ``marker``.

    Slicing fixed-width UTF-32 avoids scanning for each offset, so long texts with many spans stay fast.
    """

    def substring_sql(start: str, end: str) -> str:
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    redacted_segment = (
        f"concat({substring_sql('covered[i]', 's.start')}, {literal(marker)})"
    )
    segments = (
        f"transform(spans, (s, i) -> IF(s.start < covered[i], '', {redacted_segment}))"
    )
    return let(
        {"wide": "encode(whole, 'UTF-32')", "covered": running_max("spans.end")},
        f"concat(array_join({segments}, ''), {substring_sql('element_at(covered, -1)', 'length(whole)')})",
    )
