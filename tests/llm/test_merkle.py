"""Test equality checks by Merkle root and detection of edited paragraphs by tree comparison."""

import random
import re
from hashlib import sha256
from itertools import accumulate

import pytest

from tallyfit.llm import merkle
from tallyfit.llm.__main__ import main
from tests.llm.support import (
    assert_plan_lacks,
    documents,
    generate_text,
    table,
    with_edge_case_rows,
)

LONG_TEXT = "\n".join(generate_text(n, 4) for n in range(30_000))


def digest(*parts: str) -> str:
    return sha256(":".join(parts).encode()).hexdigest()


def reference_merkle_root(text: str) -> str:
    sections = [[]]
    for line in text.split("\n"):
        sections[-1].append(leaf := digest("paragraph", line))
        if line in ("", "\r") or leaf[0] in "01":
            sections.append([])
    return digest(
        "document", *(digest("section", *leaves) for leaves in sections if leaves)
    )


def missing_line_spans(text: str, other: str) -> list[tuple[int, int]]:
    lines = text.split("\n")
    other_lines = set(other.split("\n"))
    starts = accumulate((len(line) + 1 for line in lines), initial=0)
    return [
        (start, start + len(line))
        for start, line in zip(starts, lines)
        if line not in other_lines
    ]


def reference_similarity(old: str, new: str) -> float:
    diffs = [
        [a[start:end] for start, end in missing_line_spans(a, b)]
        for a, b in ((old, new), (new, old))
    ]
    split_clauses = re.compile("[^.,。]{0,250}[.,。]{0,5}").findall
    removed, added = (
        {clause for line in diff for clause in split_clauses(line)} for diff in diffs
    )
    edited_chars = sum(map(len, diffs[0] + diffs[1])) - 2 * sum(
        map(len, removed & added)
    )
    total_chars = len((old + new).replace("\n", ""))
    return 1 - edited_chars / total_chars if total_chars else float(old == new)


def compare_pairs(spark, pairs):
    comparison_df = merkle.compare_versions(
        table(spark, pairs, text="string", new="string"), "new"
    )
    return [row[0] for row in comparison_df.select("new_comparison").collect()]


def test_roots_match_reference_and_differ_for_distinct_texts(spark):
    rows = with_edge_case_rows(
        ["a\nb", "b\na", "a\nb\n", "a\n\nb", "a\r\nb", "ab", LONG_TEXT, LONG_TEXT + "."]
    )
    fingerprints_df = merkle.fingerprint_documents(documents(spark, rows)).select(
        "doc_id", "fingerprint"
    )
    roots = fingerprints_df.collect()
    assert roots == [
        (doc_id, reference_merkle_root(text or "")) for doc_id, text in rows
    ]
    assert len({root for _, root in roots}) == len({text or "" for _, text in rows})
    assert_plan_lacks(fingerprints_df, "Exchange", "Python", "Arrow")


def test_locates_edit_in_both_versions(spark):
    (result,) = compare_pairs(spark, [("é😀\nold\n\nend", "new\né😀\nnewer\n\nend")])
    assert (result.equal, result.removed, result.added) == (
        False,
        [(3, 6)],
        [(0, 3), (7, 12)],
    )
    assert result.likeness == pytest.approx(10 / 21)


def test_removed_and_added_spans_match_reference(spark):
    rng = random.Random(0)
    lines = ["", *(generate_text(n, 3) for n in range(30))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(40))) for _ in range(200)]
    pairs = [
        *zip(texts, texts[1:]),
        (LONG_TEXT, LONG_TEXT[:200_000] + "x" + LONG_TEXT[200_000:]),
        (LONG_TEXT, ""),
    ]
    actual = [(result.removed, result.added) for result in compare_pairs(spark, pairs)]
    assert actual == [
        (missing_line_spans(old, new), missing_line_spans(new, old))
        for old, new in pairs
    ]


def test_similarity_counts_unchanged_clauses_in_edited_paragraph(spark):
    (result,) = compare_pairs(spark, [("One, two. End.", "One, three. End.")])
    assert (result.removed, result.added) == ([(0, 14)], [(0, 16)])
    assert result.likeness == pytest.approx(18 / 30)


def test_similarity_matches_reference(spark):
    rng = random.Random(1)
    parts = ["a", "é😀", " ", ".", ", ", "。", "\n", "\r\n", "😀" * 200]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    line = LONG_TEXT.replace("\n", ". ")
    pairs = [*zip(texts, texts[1:]), (line, line[:200_000] + "x" + line[200_000:])]
    actual = [result.likeness for result in compare_pairs(spark, pairs)]
    assert actual == pytest.approx(
        [reference_similarity(old, new) for old, new in pairs]
    )


def test_similarity_of_empty_reordered_and_unrelated_texts(spark):
    pairs = [(None, ""), ("a", "a"), ("", "\n"), ("a\nb", "b\na")]
    pairs += [("a\n\nb", "c\n\nd"), ("a", None)]
    actual = [(result.equal, result.likeness) for result in compare_pairs(spark, pairs)]
    assert actual == [
        (True, 1),
        (True, 1),
        (False, 0),
        (False, 1),
        (False, 0),
        (False, 0),
    ]


def test_compares_trees_written_by_cli_without_source_text(spark, tmp_path):
    documents(spark, [(1, "kept\ngone")]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["fingerprints", str(tmp_path), f"{tmp_path}/trees"])
    trees_df = spark.read.parquet(f"{tmp_path}/trees")
    result = trees_df.selectExpr(merkle.compare("tree", merkle.tree("'kept'"))).first()[
        0
    ]
    assert (result.removed, result.added) == ([(5, 9)], [])


def test_empty_input_returns_no_fingerprints(spark):
    assert merkle.fingerprint_documents(documents(spark, [])).collect() == []
