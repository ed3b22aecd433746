"""Test that the license scanner detects notices in any layout and rejects misleading near matches."""

import textwrap

import pytest

from tallyfit.llm import jobs
from tallyfit.llm.license_texts import TEMPLATES, LicenseTemplate
from tallyfit.llm.licenses import scan_licenses
from tallyfit.llm.tables import read_table
from tests.llm.support import (
    assert_plan_lacks,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import get_sample_dir

FULL_TEXT = {template.license: template.text for template in reversed(TEMPLATES)}


def scan(spark, texts, **options):
    return scan_licenses(documents(spark, enumerate(texts)), **options).collect()


def as_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(text, 60, break_on_hyphens=False), "     * ")


@pytest.mark.parametrize("layout", [str, str.upper, as_comment])
def test_matches_each_template_exactly_in_any_context(spark, layout):
    cases = [
        (template, n_words)
        for template in TEMPLATES
        for n_words in (0, 3, 7, 12, 20, 40, 300)
    ]
    texts = [
        f"{generate_text(seed, n_words)}.\n{layout(template.text)}\n{generate_text(-seed, n_words // 2)}"
        for seed, (template, n_words) in enumerate(cases)
    ]
    actual = [
        [(notice.license, notice.differences) for notice in row.notices]
        for row in scan(spark, texts)
    ]
    assert actual == [[(template.license, [])] for template, _ in cases]


def test_reports_minor_wording_differences(spark):
    text = (
        FULL_TEXT["MIT"]
        .replace("AUTHORS OR COPYRIGHT HOLDERS", "GUILD")
        .replace("merge, ", "")
    )
    (notice,) = scan(spark, [text])[0].notices
    assert notice.license == "MIT"
    assert notice.differences == [
        ("merge", ""),
        ("authors or copyright holders", "guild"),
    ]


def test_rejects_near_matches_with_different_meaning(spark):
    texts = [
        FULL_TEXT["MIT"].replace("hereby granted", "hereby not granted"),
        FULL_TEXT["MIT"][:400],
        FULL_TEXT["GPL-3.0-or-later"].replace("version 3", "version 4"),
        "Licensed under the Apache License, Version 1.1.",
        "This is not licensed under the MIT License.",
        "A driving license gives you rights, but all seats are reserved.",
    ]
    assert [row.licenses for row in scan(spark, texts)] == [[]] * len(texts)


def test_locates_all_notices_in_long_text(spark):
    text = (
        f"é😀 {generate_text(0, 400_000)} "
        + "All rights reserved. Shared under CC BY-SA 4.0! " * 200
    )
    (row,) = scan(spark, [text])
    assert row.licenses == ["CC-BY-SA-4.0", "LicenseRef-All-Rights-Reserved"]
    matched_texts = [text[notice.start : notice.end] for notice in row.notices]
    assert matched_texts == ["All rights reserved", "under CC BY-SA 4.0"] * 200


def test_custom_templates_replace_defaults_and_ties_resolve_to_first(spark):
    custom_templates = [
        LicenseTemplate(name, "use is licensed to members of the guild")
        for name in ("A", "B")
    ]
    texts = ["Use is licenced to members of the Guild.", "All rights reserved."]
    assert [row.licenses for row in scan(spark, texts, templates=custom_templates)] == [
        ["A"],
        [],
    ]
    with pytest.raises(ValueError, match="no word"):
        scan(spark, texts, templates=[LicenseTemplate("C", "do as you like")])


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = with_edge_case_rows(["Released under the MIT License."])
    scanned_df = scan_licenses(documents(spark, rows))
    assert [row[:2] for row in scanned_df.collect()] == [
        (doc_id, ["MIT"] * (doc_id == 0)) for doc_id, _ in rows
    ]
    assert_plan_lacks(scanned_df, "Exchange")
    assert scan(spark, []) == []


def test_job_detects_licenses_in_sample_documents(spark):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "MIT License",
    }
    data_dir = get_sample_dir("sf0.01")
    licenses_df = jobs.document_licenses(spark, data_dir)
    for row in (
        read_table(spark, data_dir, "documents")
        .join(licenses_df, "doc_id", "left")
        .collect()
    ):
        assert row.licenses == [
            name for name, phrase in phrases.items() if phrase in row.text
        ]
