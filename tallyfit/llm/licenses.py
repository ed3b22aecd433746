"""Detect license texts and notices using dictionary compression.

A text block that contains a template compresses better with that template as the zstandard
dictionary, regardless of wrapping, indentation or minor rewording. Candidate blocks are taken from
around license keywords. Templates are ranked by bytes saved, and each candidate is then verified
with a word-level diff, because compression cannot detect that a single "not" or version number
changes the meaning.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyfit.llm.license_texts import TEMPLATES, LicenseTemplate
from tallyfit.llm.tables import VALID_TEXT_SQL
from tallyfit.llm.workers import chunked_udf

# Every template must contain at least one of these keywords.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|permission|redistribut|warrant|liab|commons|domain|cc\W+by"
# Adding or removing any of these words changes the meaning of a notice.
DECISIVE_WORDS = frozenset(
    "not no non never neither without except only later lesser affero noncommercial".split()
)
# A template is a candidate if it saves at least this fraction of its own compressed size.
MIN_SAVING = 0.2
# Maximum fraction of a template's words that may be inserted, deleted or replaced.
TOLERANCE = 0.1
# At this level and above, zstandard parses small blocks optimally and does not miss short templates.
COMPRESSION_LEVEL = 13

NOTICES_SCHEMA = """ARRAY<STRUCT<license: STRING, start: BIGINT, end: BIGINT, saved_bytes: INT,
    differences: ARRAY<STRUCT<expected: STRING, found: STRING>>>>"""

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
Difference = tuple[list[str], list[str]]


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each document's ``doc_id``, sorted ``licenses`` ids and matching ``notices``.

    Each notice contains the ``license``, ``start`` and exclusive ``end`` offsets in code points,
    the bytes saved by its template, and its ``differences`` from the template, ignoring case and
    punctuation. Notices never overlap: conflicts are resolved by most bytes saved, then longest
    template, then template order.

    Null and empty texts have no notices. Long texts are scanned in full, block by block. Rows are
    not deduplicated, empty input returns no rows, and other columns are ignored.
    """
    templates = tuple(templates)
    for template in templates:
        if not re.search(LICENSE_KEYWORD_PATTERN, template.text):
            raise ValueError(
                f"a template of {template.license} has no word that matches {LICENSE_KEYWORD_PATTERN}"
            )
    arrow_type = to_arrow_type(DataType.fromDDL(NOTICES_SCHEMA))

    def find_notices(texts: pa.Array) -> pa.Array:
        notices = [[]] * len(texts)
        for index in pc.indices_nonzero(
            pc.match_substring_regex(texts, LICENSE_KEYWORD_PATTERN)
        ).to_pylist():
            notices[index] = _get_scanner(templates).scan(texts[index].as_py())
        return pa.array(notices, arrow_type)

    notices = chunked_udf(docs.sparkSession, find_notices, NOTICES_SCHEMA)(
        F.expr(VALID_TEXT_SQL)
    )
    return docs.select("doc_id", notices.alias("notices")).selectExpr(
        "doc_id", "sort_array(array_distinct(notices.license)) AS licenses", "notices"
    )


class _CompiledTemplate:
    """A license template's normalized words and dictionary compressor."""

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words = _normalize_words(_WORD.findall(template.text))
        self.max_edits = int(TOLERANCE * len(self.words))
        # Compression savings are most accurate when the block is not much longer than the template.
        self.stride = 16
        while self.stride < len(self.words) + self.max_edits:
            self.stride *= 4
        content = _encode_block(self.words)
        baseline = _build_compressor()
        self.own_size = len(baseline.compress(content)) - len(
            baseline.compress(_encode_block([]))
        )
        self.compressor = _build_compressor(content)

    def confirm(
        self, words: list[str], low: int, high: int
    ) -> Iterator[tuple[int, int, list]]:
        """Yield the start, end and differences of each match within tolerance in ``words[low:high]``.

        Anchor an alignment on the longest common run of words, then search both sides of that run.
        """
        if len(set(self.words).difference(words[low:high])) > self.max_edits:
            return
        matcher = SequenceMatcher(None, self.words, words[low:high], autojunk=False)
        min_run_length = (len(self.words) - self.max_edits) / (self.max_edits + 1)
        pending_ranges = [(0, high - low)]
        while pending_ranges:
            left, right = pending_ranges.pop()
            template_pos, block_pos, size = matcher.find_longest_match(
                blo=left, bhi=right
            )
            if size >= min_run_length:
                pending_ranges += [(left, block_pos), (block_pos + size, right)]
                origin = low + block_pos - template_pos
                start, end, differences = self._align(words, origin)
                if self._tolerates(differences):
                    yield start, end, differences

    def _align(
        self, words: list[str], origin: int
    ) -> tuple[int, int, list[Difference]]:
        low = max(origin - self.max_edits, 0)
        window = words[low : origin + len(self.words) + self.max_edits]
        runs = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        differences, template_end, end = [], 0, runs[0].b
        for run in runs:
            differences.append((self.words[template_end : run.a], window[end : run.b]))
            template_end = run.a + run.size
            end = run.b + run.size
        differences.append((self.words[template_end:], []))
        return low + runs[0].b, low + end, list(filter(any, differences))

    def _tolerates(self, differences: list[Difference]) -> bool:
        return sum(
            max(map(len, pair)) for pair in differences
        ) <= self.max_edits and not any(
            DECISIVE_WORDS.intersection(expected + found)
            or re.search(r"\d", "".join(expected))
            for expected, found in differences
        )


class _LicenseScanner:
    def __init__(self, templates: tuple[LicenseTemplate, ...]):
        self._by_stride = defaultdict(list)
        for compiled in map(_CompiledTemplate, templates):
            self._by_stride[compiled.stride].append(compiled)
        self._plain = _build_compressor()
        gaps = (
            len(gap)
            for template in templates
            for gap in re.split(LICENSE_KEYWORD_PATTERN, template.text)
        )
        # Allow extra room for comment markers and indentation between a notice's keywords.
        self._reach = max(gaps, default=0) + 100

    def scan(self, text: str) -> list[dict]:
        notices = (
            notice
            for span in self._regions(text)
            for notice in self._notices(text, *span)
        )
        return sorted(notices, key=lambda notice: notice["start"])

    def _regions(self, text: str) -> list[list[int]]:
        regions = []
        for keyword in re.finditer(LICENSE_KEYWORD_PATTERN, text):
            if not regions or keyword.start() - self._reach > regions[-1][1]:
                regions.append([max(keyword.start() - self._reach, 0), 0])
            regions[-1][1] = keyword.end() + self._reach
        return regions

    def _notices(self, text: str, region_start: int, region_end: int) -> Iterator[dict]:
        matches = list(_WORD.finditer(text, region_start, region_end))
        words = _normalize_words([match[0] for match in matches])
        matched_indices = set()
        for saved_bytes, template, low, high in self._winners(words):
            for start, end, differences in template.confirm(words, low, high):
                is_negated = "not" in words[max(start - 2, 0) : start]
                if not is_negated and matched_indices.isdisjoint(range(start, end)):
                    matched_indices.update(range(start, end))
                    yield {
                        "license": template.license,
                        "start": matches[start].start(),
                        "end": matches[end - 1].end(),
                        "saved_bytes": saved_bytes,
                        "differences": [
                            tuple(map(" ".join, pair)) for pair in differences
                        ],
                    }

    def _winners(
        self, words: list[str]
    ) -> list[tuple[int, _CompiledTemplate, int, int]]:
        """Rank template-block pairs by bytes saved. Blocks overlap by half so any notice fits in one."""
        candidates = []
        for stride, templates in self._by_stride.items():
            for low in range(0, max(len(words) - stride, 1), stride):
                high = min(low + 2 * stride, len(words))
                if re.search(
                    LICENSE_KEYWORD_PATTERN.encode(),
                    block := _encode_block(words[low:high]),
                ):
                    candidates += [
                        (*saving, low, high)
                        for saving in self._savings(block, templates)
                    ]
        return sorted(
            candidates, key=lambda candidate: (-candidate[0], -len(candidate[1].words))
        )

    def _savings(
        self, block: bytes, templates: list[_CompiledTemplate]
    ) -> Iterator[tuple[int, _CompiledTemplate]]:
        baseline_size = len(self._plain.compress(block))
        for template in templates:
            saved_bytes = baseline_size - len(template.compressor.compress(block))
            if saved_bytes >= MIN_SAVING * template.own_size:
                yield saved_bytes, template


@lru_cache(maxsize=1)
def _get_scanner(templates: tuple[LicenseTemplate, ...]) -> _LicenseScanner:
    """Build and cache a scanner on each worker, since compressors cannot be pickled."""
    return _LicenseScanner(templates)


def _normalize_words(words: list[str]) -> list[str]:
    return [word.lower().replace("licenc", "licens") for word in words]


def _encode_block(words: list[str]) -> bytes:
    # Pad the end: zstandard does not search the last eight bytes of a dictionary or block.
    return f" {' '.join(words)} {'.' * 8}".encode()


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, raw_dict, write_content_size=False
    )
