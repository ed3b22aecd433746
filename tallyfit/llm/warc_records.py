"""Serialize WARC 1.1 (ISO 28500) records, and parse them incrementally to allow early exit."""

import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

# WARC headers that map to dedicated columns.
HEADER_COLUMNS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Date": "date",
    "WARC-Target-URI": "target_uri",
    "WARC-Payload-Digest": "payload_digest",
    "WARC-Refers-To": "refers_to",
    "Content-Type": "content_type",
}
MAX_HEAD_BYTES = 2**24

_HEADER_TO_COLUMN = {name.lower(): column for name, column in HEADER_COLUMNS.items()}
_BLANK_LINES = (b"\r\n", b"\n")
_FIELD = re.compile(r"^([^:\s]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)
_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
# The gzip member signature, and the bytes on either side of an uncompressed record boundary.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_VERSION = b"WARC/1."
_SEARCH_BYTES, _PROBE_BYTES = 2**16, 2**12

Record = dict[str, Any]


def format_record(record: Mapping[str, Any]) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding header control characters."""
    block = (record.get("http_head") or "").encode("latin-1") + (
        record.get("payload") or b""
    )
    headers = {name: record.get(column) for name, column in HEADER_COLUMNS.items()}
    headers |= dict(record.get("headers") or ()) | {"Content-Length": len(block)}
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [
        "WARC/1.1",
        *(_CONTROL.sub(lambda match: quote(match[0]), field) for field in fields),
    ]
    return b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])


def read_records(
    stream: BinaryIO, predicate: Callable[[Record], bool], with_payload: bool
) -> Iterator[Record]:
    """Yield matching records from an uncompressed stream, raising ``ValueError`` if it is corrupt.

    ``predicate`` is evaluated after the WARC headers and again after the HTTP headers. The rest of
    a rejected record is skipped, and payloads are read only if ``with_payload`` is true.
    """
    while line := stream.readline(MAX_HEAD_BYTES):
        if line in _BLANK_LINES:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        record = _parse_warc_headers(
            _read_head(stream, MAX_HEAD_BYTES).decode(errors="replace")
        )
        remaining_bytes = record["content_length"]
        if is_match := predicate(record):
            is_http = (
                (record["content_type"] or "").lower().startswith("application/http")
            )
            http_head = (
                _read_head(stream, min(remaining_bytes, MAX_HEAD_BYTES))
                if is_http
                else b""
            )
            remaining_bytes -= len(http_head)
            record |= _parse_http_headers(http_head.decode("latin-1"))
            is_match = predicate(record)
        if is_match and with_payload:
            record["payload"] = stream.read(remaining_bytes)
        else:
            stream.seek(remaining_bytes, io.SEEK_CUR)
        if stream.readline(2) not in _BLANK_LINES:
            raise ValueError(
                f"record {record['record_id']} is cut off or longer than it says"
            )
        if is_match:
            yield record


def find_next_record_start(file: BinaryIO, start: int, end: int, gzipped: bool) -> int:
    """Return the first apparent record offset at or after ``start``, or ``end`` if there is none.

    A WARC nested in a payload can produce a false positive. Reading up to that offset truncates
    the outer record, so it always raises an error rather than failing silently.
    """
    if start == 0:
        return 0
    marker, prefix_len = (
        (_GZIP_MAGIC, 0) if gzipped else (_RECORD_END + _VERSION, len(_RECORD_END))
    )
    for offset in range(max(start - prefix_len, 0), end, _SEARCH_BYTES):
        file.seek(offset)
        for match in re.finditer(
            re.escape(marker), file.read(_SEARCH_BYTES + len(marker) - 1)
        ):
            candidate_offset = offset + match.start() + prefix_len
            if not gzipped or _is_gzip_record_start(file, candidate_offset):
                return min(candidate_offset, end)
    return end


def _is_gzip_record_start(file: BinaryIO, offset: int) -> bool:
    file.seek(offset)
    try:
        return (
            zlib.decompressobj(31).decompress(file.read(_PROBE_BYTES), len(_VERSION))
            == _VERSION
        )
    except zlib.error:
        return False


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in _BLANK_LINES:
            break
    return b"".join(lines)


def _fields(header_text: str) -> list[tuple[str, str]]:
    return _FIELD.findall(_FOLD.sub(" ", header_text))


def _parse_warc_headers(header_text: str) -> Record:
    record = dict.fromkeys(HEADER_COLUMNS.values()) | {"headers": {}}
    for name, value in _fields(header_text):
        if column := _HEADER_TO_COLUMN.get(name.lower()):
            record[column] = value
        elif name.lower() == "content-length" and value.isdecimal():
            record["content_length"] = int(value)
        else:
            existing_value = record["headers"].get(name)
            record["headers"][name] = (
                f"{existing_value}, {value}" if existing_value else value
            )
    if "content_length" not in record:
        raise ValueError(f"record {record['record_id']} has no Content-Length")
    return record


def _parse_http_headers(header_text: str) -> Record:
    status = _STATUS.match(header_text)
    fields = {name.lower(): value for name, value in _fields(header_text)}
    length = re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
    return {
        "http_status": status and int(status[1]),
        "http_content_type": fields.get("content-type"),
        "http_content_length": length and int(length[0]),
        "http_head": header_text or None,
    }
