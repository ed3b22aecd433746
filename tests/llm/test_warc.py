"""Tests for lossless WARC round trips, filter pushdown and column pruning."""

import gzip
import io
import re
from base64 import b32encode
from functools import partial
from hashlib import sha1
from itertools import pairwise

import pytest
from pyspark.sql.types import BinaryType, StructType

from tallyfit.llm import jobs, warc
from tallyfit.llm.jobs_sql import PAGE_ARCHIVE_SQL
from tallyfit.llm.warc_records import format_record, read_records
from tallyfit.llm.warc_source import FileSplit, WarcPartition, WarcReader
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, run_duckdb_query, table
from tests.support import assert_same_rows, get_physical_plan

# Synthetic records that mimic the output of a third-party tool.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 4\r\nNote: a\r\n b\r\nNote: c\r\n\r\n"
    b"info\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/x\r\n"
    b"Content-Type: application/http;msgtype=response\r\nContent-Length: 51\r\n\r\n"
    b"HTTP/1.1 404 Gone\r\ncontent-type: text/plain\r\n\r\n\xff\x00\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b.example/y\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)
HTML = [
    *EDGE_CASE_TEXTS,
    "same",
    "same",
    generate_text(0, 1_000_000),
    THIRD_PARTY_WARC.decode("latin-1"),
]
PAGES = [(n, f"http://a.example/{n}", html) for n, html in enumerate(HTML)]
PAGES += [
    (50, None, "same"),
    (50, None, "same"),
    (None, "é\r\nWARC-Type: x", "same"),
    (4, "", "b"),
]


def pages(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


def read_payloads(path, *split_offsets: int) -> list[bytes]:
    reader = WarcReader(
        {"path": path.as_uri()}, StructType().add("payload", BinaryType())
    )
    splits = [
        FileSplit(str(path), *bounds)
        for bounds in pairwise([0, *split_offsets, path.stat().st_size])
    ]
    return [
        row["payload"]
        for batch in reader.read(WarcPartition(splits))
        for row in batch.to_pylist()
    ]


@pytest.fixture
def foreign(tmp_path) -> str:
    (tmp_path / "crawl 1").mkdir()
    (tmp_path / "crawl 1" / "a.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    (tmp_path / "crawl 1" / "unfinished.warc.open").write_bytes(THIRD_PARTY_WARC[:30])
    return str(tmp_path / "crawl 1")


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_payloads_round_trip_and_revisits_reference_responses(
    spark, tmp_path, compression
):
    records_df = warc.build_page_records(
        pages(spark, PAGES), min_revisit_bytes=4
    ).coalesce(1)
    warc.write_warc(
        records_df, str(tmp_path), compression=compression, maxFileBytes=2000
    )
    assert len(list(tmp_path.iterdir())) > 2
    rows = warc.read_warc(spark, str(tmp_path)).collect()
    payload_by_id = {
        row.record_id: row.payload for row in rows if row.record_type == "response"
    }
    resolved = [(row, payload_by_id[row.refers_to or row.record_id]) for row in rows]
    assert_same_rows(
        [(row.headers.get(warc.PAGE_ID, "None"), payload) for row, payload in resolved],
        [(str(page_id), (html or "").encode()) for page_id, _, html in PAGES],
    )
    for row, payload in resolved:
        assert (
            row.payload_digest == f"sha1:{b32encode(sha1(payload).digest()).decode()}"
        )
    revisits = {
        row.target_uri: row.payload for row in rows if row.record_type == "revisit"
    }
    uris = ["http://a.example/8", "http://a.example/9", "é%0D%0AWARC-Type: x"]
    assert revisits == dict.fromkeys(uris, b"")


def test_reads_third_party_archives(spark, foreign):
    info, response, resource = warc.read_warc(spark, foreign).collect()
    assert (info.record_type, info.payload) == ("warcinfo", b"info")
    assert info.headers == {"Note": "a b, c"}
    assert (response.http_status, response.http_content_type) == (404, "text/plain")
    assert (response.payload, resource.payload, resource.http_head) == (
        b"\xff\x00\r\n",
        b"",
        None,
    )


@pytest.mark.parametrize(
    ("condition", "types"),
    [
        (
            "record_type IN ('response', 'resource') AND content_length > 0",
            ["response"],
        ),
        ("target_uri NOT LIKE 'http%' AND target_uri LIKE '%example%'", ["resource"]),
        ("NOT http_status <=> 404 AND target_uri IS NULL", ["warcinfo"]),
    ],
)
def test_header_filters_are_pushed_down(spark, foreign, condition, types):
    records_df = warc.read_warc(spark, foreign, condition)
    assert re.findall(r"\bFilter (.*)", get_physical_plan(records_df)) == [
        "(SPARK_PARTITION_ID() >= 0)"
    ]
    assert [row.record_type for row in records_df.collect()] == types


def test_filters_do_not_leak_between_queries(spark, foreign):
    records_df = warc.read_warc(spark, foreign, "content_length < 99")
    responses_df = records_df.filter("record_type = 'response' AND length(payload) = 4")
    assert (
        responses_df.count(),
        records_df.count(),
        responses_df.union(records_df).count(),
    ) == (1, 3, 4)


def test_filtered_and_pruned_payloads_are_not_read():
    class ReadTrackingStream(io.BytesIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    for with_payload, expected in ((True, [4]), (False, [])):
        read_sizes = []
        records = read_records(
            ReadTrackingStream(THIRD_PARTY_WARC),
            lambda r: r["content_length"] == 4,
            with_payload,
        )
        assert (len(list(records)), read_sizes) == (1, expected)


def test_small_files_share_a_partition(tmp_path):
    for name, size in {"a": 900, "b": 300, "c": 100, "d": 90, "e": 80}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    reader = WarcReader(
        {"path": tmp_path.as_uri(), "maxPartitionBytes": "400"}, StructType()
    )
    names = [
        "".join(split.path[-6] for split in partition.splits)
        for partition in reader.partitions()
    ]
    assert names == ["a", "bc", "de"]


@pytest.mark.parametrize(
    ("name", "per_record", "per_file"),
    [
        ("a.warc", bytes, bytes),
        ("a.warc.gz", gzip.compress, bytes),
        ("a.warc.gz", partial(gzip.compress, compresslevel=0), bytes),
        ("a.warc.gz", bytes, gzip.compress),
    ],
)
def test_split_at_any_offset_reads_each_record_once(
    tmp_path, name, per_record, per_file
):
    payloads = [
        b"",
        b"\x1f\x8b\x08" + gzip.compress(b"other"),
        b"WARC\r\n\r\nWARC",
        b"last",
    ]
    records = (per_record(format_record({"payload": payload})) for payload in payloads)
    size = (tmp_path / name).write_bytes(per_file(b"".join(records)))
    for offset in range(1, size):
        assert read_payloads(tmp_path / name, offset) == payloads
    assert read_payloads(tmp_path / name, *range(1, size)) == payloads


@pytest.mark.parametrize(
    ("name", "stored"),
    [("a.warc", bytes), ("a.warc.gz", partial(gzip.compress, compresslevel=0))],
)
def test_splitting_record_with_nested_archive_raises(tmp_path, name, stored):
    (tmp_path / name).write_bytes(
        stored(format_record({"payload": (nested_archive := stored(THIRD_PARTY_WARC))}))
    )
    assert read_payloads(tmp_path / name) == [nested_archive]
    with pytest.raises(ValueError, match="turn splitFiles off"):
        read_payloads(tmp_path / name, 5)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_large_file_is_split_across_partitions(spark, tmp_path, compression):
    rows = [
        (n, "http://a.example/", generate_text(n, 100_000 if n == 9 else 300))
        for n in range(400)
    ]
    records_df = warc.build_page_records(pages(spark, rows)).coalesce(1)
    warc.write_warc(records_df, str(tmp_path), compression=compression)
    loaded_df = warc.read_warc(spark, str(tmp_path), splitFiles=True, minPartitions=8)
    actual = loaded_df.selectExpr("string(payload)", "spark_partition_id()").collect()
    assert sorted(html for html, _ in actual) == sorted(html for *_, html in rows)
    assert len({partition_id for _, partition_id in actual}) >= 4


# These archives are corrupted on purpose.
@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_WARC[:70],
        b"<html>",
        b"WARC/1.1\r\n\r\n",
        format_record({"payload": b"ab"})[:-5],
    ],
)
@pytest.mark.parametrize("with_payload", [True, False])
def test_corrupt_archive_raises(content, with_payload):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(content), bool, with_payload))


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_page_archive_matches_reference_sql(spark, tmp_path, as_if_large, rows):
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual = jobs.page_archive(spark, str(tmp_path)).collect()
    assert_same_rows(actual, run_duckdb_query(PAGE_ARCHIVE_SQL, str(tmp_path), "pages"))
