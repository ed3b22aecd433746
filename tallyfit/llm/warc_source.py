"""A PySpark data source that reads and writes WARC files, uncompressed or gzipped per record.

Use it through :mod:`tallyfit.llm.warc`. The ``path`` option must be a URI that PyArrow can open on
every executor, such as ``hdfs://``, ``s3://`` or a shared ``file://`` mount.
"""

import gzip
import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.llm.warc_records import (
    HEADER_COLUMNS,
    Record,
    format_record,
    find_next_record_start,
    read_records,
)

# These columns are parsed before the payload is read, so they support filter pushdown.
HEADER_TYPES = dict.fromkeys(HEADER_COLUMNS.values(), "STRING") | {
    "content_length": "BIGINT",
    "http_status": "INT",
    "http_content_type": "STRING",
    "http_content_length": "BIGINT",
}
SCHEMA = ", ".join(map(" ".join, HEADER_TYPES.items())) + (
    ", headers MAP<STRING, STRING>, http_head STRING, payload BINARY, file STRING"
)
# Defaults for the maxPartitionBytes and maxFileBytes options.
PARTITION_BYTES = FILE_BYTES = 128 * 2**20
BATCH_BYTES = 4 * 2**20
GZIP_LEVEL = 3

_HEADER_BYTES = 1024
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcSource(api.DataSource):
    """Data source for the ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "WARC files are only ever added to a folder; use mode 'append'"
            )
        return WarcWriter(self.options)


class FileSplit(NamedTuple):
    """A file split covering the records that begin in the byte range ``[start, end)``."""

    path: str
    start: int
    end: int


@dataclass
class WarcPartition(api.InputPartition):
    """The file splits read by one task."""

    splits: list[FileSplit]


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The final paths of the files written by one task."""

    paths: list[str]


class _BoundedReader(io.RawIOBase):
    """A view of an open file that is positioned at ``start`` and reports EOF at ``end``."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._place = start
        self._end = end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = offset + (0, self._place, self._end)[whence]
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._end - self._place)
        content = (
            self._file.read_at(bytes_to_read, self._place) if bytes_to_read > 0 else b""
        )
        buffer[: len(content)] = content
        self._place += len(content)
        return len(content)


class _FileSystemMixin:
    def __init__(self, options: dict[str, str]):
        self.options = options

    @cached_property
    def location(self) -> tuple[fs.FileSystem, str]:
        """The filesystem and path resolved from the ``path`` option."""
        return fs.FileSystem.from_uri(
            self.options["path"].replace("s3a://", "s3://", 1)
        )


class WarcReader(_FileSystemMixin, api.DataSourceReader):
    """Parses headers first and skips any data that the pushed filters or options exclude."""

    def __init__(self, options: dict[str, str], schema: StructType):
        super().__init__(options)
        self._schema = to_arrow_schema(schema)
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down filters on header columns and return the rest for Spark to evaluate."""
        self._filters = [f for f in filters if _get_filter_column(f) in HEADER_TYPES]
        return [f for f in filters if _get_filter_column(f) not in HEADER_TYPES]

    def partitions(self) -> list[WarcPartition]:
        """Bin-pack files into partitions, largest first, splitting if ``splitFiles`` is true."""
        files = sorted(self._list(), key=lambda file: (-file.size, file.path))
        avg_bytes = sum(file.size for file in files) // int(
            self.options.get("minPartitions", 1)
        )
        max_bytes = min(
            int(self.options.get("maxPartitionBytes", PARTITION_BYTES)), avg_bytes
        )
        partitions = [WarcPartition([])]
        partition_bytes = 0
        for file in files:
            step = max(max_bytes if self._is_set("splitFiles", False) else file.size, 1)
            for start in range(0, file.size, step):
                split_bytes = min(step, file.size - start)
                if partition_bytes and partition_bytes + split_bytes > max_bytes:
                    partitions.append(WarcPartition([]))
                    partition_bytes = 0
                partitions[-1].splits.append(
                    FileSplit(file.path, start, start + split_bytes)
                )
                partition_bytes += split_bytes
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for record in chain.from_iterable(map(self._records, partition.splits)):
            records.append(record)
            batch_bytes += _HEADER_BYTES + len(record.get("payload", b""))
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, self._schema)
                records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, self._schema)

    def _list(self) -> list[fs.FileInfo]:
        filesystem, path = self.location
        if (file_info := filesystem.get_file_info(path)).is_file:
            return [file_info]
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            f for f in entries if f.is_file and f.path.endswith((".warc", ".warc.gz"))
        ]

    def _records(self, split: FileSplit) -> Iterator[Record]:
        gzipped = split.path.endswith(".gz")
        with self.location[0].open_input_file(split.path) as file:
            start = find_next_record_start(file, split.start, split.end, gzipped)
            if start == split.end:
                return
            end = find_next_record_start(file, split.end, file.size(), gzipped)
            raw_stream = io.BufferedReader(_BoundedReader(file, start, end), 2**16)
            stream = (
                gzip.GzipFile(fileobj=raw_stream, mode="rb") if gzipped else raw_stream
            )
            try:
                for record in read_records(
                    stream, self._passes, self._is_set("payload", True)
                ):
                    yield record | {"file": split.path}
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                hint = (
                    "; if it holds archives, turn splitFiles off"
                    if end < file.size()
                    else ""
                )
                raise ValueError(f"{split.path} is damaged: {error}{hint}") from error

    def _is_set(self, option: str, default: bool) -> bool:
        return self.options.get(option, str(default)).lower() == "true"

    def _passes(self, record: Record) -> bool:
        return all(
            _evaluate_filter(f, record)
            for f in self._filters
            if _get_filter_column(f) in record
        )


class WarcWriter(_FileSystemMixin, api.DataSourceArrowWriter):
    """Writes temporary files that readers ignore, renaming those of successful tasks on commit."""

    _DRAFT = ".open"

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = self.location
        filesystem.create_dir(output_dir)
        records = (format_record(row) for batch in batches for row in batch.to_pylist())
        suffix = ".warc"
        if self.options.get("compression", "gzip") == "gzip":
            records, suffix = (
                zlib.compress(r, GZIP_LEVEL, wbits=31) for r in records
            ), ".warc.gz"
        max_bytes = int(self.options.get("maxFileBytes", FILE_BYTES))
        paths = []
        for first_record in records:
            paths.append(f"{output_dir}/{uuid.uuid4().hex}{suffix}")
            with filesystem.open_output_stream(
                paths[-1] + self._DRAFT, None, 2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < max_bytes and (record := next(records, None)):
                    bytes_written += file.write(record)
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = self.location
        filesystem.create_dir(output_dir)
        _for_each_file(messages, lambda path: filesystem.move(path + self._DRAFT, path))

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        _for_each_file(
            messages, lambda path: self.location[0].delete_file(path + self._DRAFT)
        )


def _for_each_file(
    messages: list[WarcCommitMessage | None], action: Callable[[str], None]
) -> None:
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                action,
                (path for message in messages if message for path in message.paths),
            )
        )


def _get_filter_column(filter_: api.Filter) -> str:
    return (
        _get_filter_column(filter_.child)
        if isinstance(filter_, api.Not)
        else ".".join(filter_.attribute)
    )


def _evaluate_filter(filter_: api.Filter, record: Record) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    value = record[_get_filter_column(filter_)]
    match filter_:
        case api.Not():
            child_result = _evaluate_filter(filter_.child, record)
            return None if child_result is None else not child_result
        case api.IsNull():
            return value is None
        case api.IsNotNull():
            return value is not None
        case api.EqualNullSafe():
            return value == filter_.value
    return None if value is None else _COMPARISONS[type(filter_)](value, filter_.value)
