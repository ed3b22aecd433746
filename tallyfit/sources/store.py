"""A job's output directory: named Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes the old table before the new one is complete. Instead, every
write goes to a new subdirectory (a part), and a small versioned manifest, written last, lists the
parts of each table. A run that fails midway leaves the previous version readable.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfit.concurrency import run_concurrently
from tallyfit.functions.sql_text import quoted
from tallyfit.sources.folders import Folder
from tallyfit.sources.workspace import output_folder, write_observed

log = logging.getLogger(__name__)

# An append that takes a table beyond this many parts triggers compaction of the newest ones.
MAX_PARTS = 16


class Store:
    """The tables and metadata in one output directory. Concurrent writers are not supported.

    ``path`` defaults to a new directory under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path or output_folder(spark))
        self.path = self._folder.path
        latest_name = self._folder.last_name("manifest-*.json")
        empty_manifest = {"version": 0, "tables": {}, "notes": {}}
        self._manifest = (
            json.loads(self._folder.read_text(latest_name))
            if latest_name
            else empty_manifest
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Small JSON metadata values committed with the tables."""
        return self._manifest["notes"]

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        if name not in self:
            raise KeyError(f"{self.path} holds no table {name!r}")
        table = self._manifest["tables"][name]
        return _read_parquet_parts(self.spark, self.path, table, table["parts"])

    def n_rows(self, name: str) -> int:
        """Return a table's row count from the manifest, or 0 if the table does not exist."""
        return sum(self._manifest["tables"][name]["sizes"]) if name in self else 0

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Stage writes and commit them atomically, unless the block raises or changes nothing."""
        manifest = deepcopy(self._manifest)
        yield Change(self.spark, self.path, manifest["tables"], manifest["notes"])
        if manifest == self._manifest:
            return
        manifest["version"] += 1
        self._folder.publish_text(
            f"manifest-{manifest['version']:012}.json", json.dumps(manifest)
        )
        self._manifest = manifest
        log.info("published version %d of %s", self.version, self.path)

    def save(self, tables: Mapping[str, DataFrame], **notes: Any) -> None:
        """Overwrite the given tables and metadata values in a single commit."""
        with self.change() as txn:
            writes = {
                name: partial(txn.replace, name, df) for name, df in tables.items()
            }
            run_concurrently(self.spark, writes)
            txn.notes.update(notes)

    def compact(self, name: str) -> None:
        """Rewrite a table as a single part."""
        with self.change() as txn:
            txn.replace(
                name, self.read(name), self._manifest["tables"][name].get("sorted_by")
            )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites and failed runs. Cleanup is up to the owner."""
        active_parts = {
            part
            for table in self._manifest["tables"].values()
            for part in table["parts"]
        }
        return [
            f"{self.path}/{name}"
            for name in self._folder.names("data-*")
            if name not in active_parts
        ]


class Change:
    """A transaction on a :class:`Store`. Its writes are invisible to readers until committed.

    A table can be ``sorted_by`` a column. The files within each part then cover non-overlapping
    ranges, so a selective filter on that column skips nearly all of them.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: dict, notes: dict[str, Any]
    ):
        self._spark = spark
        self._path = path
        self._tables = tables
        self.notes = notes

    def replace(
        self, name: str, rows: DataFrame, sorted_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them, read back from storage."""
        table = {"schema": rows.schema.jsonValue(), "sorted_by": sorted_by}
        part, n_rows = self._write(name, table, rows)
        self._tables[name] = table | {"parts": [part], "sizes": [n_rows]}
        return _read_parquet_parts(self._spark, self._path, table, [part])

    def append(
        self, name: str, rows: DataFrame, sorted_by: str | None = None
    ) -> DataFrame:
        """Append ``rows`` by column name and return only those rows, read back from storage."""
        if name not in self._tables:
            return self.replace(name, rows, sorted_by)
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        if sorted(rows.dtypes) != sorted(
            (f.name, f.dataType.simpleString()) for f in schema
        ):
            actual = rows.schema.simpleString()
            expected = schema.simpleString()
            raise ValueError(f"cannot append {actual} to {name!r}: {expected}")
        part, n_rows = self._write(
            name, table, rows.selectExpr(*map(quoted, schema.names))
        )
        if n_rows:
            table.setdefault("sizes", [0] * len(table["parts"])).append(n_rows)
            table["parts"].append(part)
        if len(table["parts"]) > MAX_PARTS:
            self._merge_newest(name)
        return _read_parquet_parts(self._spark, self._path, table, [part])

    def extend(self, name: str, rows: DataFrame) -> DataFrame:
        """:meth:`append` with schema evolution. Columns missing on either side are null-filled."""
        if name in self._tables:
            schema = StructType.fromJson(self._tables[name]["schema"])
            source_fields = {field.name.lower(): field for field in rows.schema}
            columns = []
            for field in schema:
                source_field = source_fields.pop(field.name.lower(), None)
                value = (
                    F.col(quoted(source_field.name))
                    if source_field
                    else F.lit(None).cast(field.dataType)
                )
                columns.append(value.alias(field.name))
            rows = rows.select(
                *columns, *(quoted(field.name) for field in source_fields.values())
            )
            self._tables[name]["schema"] = StructType(
                [*schema, *source_fields.values()]
            ).jsonValue()
        return self.append(name, rows)

    def _merge_newest(self, name: str) -> None:
        """Compact the newest parts into one.

        An older part is included only once the newer ones together reach its size, so old rows
        are rarely rewritten.
        """
        table = self._tables[name]
        parts = table["parts"]
        sizes = table["sizes"]
        start = MAX_PARTS - 1
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        recent_rows = _read_parquet_parts(self._spark, self._path, table, parts[start:])
        part, n_rows = self._write(name, table, recent_rows)
        parts[start:], sizes[start:] = [part], [n_rows]

    def _write(self, name: str, table: dict, rows: DataFrame) -> tuple[str, int]:
        part = f"data-{name}-{uuid.uuid4().hex}"

        def write_part(observed_df: DataFrame) -> DataFrame:
            observed_df.write.parquet(f"{self._path}/{part}")
            return _read_parquet_parts(self._spark, self._path, table, [part])

        output_df = rows.orderBy(table["sorted_by"]) if table.get("sorted_by") else rows
        return (
            part,
            write_observed(output_df, {"n": "count(*)"}, write_part).metrics["n"],
        )


def _read_parquet_parts(
    spark: SparkSession, path: str, table: dict, parts: list[str]
) -> DataFrame:
    reader = spark.read.schema(StructType.fromJson(table["schema"]))
    return reader.parquet(*(f"{path}/{part}" for part in parts))
