"""Left joins from events to lookup tables that have one row per join key.

Tables keyed by location or actor grow with the data, so each table's size is measured before the
join. Small tables are broadcast. Large tables use a shuffle join with hot keys salted to mitigate
skew, because a single location or actor may account for a third of all events.
"""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyfit.functions.sql_text import quoted
from tallyfit.operators.sketches import commonest_values
from tallyfit.sources.workspace import write_bucketed, checkpoint

BROADCAST_BYTES_SETTING = "spark.tallyfit.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# A key is hot if it has at least 1 / HOT_KEYS of the rows. Splitting it across SALTS salt values
# brings even a key with half of all rows below that threshold.
HOT_KEYS = 1000
SALTS = 512

EVENTS_PER_PART = 1_000_000

_WORD_BYTES = 8


@dataclass(frozen=True)
class LookupTable:
    """A materialized table that is unique on ``keys``, with an upper bound on its size.

    Setting ``null_keys=False`` lets Spark use a faster hash table for an integer key.
    Providing ``hot_hashes``, the ``xxhash64`` of the events' hot keys, avoids a scan.
    Every broadcast passes through the driver, so a series of ``n_lookups`` joins, such as the steps
    of an iterative fit, shares one broadcast size limit.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    null_keys: bool = True
    hot_hashes: Sequence[int] | None = None
    n_lookups: int = 1

    @classmethod
    def measure(cls, rows: DataFrame, *keys: str) -> "LookupTable":
        """Checkpoint ``rows`` and compute their size in the same pass."""
        checkpointed_df, metrics = checkpoint(rows, size_bytes=size_in_bytes(rows))
        return cls(checkpointed_df, keys, metrics["size_bytes"])

    @property
    def broadcastable(self) -> bool:
        """Whether broadcast joins are enabled in the session and the table fits the size limit."""
        conf = self.rows.sparkSession.conf
        if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return False
        max_bytes = conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
        return self.size_bytes * self.n_lookups <= int(max_bytes)

    def select(self, *values: str) -> "LookupTable":
        """Select the keys and the SQL expressions ``values``, which must not increase the size."""
        return replace(
            self, rows=self.rows.selectExpr(*map(quoted, self.keys), *values)
        )

    def keyed_by(self, *names: str) -> "LookupTable":
        """Return a copy with the join keys renamed to match the events' column names."""
        renamed_df = self.rows.withColumnsRenamed(
            dict(zip(self.keys, names, strict=True))
        )
        return replace(self, rows=renamed_df, keys=names)

    def attach(self, events: DataFrame) -> DataFrame:
        """Left join ``events`` to this table. See :func:`join_lookup_tables`."""
        return join_lookup_tables(events, [self])


def join_lookup_tables(events: DataFrame, tables: Iterable[LookupTable]) -> DataFrame:
    """Left join ``events`` to each table, adding value columns that are null for unmatched keys.

    No event is dropped or duplicated, and the join is null-safe. Events are salted by a hash of
    their content, which is deterministic across task retries, so they should include an ID column.
    """
    tables = list(tables)
    shuffle_tables = [table for table in tables if not table.broadcastable]
    # Detect hot keys on the input events so that detection does not trigger any of the joins.
    detected_hashes = iter(
        _hot_hashes(
            events, [table for table in shuffle_tables if table.hot_hashes is None]
        )
    )
    for table in tables:
        if table.broadcastable:
            events = _join(events, table, F.broadcast(_alias_join_keys(table).rows))
        else:
            hot = (
                next(detected_hashes) if table.hot_hashes is None else table.hot_hashes
            )
            salted_df = _with_salt(events, _key_hash(table), hot)
            lookup_df = _replicate_hot_keys(table, hot)
            # Force a sort-merge join: Spark plans each lookup in a series separately, and might
            # otherwise broadcast all of them.
            lookup_df = lookup_df.hint("merge") if table.n_lookups > 1 else lookup_df
            events = _join(salted_df, table, lookup_df, "_salt = _key_salt")
    return events


def shuffle_join_lookup(
    events: DataFrame, table: LookupTable, n_parts: int
) -> DataFrame:
    """Left join ``events`` to ``table`` using a shuffle join with ``n_parts`` partitions.

    The table must set ``hot_hashes`` and ``null_keys=False``.
    """
    salted_df = _with_salt(events, _key_hash(table), table.hot_hashes)
    # Without hot keys the salt is a constant, which Spark drops from the join keys.
    partition_keys = [*table.keys, "_salt"] if table.hot_hashes else table.keys
    # Rename the keys, since a join overrides the partition count of a repartition directly below it.
    aliases = {key: f"_part_key_{i}" for i, key in enumerate(table.keys)}
    partitioned_df = salted_df.repartition(n_parts, *partition_keys).withColumnsRenamed(
        aliases
    )
    lookup_df = _replicate_hot_keys(table, table.hot_hashes).hint("merge")
    joined_df = _join(
        partitioned_df,
        table.keyed_by(*aliases.values()),
        lookup_df,
        "_salt = _key_salt",
    )
    return joined_df.withColumnsRenamed({alias: key for key, alias in aliases.items()})


def choose_partition_count(events: DataFrame, n_events: int) -> int:
    """Return the partition count for a lookup join that is followed by a grouped sum.

    Each partition shuffles one partial sum per group, so this uses only as many partitions as are
    needed to occupy all cores and keep each partition small.
    """
    n_cores = events.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(n_events / EVENTS_PER_PART))


class BucketedEvents:
    """Events that are salted and bucketed once, for repeated joins to large lookup tables.

    Each table must have ``key`` as its only join key, with a matching type and ``null_keys=False``.
    """

    def __init__(
        self,
        events: DataFrame,
        key: str,
        hot: Sequence[int],
        order: Sequence[str],
        n_parts: int,
    ):
        self._hot = hot
        salted_df = _with_salt(events, f"xxhash64({quoted(key)})", hot)
        self._rows = write_bucketed(salted_df, [key, "_salt"], order, n_parts)

    def attach(self, table: LookupTable, where: str = "true") -> DataFrame:
        """Left join the events matching ``where`` to ``table``. Only the table is shuffled."""
        lookup_df = _replicate_hot_keys(table, self._hot).hint("shuffle_hash")
        return _join(self._rows.filter(where), table, lookup_df, "_salt = _key_salt")


class RepeatedLookups:
    """Materialized events that are joined to a series of tables on a single nullable ``key``.

    The events are bucketed the first time a table is too large to broadcast. Thread-safe.
    """

    def __init__(self, events: DataFrame, key: str, n_events: int):
        self._events, self._n_events = events, n_events
        # A null-safe join cannot use buckets, so wrap the key in a struct, where nulls compare equal.
        self._wrapped_key = F.struct(quoted(key))
        self._bucketed: BucketedEvents | None = None
        self._lock = Lock()

    def attach(self, table: LookupTable) -> DataFrame:
        """Left join the events to ``table``, with the same result as :meth:`LookupTable.attach`."""
        if table.broadcastable:
            return table.attach(self._events)
        lookup_df = table.rows.withColumn("_wrapped", self._wrapped_key).drop(
            *table.keys
        )
        table = LookupTable(lookup_df, ("_wrapped",), table.size_bytes, null_keys=False)
        with self._lock:
            if self._bucketed is None:
                events = self._events.withColumn("_wrapped", self._wrapped_key)
                hot = _hot_hashes(events, [table])[0]
                n_parts = choose_partition_count(events, self._n_events)
                sort_columns = self._events.columns[:1]
                self._bucketed = BucketedEvents(
                    events, "_wrapped", hot, sort_columns, n_parts
                )
        return self._bucketed.attach(table).drop("_wrapped")


def is_hot_key(n: str, n_total: str) -> str:
    """Return a SQL predicate for whether a key with ``n`` of ``n_total`` events needs salting."""
    return f"{n} * {HOT_KEYS} >= {n_total} AND {n} > {SALTS}"


def size_in_bytes(rows: DataFrame, where: str = "true") -> str:
    """Return a SQL aggregate that estimates the uncompressed size of ``rows`` in a broadcast."""
    column_sizes = (
        _value_bytes(quoted(field.name), field.dataType) for field in rows.schema
    )
    return f"coalesce(sum(IF({where}, {2 * _WORD_BYTES} + {' + '.join(column_sizes)}, 0)), 0)"


def _value_bytes(value: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            payload_size = f"octet_length({value})"
        case StructType():
            field_sizes = (
                _value_bytes(f"{value}.{quoted(f.name)}", f.dataType) for f in kind
            )
            payload_size = " + ".join(field_sizes)
        case ArrayType():
            element_size = _value_bytes("item", kind.elementType)
            payload_size = (
                f"aggregate({value}, 0L, (total, item) -> total + {element_size})"
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return _value_bytes(f"map_entries({value})", ArrayType(entry_type))
        case _:
            return str(_WORD_BYTES)
    return f"({2 * _WORD_BYTES} + coalesce({payload_size}, 0))"


def _join(
    events: DataFrame, table: LookupTable, values: DataFrame, *conditions: str
) -> DataFrame:
    right_keys = _alias_join_keys(table).keys
    eq_op = "<=>" if table.null_keys else "="
    key_conditions = [
        f"{quoted(a)} {eq_op} {b}" for a, b in zip(table.keys, right_keys, strict=True)
    ]
    joined_df = events.join(
        values, F.expr(" AND ".join([*key_conditions, *conditions])), "left"
    )
    return joined_df.drop(*right_keys, "_salt", "_key_salt")


def _alias_join_keys(table: LookupTable) -> LookupTable:
    return table.keyed_by(*(f"_key_{i}" for i in range(len(table.keys))))


def _key_hash(table: LookupTable) -> str:
    """Return SQL that hashes the join key, cast to the table's types so both sides hash equally."""
    dtypes = {key: table.rows.schema[key].dataType.simpleString() for key in table.keys}
    return f"xxhash64({', '.join(f'try_cast({quoted(key)} AS {dtypes[key]})' for key in dtypes)})"


def _hot_hashes(events: DataFrame, tables: Sequence[LookupTable]) -> list[list[int]]:
    """Return the hot key hashes for each table, using fixed-size sketches in a single scan."""
    if not tables:
        return []
    hot_expr = f"transform(commonest, top -> filter(top, key -> {is_hot_key('key.count', 'n_total')}).item)"
    hashes_df = commonest_values(
        events, list(map(_key_hash, tables)), HOT_KEYS
    ).selectExpr(hot_expr)
    return next((row[0] for row in hashes_df.collect()), [[]] * len(tables))


def _hash_in_list(key_hash: str, hashes: Sequence[int]) -> str:
    return (
        f"{key_hash} IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else "false"
    )


def _with_salt(events: DataFrame, key_hash: str, hot: Sequence[int]) -> DataFrame:
    hashable_columns = (
        quoted(name)
        for name, dtype in events.dtypes
        if not re.search("map<|variant", dtype)
    )
    salt = f"IF({_hash_in_list(key_hash, hot)}, pmod(hash({', '.join(hashable_columns)}), {SALTS}), 0)"
    return events.selectExpr("*", f"{salt} AS _salt")


def _replicate_hot_keys(table: LookupTable, hot: Sequence[int]) -> DataFrame:
    aliased_table = _alias_join_keys(table)
    salts = f"sequence(0, IF({_hash_in_list(_key_hash(aliased_table), hot)}, {SALTS - 1}, 0))"
    return aliased_table.rows.selectExpr("*", f"explode({salts}) AS _key_salt")
