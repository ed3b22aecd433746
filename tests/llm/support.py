"""Synthetic texts and shared helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Tab\tand\r\nCRLF,\x0bvertical\x0cfeed\x1cseparator\x00nul ",
    "\ufeffCafé, cafe\u0301 and\xa0ÉCOLE \u2003 中文 😀 ²",
    "it's they'll 'tis ''s <|endoftext|> <|endoftext",
]
# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    """score spans row whole key node cell range position ids placed verdict notices
    fingerprint component_id root stays tree content payload digest words toxic n_tokens
    _salt _key_0 n k i m""".split()
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ri mon el sha ku der pi lo ne"
) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], **types: pa.DataType | str
) -> DataFrame:
    """Create a DataFrame with the given columns, plus extra ones to expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in types
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` using :func:`table`."""
    return table(spark, rows, doc_id="int64", text="string")


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Enumerate ``texts`` and append edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
    ]


def reference_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null ID, or ``None`` if there is none."""
    return min((row_id for row_id in ids if row_id is not None), default=None)


def run_duckdb_query(sql: str, data_dir: str, table_name: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table and return the rows."""
    path = Path(data_dir, f"{table_name}.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
        return conn.sql(sql).fetchall()


def assert_plan_lacks(df: DataFrame, *operators: str) -> None:
    """Assert that no operator name in the physical plan contains any of ``operators``."""
    plan_tree = get_physical_plan(df, "formatted").partition("\n\n")[0]
    assert not [operator for operator in operators if operator in plan_tree], plan_tree
