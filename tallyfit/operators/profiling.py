"""Counts and means for data profiling. All use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import literal, quoted
from tallyfit.functions.text import WHITESPACE
from tallyfit.operators.lookup import LookupTable
from tallyfit.operators.ordering import with_rank
from tallyfit.sources.tables import create_small_df
from tallyfit.sources.workspace import checkpoint


def unpivot_keys(
    df: DataFrame, keys: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot the key columns into ``key_name`` and ``key_value`` (string), one row per key.

    Grouping the result summarizes all the keys with one scan and one shuffle.
    """
    pairs = ", ".join(f"{literal(key)}, string({quoted(key)})" for key in keys)
    stack_expr = f"stack({len(keys)}, {pairs}) AS (key_name, key_value)"
    return df.selectExpr(stack_expr, *map(quoted, passthrough_cols))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def count_distinct_with_null(column: str) -> Column:
    """Return an exact distinct count aggregate that counts null as a value."""
    quoted_col = quoted(column)
    return F.expr(
        f"count(DISTINCT {quoted_col}) + int(count_if({quoted_col} IS NULL) > 0)"
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_distinct`` for each column, identified by ``key_name``."""
    counts = df.agg(
        *(count_distinct_with_null(column).alias(column) for column in columns)
    )
    return counts.unpivot([], list(columns), "key_name", "n_distinct")


def group_count(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n``, grouped by ``keys``."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS n"))


def group_totals(df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Return the row count ``n`` and the sum of ``target`` as ``total``, grouped by ``keys``."""
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS n"), F.expr(f"sum({quoted(target)}) AS total")
    )


def totals_by_key(df: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Compute :func:`group_totals` for each key separately, by ``key_name`` and ``key_value``."""
    return group_totals(
        unpivot_keys(df, keys, target), ["key_name", "key_value"], target
    )


def rank_by_count(df: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` value's count ``n`` and ``rank``, by descending count and then by key."""
    return with_rank(group_count(df, key), [F.desc("n"), key])


def frequency_tables(df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    """Count the non-null values of several string or integer expressions in one scan.

    The columns are ``series``, ``key_value`` (string), ``position`` and ``n``. ``position`` is the
    1-based sort order within a series: numeric for integers, by code point for strings.
    """
    values = df.select(*(value.alias(name) for name, value in series.items()))
    string_cols = [name for name, dtype in values.dtypes if dtype == "string"]
    counts = group_count(
        unpivot_keys(values, list(series)).filter("key_value IS NOT NULL"),
        "key_name",
        "key_value",
    ).withColumn(
        "size",
        F.when(~F.col("key_name").isin(string_cols), F.expr("bigint(key_value)")),
    )
    return with_rank(counts, ["size", "key_value"], by=["key_name"]).selectExpr(
        "key_name AS series", "key_value", "rank AS position", "n"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return the null count, distinct count and most frequent value of each column."""
    counts = group_count(unpivot_keys(df, df.columns), "key_name", "key_value")
    # Placeholder rows keep every column in the result when the input is empty.
    placeholders = create_small_df(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        "key_name STRING, key_value STRING, n BIGINT",
    )
    return (
        counts.unionByName(placeholders)
        .groupBy("key_name")
        .agg(
            F.expr("sum(IF(key_value IS NULL, n, 0)) AS n_null"),
            F.expr("count_if(n > 0) AS n_distinct"),
            F.expr(
                "min(struct(-n, key_value, n)) FILTER (WHERE key_value IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "key_name AS column_name",
            "n_null",
            "n_distinct",
            "top.key_value AS top_value",
            "coalesce(top.n, 0) AS top_n",
        )
    )


def find_spelling_variants(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent value only in case or whitespace.

    The columns are ``key_name``, ``key_value`` and ``n``, plus ``usual_value`` and ``usual_n`` for
    the most frequent spelling. Ties are broken by code point order.
    """
    counts = group_count(unpivot_keys(df, keys), "key_name", "key_value")
    normalized = F.lower(
        F.regexp_replace("key_value", f"[{WHITESPACE}\N{NO-BREAK SPACE}]", "")
    )
    spellings = checkpoint(
        counts.filter("key_value IS NOT NULL").withColumn("folded", normalized)
    ).rows
    canonical_spellings = (
        spellings.groupBy("key_name", "folded")
        .agg(
            F.expr("min(struct(-n, key_value, n)) AS usual"),
            F.expr("count(*) AS n_spellings"),
        )
        .filter("n_spellings > 1")
    )
    return (
        LookupTable.measure(canonical_spellings, "key_name", "folded")
        .attach(spellings)
        .filter("key_value <> usual.key_value")
        .selectExpr(
            "key_name",
            "key_value",
            "n",
            "usual.key_value AS usual_value",
            "usual.n AS usual_n",
        )
    )


def filter_by_min_rows(summary: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return a copy of ``summary`` for each threshold its row count meets, tagged ``min_rows``."""
    checkpointed_df, metrics = checkpoint(summary, n_rows="count(*)")
    met_thresholds = [
        threshold for threshold in thresholds if metrics["n_rows"] >= threshold
    ]
    return checkpointed_df.selectExpr(
        f"explode(CAST({literal(met_thresholds)} AS ARRAY<INT>)) AS min_rows", "*"
    )
