"""Compute histograms for any number of series at once.

Both functions return the ``by`` columns, ``bin``, ``lo``, ``hi`` and ``n``, including empty bins.
Bins are right-closed, ``(lo, hi]``, and the first also includes ``lo``. Nulls and non-finite values
are excluded, and a constant series has a single zero-width bin.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import quoted
from tallyfit.operators.lookup import LookupTable
from tallyfit.operators.profiling import group_count
from tallyfit.sources.workspace import checkpoint

# A value within this many bin widths of an edge is treated as being on the edge.
EDGE_TOLERANCE = 1e-7
# A raw width of up to 1.4, 2.8 or 7 times a power of ten rounds to 1, 2 or 5 times that power.
# Anything larger rounds to the next power of ten.
NICE_BIN_WIDTHS = ((1.4, 1), (2.8, 2), (7, 5))


def auto_histogram(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute a histogram with round-number edges and about ``1 + log2(n)`` bins (Sturges' rule)."""
    when_clauses = " ".join(
        f"WHEN ratio <= {bound} THEN {factor}" for bound, factor in NICE_BIN_WIDTHS
    )

    def add_bin_layout(ranges_df: DataFrame) -> DataFrame:
        return ranges_df.selectExpr(
            "*",
            # The bit length of 2n - 1 equals ceil(1 + log2(n)) and avoids floating-point error.
            "nullif(high - low, 0) / length(bin(2 * n_values - 1)) AS raw_width",
            "pow(10, floor(log10(raw_width))) AS magnitude",
            "round(raw_width / magnitude, 12) AS ratio",
            f"magnitude * CASE {when_clauses} ELSE 10 END AS width",
            f"double(floor(low / width + {EDGE_TOLERANCE})) AS first_edge",
        )

    return _histogram(df, column, by, add_bin_layout)


def centred_histogram(
    df: DataFrame, column: str, bins: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram with about ``bins`` bins, each centred on a multiple of the bin width.

    ``bins`` is an integer of at least 2, or the name of a ``by`` column that contains one.
    """

    def add_bin_layout(ranges_df: DataFrame) -> DataFrame:
        return ranges_df.selectExpr(
            "*",
            f"nullif(high - low, 0) / ({bins} - 1) AS width",
            f"floor(low / width - 0.5D + {EDGE_TOLERANCE}) + 0.5D AS first_edge",
        )

    return _histogram(df, column, by, add_bin_layout)


def _histogram(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    add_bin_layout: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count values per bin, deriving the bins from each series' range and row count.

    ``add_bin_layout`` must add ``width`` (null for a constant series) and ``first_edge`` (in units
    of the bin width).
    """
    series_keys = [*by, "_series"]
    values_df = df.selectExpr(
        *map(quoted, by), "0 AS _series", f"double({quoted(column)}) AS value"
    )
    finite_df = values_df.filter("abs(value) < double('inf')")
    counts_df = checkpoint(group_count(finite_df, *series_keys, "value")).rows
    ranges_df = counts_df.groupBy(*series_keys).agg(
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("sum(n) AS n_values"),
    )
    layout_columns = [*series_keys, "low", "high", "width", "first_edge"]
    layouts = LookupTable.measure(
        add_bin_layout(ranges_df).select(*layout_columns), *series_keys
    )

    def bin_index_sql(value: str) -> str:
        return f"greatest(ceil({value} / width - first_edge - {EDGE_TOLERANCE}) - 1, 0)"

    binned_df = layouts.attach(counts_df).selectExpr(
        "* EXCEPT (value)", f"{bin_index_sql('value')} AS bin"
    )
    all_bins_expr = f"explode(sequence(0, {bin_index_sql('high')})) AS bin"
    empty_bins_df = layouts.rows.selectExpr("*", "0L AS n", all_bins_expr)
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*layout_columns, "bin")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            *map(quoted, by),
            "bin",
            "coalesce((first_edge + bin) * width, low) AS lo",
            "coalesce((first_edge + bin + 1) * width, low) AS hi",
            "n",
        )
    )
