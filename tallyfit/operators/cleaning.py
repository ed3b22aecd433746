"""Cast, validate, normalize and filter raw rows without shuffling them."""

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyfit.functions.parsing import parse_integer
from tallyfit.functions.sql_text import literal, quoted, inline_rows_sql
from tallyfit.functions.text import replace_in_order, strip_whitespace
from tallyfit.sources.workspace import RollingSpool

RULES_PER_PASS = 100


def cast_integer_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string ``columns`` to integers. Invalid values become null; no rows are dropped."""
    return df.withColumns({name: parse_integer(df[name]) for name in columns})


def fails_integer(text: Column) -> Column:
    """Return whether a value is non-null but cannot be parsed as an integer."""
    return text.isNotNull() & parse_integer(text).isNull()


def non_null_strings(columns: Iterable[Column]) -> Column:
    """Return a string array of the non-null values in ``columns``. It may be empty, never null."""
    return F.array_compact(F.array(*columns).cast("array<string>"))


def matching_column_names(
    predicate: Callable[[Column], Column], columns: Iterable[str]
) -> Column:
    """Return an array of the names of the ``columns`` whose value satisfies ``predicate``."""
    return non_null_strings(
        F.when(predicate(F.col(quoted(name))), name) for name in columns
    )


def find_parse_errors(
    df: DataFrame, id_columns: Sequence[str], integer_columns: Sequence[str]
) -> DataFrame:
    """Return one row per CSV record with the wrong field count and one per invalid integer.

    The output has ``id_columns``, ``problem``, ``column_name`` and ``found``, which holds the field
    count or the invalid value.
    """
    field_count_check = {
        "problem": "IF(n_fields < n_header_fields, 'too_few_fields', 'too_many_fields')",
        "column_name": "string(NULL)",
        "found": "string(nullif(n_fields, n_header_fields))",
    }
    integer_checks = [
        {
            "problem": "'not_integer'",
            "column_name": literal(name),
            "found": quoted(name),
        }
        for name in integer_columns
    ]
    checks_df = df.selectExpr(
        *map(quoted, id_columns), inline_rows_sql([field_count_check, *integer_checks])
    )
    has_wrong_field_count = F.expr("column_name IS NULL AND found IS NOT NULL")
    return checks_df.filter(has_wrong_field_count | fails_integer(F.col("found")))


def is_complete(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are non-null, as a predicate that supports Parquet pushdown."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def null_column_names(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null."""
    name_exprs = (
        f"IF({quoted(name)} IS NULL, {literal(name)}, NULL)" for name in columns
    )
    return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``. Empty strings are kept."""
    dtypes = df.selectExpr(*map(quoted, columns)).dtypes
    nan_checks = (
        f"NOT isnan({quoted(name)})"
        for name, dtype in dtypes
        if dtype in ("float", "double")
    )
    return df.filter(is_complete(columns)).filter(" AND ".join(nan_checks) or "true")


def drop_outliers(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep rows where ``column`` is non-null and strictly below ``threshold``."""
    return df.filter(f"{quoted(column)} < {literal(threshold)}")


def apply_replacement_rules(
    df: DataFrame, rules_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Strip whitespace from ``columns``, then apply a table of literal find-and-replace rules.

    ``rules_df`` has ``column_name``, ``find_text``, ``replace_text`` and a unique ``rule_no`` that
    sets the order. Rules for other columns, or with a null or empty ``find_text`` or a null
    ``replace_text``, are skipped. Rules are inlined into the scan in batches of ``RULES_PER_PASS``,
    so any number of them is supported.
    """
    df = df.withColumns({name: strip_whitespace(name) for name in columns})
    spooler = RollingSpool()
    for batch_index, batch in enumerate(_iter_rule_batches(rules_df, columns)):
        if batch_index:
            df = spooler.spool(df).rows
        replacements = {name: [] for name in columns}
        for rule in batch:
            replacements[rule.column_name].append((rule.find_text, rule.replace_text))
        df = df.withColumns(
            {
                name: replace_in_order(df[name], pairs)
                for name, pairs in replacements.items()
            }
        )
    return df


def _iter_rule_batches(
    rules_df: DataFrame, columns: Sequence[str]
) -> Iterator[list[Row]]:
    valid_df = rules_df.filter("find_text <> '' AND replace_text IS NOT NULL").filter(
        F.col("column_name").isin(*columns)
    )
    remaining_df = valid_df
    while batch := remaining_df.orderBy("rule_no").take(RULES_PER_PASS):
        yield batch
        if len(batch) < RULES_PER_PASS:
            return
        remaining_df = valid_df.filter(F.col("rule_no") > batch[-1].rule_no)
