"""SQL array expressions that scale to very long arrays."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

_BLOCK_SIZE = 128


def with_values(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated exactly once per row; each may reference earlier ones.

    Spark may inline an ordinary column into a lambda and then re-evaluate it for every element.
    """
    for name, expression in expressions.items():
        df = df.selectExpr("*", f"explode(array({expression})) AS {name}")
    return df


def let(bindings: Mapping[str, str], body: str) -> str:
    """Bind named values like :func:`with_values`, but within a single SQL expression.

    Spark can resolve only about 30 nested bindings.
    """
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def running_sum(array_expr: str) -> str:
    """Build SQL for the prefix sums of an INT array.

    Element ``i`` is the sum of the first ``i`` values, so the result has one extra element.
    """
    return _prefix_scan_sql(array_expr, "{} + {}")


def running_max(array_expr: str) -> str:
    """Build SQL for the running maximum of an INT array.

    Element ``i`` is the maximum of 0 and the first ``i`` values.
    """
    return _prefix_scan_sql(array_expr, "greatest({}, {})")


def _prefix_scan_sql(array_expr: str, combine_template: str) -> str:
    """Build SQL that scans within blocks and then across them, as each append copies the array."""

    def build_scan(values: str) -> str:
        step = combine_template.format("element_at(_totals, -1)", "_value")
        merge_lambda = f"(_totals, _value) -> array_append(_totals, {step})"
        return f"aggregate({values}, array(0), {merge_lambda})"

    # Inside a lambda, ``slice`` would copy the whole array for each block.
    indices = f"sequence(_first, least(_first + {_BLOCK_SIZE - 1}, size(_numbers)))"
    block_scan = build_scan(
        f"transform({indices}, _place -> coalesce(get(_numbers, _place), 0))"
    )
    block_index = f"int(_n / {_BLOCK_SIZE})"
    total = combine_template.format(
        f"_bases[{block_index}]", f"_blocks[{block_index}][_n % {_BLOCK_SIZE}]"
    )
    return let(
        {
            "_numbers": array_expr,
            "_blocks": f"transform(sequence(0, size(_numbers), {_BLOCK_SIZE}), _first -> {block_scan})",
            "_bases": build_scan(
                "transform(_blocks, _block -> element_at(_block, -1))"
            ),
        },
        f"transform(sequence(0, size(_numbers)), _n -> {total})",
    )
