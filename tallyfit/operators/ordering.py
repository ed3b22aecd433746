"""Running totals, ranks and top-k lists that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.operators.lookup import LookupTable
from tallyfit.sources.workspace import checkpoint


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive cumulative sum (``through``) and total (``overall``) of ``weight``.

    Both are computed per ``by`` group. Rows are range-partitioned and summed within each partition,
    so only the partition subtotals are combined in one task. ``order_by`` should have no ties.
    """
    partitioned_df, metrics = checkpoint(
        df.repartitionByRange(*by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        ),
        several_slices="min(_slice) < max(_slice)",
    )
    partition_window = Window.partitionBy("_slice", *by)
    cumulative_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.expr(f"sum({weight})")
    cumulative_df = partitioned_df.withColumn("through", total.over(cumulative_window))
    if not metrics["several_slices"]:
        return cumulative_df.withColumn("overall", total.over(partition_window)).drop(
            "_slice"
        )

    group_window = Window.partitionBy(*by)
    subtotal = F.col("_subtotal")
    offsets = (
        partitioned_df.groupBy("_slice", *by)
        .agg(total.alias("_subtotal"))
        .select(
            "_slice",
            *by,
            (F.sum(subtotal).over(group_window.orderBy("_slice")) - subtotal).alias(
                "_offset"
            ),
            F.sum(subtotal).over(group_window).alias("overall"),
        )
    )
    return (
        LookupTable.measure(offsets, "_slice", *by)
        .attach(cumulative_df)
        .withColumn("through", F.expr("through + _offset"))
        .drop("_slice", "_offset")
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, a 1-based row number within each group, with no gaps or ties."""
    cumulative_df = running_total(df, order_by, weight="1", by=by)
    return cumulative_df.selectExpr(
        "* EXCEPT (through, overall)", "int(through) AS rank"
    )


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    For ``k`` up to the window group limit threshold, Spark keeps only each task's top rows per
    group before the shuffle, so skewed groups cost nothing extra. Above it, all rows are ranked.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        ranked_df = with_rank(df, order_by, by)
    else:
        window = Window.partitionBy(*by).orderBy(*order_by)
        ranked_df = df.withColumn("rank", F.row_number().over(window))
    return ranked_df.filter(f"rank <= {k}")
