"""Split the cells of a similarity self-join into tiles of bounded size.

Within each cell, home rows are compared with all rows. To handle skew, an oversized cell is split
into a grid with blocks of home rows on one axis and blocks of all rows on the other. Each pair is
compared in exactly one tile, and no task has to load the whole cell.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyfit.operators.lookup import LookupTable


def group_by_tile(df: DataFrame, max_anchors: int, max_probes: int) -> GroupedData:
    """Group ``df`` by tile. It must have ``cell``, ``node`` and boolean ``home`` columns.

    The added boolean columns ``anchor`` and ``probe`` mark the two sides to compare in each tile.
    Rows are assigned to blocks by hash, so the two size limits are approximate.
    """
    grid_sizes = df.groupBy("cell").agg(
        F.expr(f"int(ceil(count_if(home) / {max_anchors})) AS height"),
        F.expr(f"int(ceil(count(*) / {max_probes})) AS width"),
    )
    oversized_cells = LookupTable.measure(
        grid_sizes.filter("height > 1 OR width > 1"), "cell"
    )
    salted = (
        oversized_cells.attach(df)
        .withColumns(
            {"height": F.expr("greatest(height, 1)"), "width": F.expr("nvl(width, 1)")}
        )
        .selectExpr(
            "*",
            "int(pmod(xxhash64(node), height)) AS own_row",
            "int(pmod(xxhash64(node, 1), width)) AS own_column",
        )
    )
    # Replicate all rows down their grid column as probes, and home rows across their grid row as
    # anchors.
    replicated = salted.selectExpr(
        "*", "explode(sequence(0, height - 1 + IF(home, width - 1, 0))) step"
    )
    return replicated.selectExpr(
        *df.columns,
        "IF(step < height, step * width + own_column,"
        " own_row * width + (own_column + 1 + step - height) % width) AS tile",
        "home AND (step = own_row OR step >= height) AS anchor",
        "step < height AS probe",
    ).groupBy("cell", "tile")
