"""Fit all regularized effects jointly, so that the result does not depend on key order.

The effects minimize the squared training error plus the penalty times the sum of their squares.
This gives the linear system ``(overlaps + penalty) * effects = totals``, solved by the conjugate
residual method with a diagonal preconditioner (Saad, *Iterative Methods for Sparse Linear
Systems*, section 6.8). It takes about as many iterations as backfitting takes passes, but each
iteration is one Spark query for all keys and returns only five scalars to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import literal
from tallyfit.models.overlaps import Overlaps
from tallyfit.sources.workspace import StoredTable, checkpoint

# The broadcast limit is divided among this many iterations, or the count so far if that is larger.
EXPECTED_ITERATIONS = 32


def solve_jointly(
    overlaps: Overlaps, penalty: float, tolerance: float, max_iterations: int = 500
) -> DataFrame:
    """Return ``key_name``, ``key_value``, ``n`` and ``effect`` for every training key value.

    Converges once refitting any single effect would change it by less than ``tolerance``.
    """
    state_df = checkpoint(
        overlaps.pairs.filter("id = partner").selectExpr(
            "id",
            f"shared + {literal(float(penalty))} AS weight",
            "0D AS effect",
            "total / weight AS move",
            "0D AS direction",
            "0D AS direction_image",
        )
    ).rows
    prev_energy = None
    for iteration in range(1, max_iterations + 1):
        state_df, metrics = _multiply(
            overlaps, state_df, penalty, max(iteration, EXPECTED_ITERATIONS)
        )
        if metrics["largest_move"] < tolerance:
            return overlaps.values.join(state_df.select("id", "effect"), "id").drop(
                "id"
            )
        beta = metrics["energy"] / prev_energy if prev_energy else 0.0
        alpha = metrics["energy"] / (
            metrics["new"] + 2 * beta * metrics["mixed"] + beta**2 * metrics["old"]
        )
        prev_energy = metrics["energy"]
        state_df = state_df.selectExpr(
            "* EXCEPT (direction, direction_image, move_image)",
            f"move + {literal(beta)} * direction AS direction",
            f"move_image + {literal(beta)} * direction_image AS direction_image",
        ).selectExpr(
            "* EXCEPT (effect, move)",
            f"effect + {literal(alpha)} * direction AS effect",
            f"move - {literal(alpha)} * direction_image / weight AS move",
        )
    raise RuntimeError(f"the effects did not settle within {max_iterations} iterations")


def _multiply(
    overlaps: Overlaps, state_df: DataFrame, penalty: float, n_lookups: int
) -> StoredTable:
    """Add ``move_image``, the system matrix times the preconditioned residual ``move``.

    Checkpoints the result and collects the convergence metric and the next step's inner products.
    """
    residual_lookup = overlaps.by_id(
        state_df.selectExpr("id", "move"),
        overlaps.places,
        n_numbers=1,
        n_lookups=n_lookups,
    )
    pairs_df = overlaps.with_partners(residual_lookup)
    products_df = pairs_df.selectExpr("id", "shared * move AS move_image")
    penalty_df = state_df.selectExpr(
        "*", f"{literal(float(penalty))} * move AS move_image"
    )
    # Aggregating the union preserves each value's state columns without a second join.
    agg_exprs = (
        F.expr(f"sum({name}) AS {name}") for name in penalty_df.columns if name != "id"
    )
    return checkpoint(
        penalty_df.unionByName(products_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(*agg_exprs),
        largest_move="coalesce(max(abs(move)), 0)",
        energy="sum(move * move_image)",
        new="sum(move_image * move_image / weight)",
        mixed="sum(move_image * direction_image / weight)",
        old="sum(direction_image * direction_image / weight)",
    )
