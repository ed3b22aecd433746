"""Matrix factorization for pairwise interactions that the main effects do not capture.

Runs alternating least squares (ALS) on one aggregate per observed pair. MLlib's ALS is unsuitable:
it weights all pairs equally regardless of frequency, and it scales the penalty by the number of
pairs a value appears in, so rare values are under-regularized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.concurrency import run_concurrently
from tallyfit.functions.sql_text import array_sql, literal, quoted
from tallyfit.operators.lookup import (
    LookupTable,
    RepeatedLookups,
    join_lookup_tables,
    size_in_bytes,
)
from tallyfit.sources.workspace import checkpoint, release_spool, spool

# Hyperparameter grid, evaluated on one holdout fold out of FOLDS.
STRENGTHS = (5.0, 10.0, 20.0)
MAX_SWEEPS = 3
FOLDS = 5
# Factors that explain a smaller fraction of the squared training residuals have collapsed to zero.
MIN_EXPLAINED = 0.004
# During tuning, each sweep joins each side's factors twice: once to fit and once to score.
_SEARCH_LOOKUPS = 4 * MAX_SWEEPS * len(STRENGTHS)

# Gauss-Jordan elimination on the augmented matrix ``equations``. The penalty makes the coefficient
# matrix positive definite, so no pivot is zero.
_GAUSS_JORDAN_SQL = """
aggregate(
    sequence(0, size(equations) - 1),
    equations,
    (matrix, p) -> transform(matrix, (line, i) -> IF(
        i = p, line, zip_with(line, matrix[p], (own, pivot) -> own - pivot * line[p] / matrix[p][p])
    )),
    matrix -> transform(matrix, (line, i) -> element_at(line, -1) / line[i])
)"""


@dataclass(frozen=True)
class PairFactors:
    """A latent factor ``vector`` of length ``rank`` for each value of two key columns."""

    left: LookupTable
    right: LookupTable
    rank: int

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``pair_term``, the dot product of the row's vectors; 0 if either value is unseen."""
        return self._multiply(join_lookup_tables(rows, self._vectors()))

    def transform_stored(self, by_left: RepeatedLookups) -> DataFrame:
        """Like :meth:`transform`, but for materialized rows that are scored repeatedly."""
        left_factors, right_factors = self._vectors()
        return self._multiply(right_factors.attach(by_left.attach(left_factors)))

    def _vectors(self) -> list[LookupTable]:
        return [
            self.left.select("vector AS _left"),
            self.right.select("vector AS _right"),
        ]

    def _multiply(self, rows: DataFrame) -> DataFrame:
        product = " + ".join(f"_left[{i}] * _right[{i}]" for i in range(self.rank))
        return rows.selectExpr(
            "* EXCEPT (_left, _right)", f"coalesce({product}, 0) AS pair_term"
        )


class _PairStats:
    """Materialized residual moments for each pair.

    ``squares`` is the total sum of squared residuals, and ``spread`` is the residuals' RMS.
    """

    def __init__(
        self, rows: DataFrame, left_key: str, right_key: str, residual_col: str
    ):
        self.rows, metrics = spool(
            rows.groupBy(left_key, right_key).agg(
                F.expr("count(*) AS n"),
                F.expr(f"sum({quoted(residual_col)}) AS total"),
                F.expr(f"sum(pow({quoted(residual_col)}, 2)) AS squares"),
            ),
            spread="sqrt(sum(squares) / sum(n))",
            all_squares="sum(squares)",
            n_pairs="count(*)",
        )
        self.spread = metrics["spread"] or 1.0
        self.squares = metrics["all_squares"]
        self.by_left, self.by_right = (
            RepeatedLookups(self.rows.drop("squares"), key, metrics["n_pairs"])
            for key in (left_key, right_key)
        )

    def share(self, sse_reduction: float | None) -> float:
        """Return ``sse_reduction`` as a fraction of the total sum of squared residuals."""
        return sse_reduction / self.squares if sse_reduction and self.squares else 0.0


def fit_pair_factors(
    rows: DataFrame,
    left_key: str,
    right_key: str,
    residual_col: str,
    rank: int = 4,
    sweeps: int = 3,
    strength: float = 10.0,
) -> PairFactors:
    """Fit factor vectors whose dot products approximate ``residual_col``.

    The ridge penalty is ``strength`` times the residuals' root mean square, which makes it
    independent of the target's unit. Each sweep solves for the left and then the right factors.
    """
    pairs = _PairStats(rows, left_key, right_key, residual_col)
    fits = _run_als_sweeps(
        pairs, rank, strength, n_lookups=max(_SEARCH_LOOKUPS, 2 * sweeps)
    )
    factors, _ = next(islice(fits, sweeps - 1, None))
    release_spool(pairs.rows)
    return factors


def tune_hyperparameters(
    rows: DataFrame,
    left_key: str,
    right_key: str,
    residual_col: str,
    id_col: str,
    rank: int = 4,
) -> dict[str, float]:
    """Return the ``strength`` and ``sweeps`` that score best on a holdout fold of ``rows``."""
    is_holdout = F.pmod(F.xxhash64(id_col), FOLDS) == 0
    train = _PairStats(rows.filter(~is_holdout), left_key, right_key, residual_col)
    holdout = _PairStats(rows.filter(is_holdout), left_key, right_key, residual_col)
    sse_reduction_sql = "sum(pair_term * (2 * total - n * pair_term))"

    def find_best_trial(strength: float) -> tuple[float, float, float, int]:
        trials = []
        for factors, train_score in islice(
            _run_als_sweeps(train, rank, strength, _SEARCH_LOOKUPS), MAX_SWEEPS
        ):
            scored_df = factors.transform_stored(holdout.by_left)
            holdout_score = holdout.share(
                scored_df.selectExpr(sse_reduction_sql).first()[0]
            )
            trials.append(
                (
                    min(train_score, MIN_EXPLAINED),
                    holdout_score,
                    strength,
                    len(trials) + 1,
                )
            )
        return max(trials)

    searches = {
        str(strength): partial(find_best_trial, strength) for strength in STRENGTHS
    }
    *_, strength, sweeps = max(run_concurrently(rows.sparkSession, searches).values())
    release_spool(train.rows, holdout.rows)
    return {"strength": strength, "sweeps": sweeps}


def _run_als_sweeps(
    pairs: _PairStats, rank: int, strength: float, n_lookups: int
) -> Iterator[tuple[PairFactors, float]]:
    """Yield the factors and the fraction of squared residuals explained after each ALS sweep."""
    left_key, right_key = pairs.rows.columns[:2]
    scale = literal(math.sqrt(pairs.spread) / 2**32)
    initial_vector = array_sql(
        f"hash({quoted(right_key)}, {i}) * {scale}" for i in range(rank)
    )
    solve = partial(
        _solve_factors, rank=rank, penalty=strength * pairs.spread, n_lookups=n_lookups
    )
    with_right_factors_df = pairs.rows.selectExpr("*", f"{initial_vector} AS vector")
    while True:
        left_factors, _ = solve(with_right_factors_df, left_key)
        right_factors, sse_reduction = solve(
            pairs.by_left.attach(left_factors), right_key
        )
        yield PairFactors(left_factors, right_factors, rank), pairs.share(sse_reduction)
        with_right_factors_df = pairs.by_right.attach(right_factors)


def _solve_factors(
    pairs: DataFrame, key: str, rank: int, penalty: float, n_lookups: int
) -> tuple[LookupTable, float | None]:
    """Solve for each ``key`` value's factors, holding the other side's ``vector`` fixed.

    The normal equations are plain sums, so skewed keys are not a bottleneck. They also give the
    second return value: the reduction in the pairs' sum of squared residuals.
    """

    def build_equation(i: int) -> str:
        coefficients = [
            f"sum(n * vector[{min(i, j)}] * vector[{max(i, j)}])" for j in range(rank)
        ]
        coefficients[i] += f" + {literal(penalty)}"
        return array_sql([*coefficients, f"sum(total * vector[{i}])"])

    equations = array_sql(map(build_equation, range(rank)))
    equations_df = pairs.groupBy(key).agg(F.expr(f"{equations} AS equations"))
    solved_df = equations_df.selectExpr("*", f"{_GAUSS_JORDAN_SQL} AS vector")
    gains = (
        f"vector[{i}] * (equations[{i}][{rank}] + {literal(penalty)} * vector[{i}])"
        for i in range(rank)
    )
    solved_df = solved_df.selectExpr(
        quoted(key), "vector", f"{' + '.join(gains)} AS _gain"
    )
    factors_df, metrics = checkpoint(
        solved_df,
        size_bytes=size_in_bytes(solved_df.drop("_gain")),
        explained="sum(_gain)",
    )
    factors = LookupTable(
        factors_df.drop("_gain"), (key,), metrics["size_bytes"], n_lookups=n_lookups
    )
    return factors, metrics["explained"]
