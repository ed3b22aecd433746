"""Range partitioning with explicit bounds that can be reused across passes.

``repartitionByRange`` resamples its bounds every time a plan runs and does not expose them.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

MAX_RANGES = 2**16
# Sample sizes for estimating the bounds, matching those of Spark's own range partitioner.
DRAWS_PER_RANGE, MAX_DRAWS = 100, 10**6


@dataclass(frozen=True)
class Ranges:
    """Contiguous ranges of a non-null integer key, each defined by its inclusive lower bound."""

    starts: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str, weight: str = "1") -> "Ranges":
        """Compute about one range per shuffle partition, each with roughly equal total ``weight``."""
        n_ranges = min(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_RANGES
        )
        min_key, total_weight = df.selectExpr(f"min({key})", f"sum({weight})").first()
        if min_key is None:
            return cls((0,))
        # Sample about one row per interval of weight; each represents at least that much weight.
        sample_interval = (
            f"{total_weight / min(n_ranges * DRAWS_PER_RANGE, MAX_DRAWS)}D"
        )
        sampled_df = df.filter(f"rand(0) * {sample_interval} < {weight}")
        samples = sorted(
            sampled_df.selectExpr(
                key, f"greatest({weight}, {sample_interval})"
            ).collect()
        )
        cum_weights = list(accumulate(sample_weight for _, sample_weight in samples))
        split_indices = (
            bisect_left(cum_weights, cum_weights[-1] * n / n_ranges)
            for n in range(1, n_ranges)
        )
        return cls(
            tuple(sorted({min_key, *(samples[index][0] for index in split_indices)}))
        )

    def __len__(self) -> int:
        return len(self.starts)

    def number(self, key: str) -> str:
        """Build SQL for the index of the range containing ``key``, using binary search."""
        starts = constant(self.starts, "ARRAY<BIGINT>")
        steps = constant(
            [2**n for n in reversed(range(len(self).bit_length()))], "ARRAY<INT>"
        )
        search_step = f"IF(get({starts}, place + step) <= {key}, place + step, place)"
        return f"aggregate({steps}, 0, (place, step) -> {search_step})"


def constant(numbers: list | tuple, sql_type: str) -> str:
    """Build a SQL constant from nested numeric lists. Large ones plan faster than ``array(...)``."""
    return f"from_json('{json.dumps(numbers)}', '{sql_type}')"
