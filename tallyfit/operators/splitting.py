"""Train/test splits, either from a list of ids or by exact stratified sampling."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import quoted
from tallyfit.operators.ordering import running_total
from tallyfit.operators.profiling import group_count, unpivot_keys
from tallyfit.operators.strata import store_with_strata
from tallyfit.sources.workspace import checkpoint

# Sampling hashes are counted in 16 ** BUCKET_DIGITS buckets per stratum, and only the cutoff
# bucket is sorted.
BUCKET_DIGITS = 3
COPIES_PER_TASK = 1_000_000


def split_by_ids(rows: DataFrame, test_ids: DataFrame, id_column: str) -> DataFrame:
    """Add ``is_test``, true if the row's id is in ``test_ids``, which may contain duplicates."""
    distinct_ids = (
        test_ids.select(id_column).distinct().selectExpr("*", "true AS _listed")
    )
    return rows.join(distinct_ids, id_column, "left").selectExpr(
        "* EXCEPT (_listed)", "_listed IS NOT NULL AS is_test"
    )


def train_test_counts(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_train`` and ``n_test`` for each value of each key column."""
    return (
        unpivot_keys(split, keys, "is_test")
        .groupBy("key_name", "key_value")
        .agg(
            F.expr("count_if(NOT is_test) AS n_train"),
            F.expr("count_if(is_test) AS n_test"),
        )
    )


def train_test_shares(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``train_share`` and ``test_share`` to :func:`train_test_counts`, null for an empty set."""
    counts, sizes = checkpoint(
        train_test_counts(split, keys),
        train=f"sum(n_train) div {len(keys)}",
        test=f"sum(n_test) div {len(keys)}",
    )
    shares = (
        f"try_divide(n_{subset}, {n or 0}) AS {subset}_share"
        for subset, n in sizes.items()
    )
    return counts.selectExpr("*", *shares)


def stratified_split(
    rows: DataFrame,
    target: str,
    id_column: str,
    fraction: Fraction,
    seeds: Mapping[str, int],
) -> DataFrame:
    """Add ``stratum`` and, for each named seed, a flag on exactly ``fraction`` of every stratum.

    Strata are the quartile bins of ``target``, and their sample sizes are rounded up. Rows with
    the lowest MD5 hash of ``seed:id`` are sampled, with ties broken by the row's columns from left
    to right, so the sample is independent of input order and partitioning. Null ids, duplicate ids
    and duplicate rows are all supported.

    The input is materialized once and never shuffled. Instead, each stratum's cutoff (its last
    sampled row) is found, and all other rows are compared against it.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the share {fraction} is not above 0 and at most 1")
    columns = list(map(quoted, rows.columns))
    row_struct = f"struct({', '.join(columns)})"
    hash_exprs = {
        seed: _sampling_hash(seed, quoted(id_column)) for seed in seeds.values()
    }
    bucket_exprs = [
        f"int(conv(left({hash_expr}, {BUCKET_DIGITS}), 16, 10)) AS {_bucket(seed)}"
        for seed, hash_expr in hash_exprs.items()
    ]
    rows = store_with_strata(rows.selectExpr("*", *bucket_exprs), target)

    seed_bucket_pairs = ", ".join(f"{seed}L, {_bucket(seed)}" for seed in hash_exprs)
    bucketed_df = rows.selectExpr(
        f"stack({len(hash_exprs)}, {seed_bucket_pairs}) AS (_seed, _bucket)",
        "stratum",
        *columns,
    )
    # One row per stratum, so at most four: safe to broadcast.
    cutoffs, metrics = checkpoint(
        _find_cutoff_rows(bucketed_df, fraction, row_struct, quoted(id_column)),
        n_divided="sum(size(_divided))",
    )
    rows = rows.selectExpr("*", "1L AS _copy_no")
    if metrics["n_divided"]:
        cutoff_duplicates = cutoffs.selectExpr("stratum", "inline(_divided)")
        is_cutoff_duplicate = F.expr(f"{row_struct} = _content")
        remaining_df = rows.join(
            F.broadcast(cutoff_duplicates.select("_content")),
            is_cutoff_duplicate,
            "left_anti",
        )
        rows = remaining_df.unionByName(
            _expand_duplicates(cutoff_duplicates).selectExpr("*", *bucket_exprs)
        )

    def build_sample_predicate(seed: int) -> str:
        bucket, cutoff = _bucket(seed), f"_last[{seed}]"
        sort_key = f"({hash_exprs[seed]} AS ticket, {row_struct} AS _content, _copy_no AS copy_no)"
        return f"IF({bucket} = {cutoff}._bucket, {sort_key} <= {cutoff}.place, {bucket} < {cutoff}._bucket)"

    flags = (
        f"{build_sample_predicate(seed)} AS {quoted(name)}"
        for name, seed in seeds.items()
    )
    return rows.join(F.broadcast(cutoffs), "stratum", "left").selectExpr(
        *columns, "stratum", *flags
    )


def _sampling_hash(seed: int | str, row_id: str) -> str:
    return f"md5(concat(string({seed}), ':', coalesce(string({row_id}), '')))"


def _bucket(seed: int) -> str:
    return quoted(f"_bucket_{seed}")


def _find_cutoff_buckets(bucketed_df: DataFrame, fraction: Fraction) -> DataFrame:
    """Find the cutoff bucket per seed and stratum, and its number of rows to sample (``_wanted``)."""
    partition_clause = "PARTITION BY _seed, stratum"
    ceil_suffix = f"* {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    return (
        group_count(bucketed_df, "_seed", "stratum", "_bucket")
        .selectExpr(
            "*",
            f"(sum(n) OVER ({partition_clause}) {ceil_suffix} AS quota",
            f"sum(n) OVER ({partition_clause} ORDER BY _bucket) - n AS earlier",
        )
        .filter("quota - earlier BETWEEN 1 AND n")
        .selectExpr("_seed", "stratum", "_bucket", "quota - earlier AS _wanted")
    )


def _find_cutoff_rows(
    bucketed_df: DataFrame, fraction: Fraction, row_struct: str, row_id: str
) -> DataFrame:
    """Find each stratum's last sampled row per seed (``_last``).

    ``_divided`` lists the duplicate rows whose copies fall on both sides of a cutoff.
    """
    join_keys = ["_seed", "stratum", "_bucket"]
    # One row per seed and stratum: safe to broadcast.
    candidates = bucketed_df.join(
        F.broadcast(_find_cutoff_buckets(bucketed_df, fraction)), join_keys
    ).selectExpr(
        *join_keys,
        "_wanted",
        f"{_sampling_hash('_seed', row_id)} AS ticket",
        f"{row_struct} AS _content",
    )
    candidate_counts = group_count(candidates, *candidates.columns)
    return (
        running_total(
            candidate_counts,
            ["ticket", "_content"],
            weight="n",
            by=["_seed", "stratum"],
        )
        .selectExpr(
            "*",
            "_wanted - through + n AS copy_no",
            "(ticket, _content, copy_no) AS place",
        )
        .filter("copy_no BETWEEN 1 AND n")
        .groupBy("stratum")
        .agg(
            F.expr(
                "map_from_entries(collect_list((_seed, (_bucket, place)))) AS _last"
            ),
            F.expr(
                "collect_set(IF(copy_no < n, (_content, n AS _n), NULL)) AS _divided"
            ),
        )
    )


def _expand_duplicates(duplicates: DataFrame) -> DataFrame:
    """Expand counts back into duplicate rows numbered by ``_copy_no``, in bounded chunks."""
    chunk = f"sequence(start, least(start + {COPIES_PER_TASK - 1}, _n))"
    return (
        duplicates.selectExpr(
            "*", f"explode(sequence(1L, _n, {COPIES_PER_TASK})) AS start"
        )
        .repartition(duplicates.sparkSession.sparkContext.defaultParallelism, "start")
        .selectExpr("_content.*", "stratum", f"explode({chunk}) AS _copy_no")
    )
