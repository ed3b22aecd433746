"""Test the vector similarity range join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import jobs
from tallyfit.llm.jobs_sql import EMBEDDING_NEAR_DUPLICATES_SQL
from tallyfit.llm.vector_dedup import Pivots, find_near_duplicate_vectors
from tests.llm.support import (
    reference_components,
    min_non_null_id,
    run_duckdb_query,
    table,
)
from tests.support import assert_same_rows

INVALID_VECTORS = [
    None,
    [],
    [0, 0, 0],
    [1, None, 1],
    [1, math.nan, 1],
    [1, math.inf, 1],
]


def create_vectors_df(spark, rows, element_type=pa.float64()):
    return table(
        spark, rows, vec_id="int64", embedding=pa.list_(element_type), label="int32"
    )


def generate_rows(n_random: int) -> list[tuple]:
    random_vectors = np.random.default_rng(0).normal(size=(n_random, 3)).tolist()
    labeled_vectors = [(vector, i % 2) for i, vector in enumerate(random_vectors)]
    labeled_vectors += [
        (vector, 0)
        for vector in 2 * INVALID_VECTORS + 40 * random_vectors[:1] + [[1, 2], [2, 4]]
    ]
    labeled_vectors += 2 * [(random_vectors[0], None), (random_vectors[0], 7)]
    return [(vec_id, *row) for vec_id, row in enumerate(labeled_vectors)]


def brute_force(rows, threshold) -> list[tuple]:
    valid_indices = [
        i
        for i, row in enumerate(rows)
        if row[1] not in INVALID_VECTORS and row[2] is not None
    ]
    unit_vectors = {
        i: [x / math.hypot(*rows[i][1]) for x in rows[i][1]] for i in valid_indices
    }
    edges = [
        (a, b)
        for a in valid_indices
        for b in valid_indices
        if a != b
        and (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        if math.sumprod(unit_vectors[a], unit_vectors[b]) >= threshold
    ]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    root_ids = [
        min_non_null_id(rows[i][0] for i in cluster)
        for cluster in reference_components(len(rows), edges)
    ]
    return [
        (row[0], degree, root_id, row[0] == root_id)
        for row, degree, root_id in zip(rows, degrees, root_ids)
    ]


@pytest.mark.parametrize(
    ("threshold", "cell_rows", "tile_rows"),
    [(0.995, 10, 4096), (0.99, 1024, 8), (-0.5, 50, 64)],
)
def test_near_duplicates_match_brute_force_at_any_cell_size(
    spark, threshold, cell_rows, tile_rows
):
    rows = generate_rows(700)
    rows += [rows[3], (3, *rows[5][1:]), (None, *rows[7][1:]), (None, [1], 0)]
    rows += [(-1, [1e300, 1e300, 0], 0), (-2, [1e-300, 1e-300, 0], 0)]
    actual_df = find_near_duplicate_vectors(
        create_vectors_df(spark, rows), threshold, cell_rows, tile_rows
    )
    assert_same_rows(actual_df.collect(), brute_force(rows, threshold))


def test_replicates_only_vectors_near_cell_boundary():
    pivots = Pivots(pa.table({"node": [10, 11], "embedding": [[1.0, 0.0], [0.0, 1.0]]}))
    angles = np.radians([5, 43, 47, 85])
    assignments = pivots.place(
        np.column_stack([np.cos(angles), np.sin(angles)]), math.cos(0.1)
    )
    expected = [
        (0, 10, True),
        (1, 10, True),
        (2, 10, False),
        (2, 11, True),
        (3, 11, True),
    ]
    assert list(zip(*assignments)) == expected


def test_empty_input_returns_no_near_duplicates(spark):
    assert (
        find_near_duplicate_vectors(create_vectors_df(spark, []), 0.9).collect() == []
    )


def test_job_matches_reference_sql(spark, tmp_path, as_if_large):
    create_vectors_df(spark, generate_rows(80), pa.float32()).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = jobs.embedding_near_duplicates(spark, str(tmp_path)).collect()
    assert_same_rows(
        actual,
        run_duckdb_query(EMBEDDING_NEAR_DUPLICATES_SQL, str(tmp_path), "embeddings"),
    )
