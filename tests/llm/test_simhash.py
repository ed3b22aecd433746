"""Test SimHash clustering against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyfit.llm import golay, jobs
from tallyfit.llm.components import connected_components
from tallyfit.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicates,
)
from tallyfit.llm.tables import read_table
from tallyfit.llm.tiles import group_by_tile
from tests.llm.support import (
    reference_components,
    documents,
    generate_text,
    min_non_null_id,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_sample_dir

LONG_TEXT = generate_text(1, 3000)
ROWS = with_edge_case_rows(
    [
        generate_text(0, 80),
        LONG_TEXT + " more",
        LONG_TEXT.upper(),
        f"so {LONG_TEXT}",
        generate_text(2, 3),
        generate_text(3, 20_000),
    ]
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: list[int], max_distance: int = 4
) -> list[set[int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_components(len(fingerprints), edges)


def brute_force(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    cluster_ids = [
        min_non_null_id(rows[i][0] for i in cluster)
        for cluster in cluster_fingerprints(fingerprints)
    ]
    return [
        (row[0], bits, cluster_id)
        for row, bits, cluster_id in zip(rows, fingerprints, cluster_ids)
    ]


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_nearby_codewords_returns_all_within_four_bits_nearest_first(spark):
    codewords = [index << 11 | golay.syndrome(index << 11) for index in range(4096)]
    assert min(word.bit_count() for word in codewords[1:]) == 7
    words_df = spark.range(300).selectExpr(f"int(pmod(xxhash64(id), {2**23})) AS word")
    for word, actual in words_df.selectExpr(
        "word", golay.nearby_codewords("word")
    ).collect():
        distances = [(word ^ codeword).bit_count() for codeword in codewords]
        assert sorted(actual) == [index for index, d in enumerate(distances) if d <= 4]
        assert distances[actual[0]] <= 3


@pytest.mark.parametrize(("distance", "cell_rows"), [(4, 8192), (4, 256), (2, 8192)])
def test_fingerprint_edges_yield_same_clusters_as_brute_force(
    spark, distance, cell_rows
):
    rng = random.Random(0)

    def flip_random_bits(bits: int, n_flips: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    centers = [rng.getrandbits(64) for _ in range(700)]
    neighbors = [
        flip_random_bits(bits, rng.choice([2, 3, 4, 4, 4, 5])) for bits in centers
    ]
    fingerprints = list(
        {*centers, *neighbors, *(flip_random_bits(0, 3) for _ in range(400))}
    )
    index_by_node = {to_signed_int64(bits): i for i, bits in enumerate(fingerprints)}
    nodes_df = table(spark, zip(index_by_node), node="int64").select("node")
    edges = build_fingerprint_edges(nodes_df, distance, cell_rows).collect()
    actual = reference_components(
        len(fingerprints), ((index_by_node[a], index_by_node[b]) for a, b in edges)
    )
    assert actual == cluster_fingerprints(fingerprints, distance)


def test_rejects_hamming_distance_that_could_miss_edges(spark):
    with pytest.raises(ValueError, match="4 differing bits"):
        build_fingerprint_edges(spark.range(1).toDF("node"), 5)


def test_tiles_split_skewed_cell_and_cover_each_pair_once(spark):
    df = spark.range(300).selectExpr(
        "IF(id < 280, 0, id % 2 + 1) AS cell", "id AS node", "id % 3 = 0 AS home"
    )
    agg_exprs = [
        f"collect_list(IF({side}, node, NULL))" for side in ("anchor", "probe")
    ]
    tiles = (
        group_by_tile(df, 20, 50)
        .agg(*map(F.expr, agg_exprs))
        .drop("cell", "tile")
        .collect()
    )
    assert max(len(anchors) + len(probes) for anchors, probes in tiles) < 100
    pair_counts = Counter(
        (a, p) for anchors, probes in tiles for a in anchors for p in probes
    )
    rows = df.collect()
    assert pair_counts == Counter(
        (a.node, p.node) for a in rows for p in rows if a.home and a[0] == p[0]
    )


def test_connected_components_of_chains_and_hubs_across_shards(spark):
    nodes = random.Random(1).sample(range(900), 900)
    edges = [*pairwise(nodes[:200]), *((nodes[200], n) for n in nodes[200:700])]
    edges += [(nodes[1], nodes[0]), *zip(nodes[700:800], nodes[800:])]
    components_df = connected_components(
        table(spark, edges, node="int64", parent="int64"), 200
    )
    roots = enumerate(map(min, reference_components(900, edges)))
    assert_same_rows(
        components_df.collect(), [(node, root) for node, root in roots if node != root]
    )


def test_edge_case_document_clusters_match_brute_force(spark, at_any_size):
    expected = [
        (doc_id, to_signed_int64(bits), cluster_id)
        for doc_id, bits, cluster_id in brute_force(ROWS)
    ]
    assert [cluster_id for _, _, cluster_id in expected[:5]] == [0, 1, 1, 1, 4]
    assert_same_rows(near_duplicates(documents(spark, ROWS)).collect(), expected)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    docs_df = documents(spark, [*ROWS, (4, LONG_TEXT), (None, LONG_TEXT)])
    deduplicated_df = drop_near_duplicates(docs_df)
    first_indices = set(
        map(min, cluster_fingerprints([reference_simhash(text) for _, text in ROWS]))
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [ROWS[i] for i in first_indices],
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_documents(spark):
    data_dir = get_sample_dir("sf0.001")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{bits:016x}", cluster_id)
        for doc_id, bits, cluster_id in brute_force(rows)
    ]
    assert_same_rows(jobs.document_near_duplicates(spark, data_dir).collect(), expected)
