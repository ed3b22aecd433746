"""Tests comparing nearest-neighbor search with a brute-force search on synthetic places."""

import math
import random

import pytest

from tallyfit.operators import nearest
from tallyfit.operators.nearest import EARTH_RADIUS_KM, with_nearest
from tallyfit.sources.workspace import checkpoint
from tests.support import assert_same_rows

SCHEMA = "id BIGINT, town STRING, latitude DOUBLE, longitude DOUBLE"


def has_valid_coordinates(latitude, longitude) -> bool:
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def haversine_km(origin, destination) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)
    return 2 * EARTH_RADIUS_KM * math.asin(min(half_chord, 1))


def find_nearest_brute_force(town, origin, places) -> tuple:
    distances = (
        (name, haversine_km(origin, coords))
        for name, *coords in places
        if name not in (None, town)
        and has_valid_coordinates(*origin)
        and has_valid_coordinates(*coords)
    )
    return min(
        distances, key=lambda pair: (round(pair[1] * 1000), pair), default=(None, None)
    )


def assert_matches_brute_force(spark, rows: list[tuple], places: list[tuple]) -> None:
    tables = ([(i, *row) for i, row in enumerate(table)] for table in (rows, places))
    nearest_df = with_nearest(
        *(spark.createDataFrame(table, SCHEMA) for table in tables), "town"
    )
    expected = (
        (i, *find_nearest_brute_force(town, coords, places))
        for i, (town, *coords) in enumerate(rows)
    )
    assert_same_rows(
        nearest_df.select("id", "nearest_town", "distance_km").collect(), expected
    )


def test_global_search_handles_clusters_ties_and_edge_case_coordinates(spark):
    rng = random.Random(3)

    def sample_near(lat, lon, spread, n):
        offsets = (
            (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
            for _ in range(n)
        )
        return [
            (f"t{rng.randrange(60)}", lat + dlat, lon + 2 * dlon)
            for dlat, dlon in offsets
        ]

    def sample_places():
        return (
            sample_near(0, 0, 90, 200)
            + sample_near(10, 20, 0.01, 150)
            + sample_near(-5, 7, 2e-6, 60)
        )

    edge_cases = [
        *(
            ("pole " + name, 90.0, lon)
            for name, lon in (("c", 0.0), ("b", 77.0), ("a", -120.0))
        ),
        *(
            (name, 3.0, 3.0)
            for name in ("b", "a", "a", "Z", "", "\N{DESERET SMALL LETTER YEE}")
        ),
        ("east", 0.0, 179.9999),
        ("west", 0.0, -179.9999),
        ("line", -0.0, 180.0),
        (None, 3.0, 3.0),
        *(("nowhere", lat, 0.0) for lat in (None, 90.5, math.nan, math.inf)),
    ]
    assert_matches_brute_force(
        spark, sample_places() + edge_cases, sample_places() + edge_cases
    )


@pytest.mark.usefixtures("as_if_large")
def test_skips_same_name_places_to_find_distant_neighbor(spark):
    hubs = [("hub", 10 + step / 100, 10.0) for step in range(50)]
    assert_matches_brute_force(
        spark, hubs * 20, [*hubs, ("far", -20.0, -160.0), ("farther", -12.0, -168.0)]
    )


@pytest.mark.parametrize("places", [[], [("alone", 1.0, 2.0)]])
def test_returns_null_when_no_other_place_exists(spark, places):
    assert_matches_brute_force(spark, [("alone", 1.0, 1.0)], places)


def test_large_search_prunes_candidate_grid_cells(spark, monkeypatch):
    candidate_counts = []

    def checkpoint_spy(df, **metrics):
        checkpointed = checkpoint(df, **metrics)
        candidate_counts.extend(checkpointed.metrics.values())
        return checkpointed

    monkeypatch.setattr(nearest, "checkpoint", checkpoint_spy)
    places_df = spark.range(20_000).selectExpr(
        "id", "string(id) AS town", "rand(1) AS latitude", "rand(2) AS longitude"
    )
    nearest_df = with_nearest(places_df.filter("id < 200"), places_df, "town")
    assert nearest_df.filter("distance_km < 3").count() == 200
    assert max(candidate_counts) < 200 * 8
