"""Exact nearest-neighbour search for a differently named place, without a cross join.

Coordinates are converted to 3D Cartesian points, so the poles and the date line need no special
handling, and places are indexed in a hierarchical grid of cubes. Each query uses branch and bound,
descending only into cubes that could improve on its best match. Cost per query therefore scales
with grid depth rather than the number of places, however clustered or distant they are.
"""

from dataclasses import replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.sql_text import count_where, literal, quoted, struct_of
from tallyfit.operators.lookup import LookupTable, choose_partition_count
from tallyfit.operators.ordering import top_k
from tallyfit.sources.workspace import checkpoint

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Coordinates are integers from 0 to twice this radius, matching double precision (a few nanometres).
_RADIUS = 2**51
# Number of low bits dropped from the cube key at each level. The first level is a single cube and
# the last holds individual points. In between, each cube is split in four along every axis, or in
# eight below about fifty metres, where few places share a cube.
_SHIFTS = (53, *range(50, 34, -2), *range(34, 0, -3), 0)
# Only a few levels are large, so they share the broadcast limit. Coarser levels have few cubes,
# and finer levels have few remaining candidate sites.
_LARGE_LEVELS = 4
_UNITS_PER_KM = _RADIUS / EARTH_RADIUS_KM
# Distances that differ by this margin cannot tie when rounded to whole metres.
_TIE_MARGIN = 0.002 * _UNITS_PER_KM
# Below this site count, indexing every site is faster than pruning first.
_MIN_SITES_TO_PRUNE = 10_000
_NOTHING_FOUND = "CAST(NULL AS STRUCT<metres: BIGINT, name: {name_type}, km: DOUBLE>)"


def with_nearest(
    rows: DataFrame,
    places: DataFrame,
    name: str,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> DataFrame:
    """Add ``nearest_<name>`` and ``distance_km`` for the closest place with a different name.

    Both DataFrames must have the three given columns, and a name may have multiple positions.
    Great-circle distances are compared in whole metres, with ties broken by the smallest name.
    Null, NaN and out-of-range coordinates count as missing. Places with a missing name or position
    are ignored, and both output columns are null for rows with no position or no match.
    """
    point_expr = f"{_point(quoted(latitude), quoted(longitude))} AS _point"

    def get_distinct_positions(df: DataFrame) -> DataFrame:
        points = df.selectExpr(f"{quoted(name)} AS name", point_expr)
        return points.filter("_point IS NOT NULL").distinct()

    # A query excludes at most one name, so only the first two names at a position can match.
    sites = top_k(
        get_distinct_positions(places).filter("name IS NOT NULL"),
        ["name"],
        by=["_point"],
        k=2,
    )
    queries = checkpoint(get_distinct_positions(rows)).rows
    nearest = _find_nearest_sites(
        queries, checkpoint(sites.drop("rank")).rows
    ).selectExpr(
        f"name AS {quoted(name)}",
        "_point",
        f"best.name AS {quoted(f'nearest_{name}')}",
        "best.km AS distance_km",
    )
    rows_with_point = rows.selectExpr("*", point_expr)
    return (
        LookupTable.measure(nearest, name, "_point")
        .attach(rows_with_point)
        .drop("_point")
    )


def _find_nearest_sites(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the ``best`` site for each ``name`` and ``_point`` in ``queries`` that has a match."""
    null_match = _NOTHING_FOUND.format(
        name_type=sites.schema["name"].dataType.simpleString()
    )
    root_cube = _cube_key("_point", _SHIFTS[0])
    pending = queries.selectExpr("*", f"{root_cube} AS cube", f"{null_match} AS best")
    n_open, n_sites = queries.count(), sites.count()
    is_open = "is_divisible AND bound < best"
    level_matches = []
    for parent_shift, child_shift in pairwise(_SHIFTS):
        level = _build_index_level(sites, parent_shift, child_shift)
        if level.broadcastable:
            # Query rows are small but compute-heavy, so Spark would otherwise use too few tasks.
            pending = pending.repartition(
                choose_partition_count(pending, n_open), "name", "_point"
            )
        visited, metrics = checkpoint(
            _descend_level(pending, level), n_open=count_where(is_open)
        )
        level_matches.append(visited.select("name", "_point", "best"))
        if not (n_open := metrics["n_open"]):
            break
        pending = visited.filter(is_open).select("name", "_point", "cube", "best")
        if n_sites > max(_MIN_SITES_TO_PRUNE, 4 * n_open):
            sites = checkpoint(
                _filter_candidate_sites(sites, pending, child_shift)
            ).rows
            n_sites = sites.count()
    return (
        reduce(DataFrame.union, level_matches)
        .groupBy("name", "_point")
        .agg(F.min("best").alias("best"))
    )


def _filter_candidate_sites(
    sites: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Keep only the sites in cubes that a pending query still has to visit."""
    cubes = pending.select("cube").distinct().withColumn("is_wanted", F.lit(True))
    sites_with_cube = sites.selectExpr("*", f"{_cube_key('_point', shift)} AS cube")
    candidates = (
        LookupTable.measure(cubes, "cube").attach(sites_with_cube).filter("is_wanted")
    )
    return candidates.select(*sites.columns)


def _build_index_level(
    sites: DataFrame, parent_shift: int, child_shift: int
) -> LookupTable:
    """Build a lookup from each parent ``cube`` to its child cubes (``parts``).

    A parent has at most a few hundred children, each with a bounding box and two of its sites.
    """
    corner_exprs = (
        f"{struct_of({axis: f'{agg_func}(_point.{axis})' for axis in _AXES})} AS {corner}"
        for agg_func, corner in (("min", "low"), ("max", "high"))
    )
    site_exprs = ("min((name, _point)) AS first", "max((name, _point)) AS last")
    children = sites.groupBy(F.expr(_cube_key("_point", child_shift))).agg(
        *map(F.expr, [*corner_exprs, *site_exprs])
    )
    cubes = children.groupBy(F.expr(f"{_cube_key('low', parent_shift)} AS cube")).agg(
        F.expr("collect_list((low, high, first, last)) AS parts")
    )
    if parent_shift != _SHIFTS[0]:
        cubes = cubes.filter("size(parts) > 1 OR parts[0].low <> parts[0].high")
    level = LookupTable.measure(cubes.withColumn("shift", F.lit(child_shift)), "cube")
    return replace(level, n_lookups=_LARGE_LEVELS)


def _descend_level(pending: DataFrame, level: LookupTable) -> DataFrame:
    """Expand each query's cubes into the children whose lower ``bound`` may improve on ``best``."""
    candidate = "IF(part.first.name <=> name, part.last, part.first)"
    site_deltas = [f"_point.{axis} - {candidate}._point.{axis}" for axis in _AXES]
    box_deltas = [
        f"greatest(part.low.{a} - _point.{a}, _point.{a} - part.high.{a}, 0)"
        for a in _AXES
    ]
    is_eligible = "NOT (part.first.name <=> name AND part.last.name <=> name)"
    best_per_query = "min(best) OVER (PARTITION BY name, _point) AS best"
    # Chord distance shows most children to be farther than a sibling, so they are pruned before
    # ranking and shuffling.
    return (
        level.attach(pending)
        .selectExpr("name", "_point", "best", "shift", "parts", f"{_reach()} AS reach")
        .selectExpr("* EXCEPT (parts)", "explode(parts) AS part")
        .filter(f"{_chord_length(box_deltas)} <= reach AND {is_eligible}")
        .selectExpr(
            "name",
            "_point",
            f"{_cube_key('part.low', 'shift')} AS cube",
            "part.low <> part.high AS is_divisible",
            f"{_rank(box_deltas, 'part.first.name')} AS bound",
            f"least(best, {_rank(site_deltas, f'{candidate}.name')}) AS best",
        )
        .filter("bound <= best")
        .selectExpr("* EXCEPT (best)", best_per_query)
        .filter("bound <= best")
    )


def _reach() -> str:
    """Build SQL for the search radius, as a chord length.

    No site beyond it can beat or tie the closest of ``best`` and the first sites of ``parts``.
    """
    site_distance = _chord_length(
        [f"_point.{axis} - site._point.{axis}" for axis in _AXES]
    )
    min_distance = f"array_min(transform(parts.first, site -> IF(site.name <=> name, NULL, {site_distance})))"
    best_distance = f"best.km * {literal(_UNITS_PER_KM)}"
    return f"least({min_distance}, {best_distance}, double('inf')) + {literal(_TIE_MARGIN)}"


def _chord_length(differences: list[str]) -> str:
    return f"sqrt({' + '.join(f'pow({difference}, 2)' for difference in differences)})"


def _rank(differences: list[str], name: str) -> str:
    """Build SQL for a site's sort key from the per-axis ``differences`` between two points."""
    chord = _chord_length(differences)
    km = f"{literal(2 * EARTH_RADIUS_KM)} * asin(least({chord} / {2 * _RADIUS}, 1D))"
    return struct_of({"metres": f"floor({km} * 1000 + 0.5D)", "name": name, "km": km})


def _point(latitude: str, longitude: str) -> str:
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    unit_vector = (
        f"cos({lat_rad}) * cos({lon_rad})",
        f"cos({lat_rad}) * sin({lon_rad})",
        f"sin({lat_rad})",
    )
    int_coords = (
        f"bigint(rint({value} * {_RADIUS})) + {_RADIUS}" for value in unit_vector
    )
    point = struct_of(dict(zip(_AXES, int_coords, strict=True)))
    return f"IF(abs({latitude}) <= 90 AND abs({longitude}) <= 180, {point}, NULL)"


def _cube_key(point: str, shift: int | str) -> str:
    return struct_of({axis: f"shiftright({point}.{axis}, {shift})" for axis in _AXES})
