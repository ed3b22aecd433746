"""DuckDB reference queries for the exactly reproducible jobs in :mod:`tallyfit.plans.learning`."""

from tallyfit.plans.cleaning_sql import parse_signed_coordinate_sql
from tallyfit.plans.inputs_sql import STANDARD_FIT_CTES, snap_to_zero

NEAREST_KNOWN_LOCATION_SQL = f"""
WITH {STANDARD_FIT_CTES},
positions AS (
    SELECT row_id, location, is_test, radians(north) AS north, radians(east) AS east
    FROM split JOIN (
        SELECT row_id, {parse_signed_coordinate_sql("latitude")} AS north,
            {parse_signed_coordinate_sql("longitude")} AS east
        FROM conflict_events
    ) USING (row_id)
    WHERE abs(north) <= 90 AND abs(east) <= 180
),
nearest AS (
    SELECT own.row_id, other.location AS nearest_location,
        2 * 6371 * asin(least(1, sqrt(
            pow(sin((own.north - other.north) / 2), 2)
            + cos(own.north) * cos(other.north) * pow(sin((own.east - other.east) / 2), 2)
        ))) AS km
    FROM positions AS own
    JOIN (SELECT DISTINCT location, north, east FROM positions WHERE NOT is_test) AS other
        ON own.location <> other.location
    WHERE own.is_test
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY round(km * 1000), other.location, km
    ) = 1
),
known AS (
    SELECT location, count(*) AS n, min(location_effect) AS effect
    FROM fit WHERE NOT is_test GROUP BY location
)
SELECT row_id, coalesce(own.n, 0) AS n, {snap_to_zero("fit.pred")} AS pred, nearest_location,
    {snap_to_zero("km")} AS distance_km,
    {snap_to_zero("fit.pred + coalesce(other.effect, 0) * 16 / (coalesce(own.n, 0) + 16)")}
        AS borrowed_pred
FROM fit
LEFT JOIN nearest USING (row_id)
LEFT JOIN known AS own ON own.location = fit.location
LEFT JOIN known AS other ON other.location = nearest_location
WHERE is_test"""
