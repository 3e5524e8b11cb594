"""DuckDB reference SQL for the queries in ``providers``, using brute-force pairwise distances."""


def _valid_coordinates_sql(latitude: str, longitude: str) -> str:
    return (
        f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
        f" AND NOT ({latitude} = 0 AND {longitude} = 0)"
    )


_HAVERSINE_METRES = """2 * 6371000 * asin(least(1, sqrt(greatest(0,
    pow(sin(radians(lat - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)))))"""

PLACES_IN_CITY = "SELECT * FROM places WHERE lower(city) = 'new york'"

CITY_WEATHER_LOOKUP = "SELECT * FROM city_weather WHERE city_name = 'New York'"

NEAREST_STATION_TO_PLACES = f"""
WITH shops AS ({PLACES_IN_CITY}), docks(station_id, lat, lon) AS (
    SELECT DISTINCT start_station_id, start_station_latitude, start_station_longitude FROM trips
), nearest AS (
    SELECT place_id, station_id, {_HAVERSINE_METRES} AS distance_m
    FROM shops JOIN docks ON {_valid_coordinates_sql("latitude", "longitude")} AND {_valid_coordinates_sql("lat", "lon")}
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_m, station_id) = 1
)
SELECT place_id, station_id, distance_m FROM shops LEFT JOIN nearest USING (place_id)
"""

ARRIVALS_NEAR_PLACES = f"""
WITH docks(station_id, lat, lon, rides) AS (
    SELECT end_station_id, end_station_latitude, end_station_longitude, count(*)
    FROM trips GROUP BY ALL
)
SELECT place_id, coalesce(sum(rides), 0)::BIGINT AS arrivals, count(DISTINCT station_id) AS stations
FROM places LEFT JOIN docks
  ON {_valid_coordinates_sql("latitude", "longitude")} AND {_valid_coordinates_sql("lat", "lon")} AND {_HAVERSINE_METRES} <= 250
GROUP BY place_id
"""
