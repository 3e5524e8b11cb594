"""DuckDB SQL equivalents of the queries in ``stations``."""

STATION_TOP_DESTINATIONS = """
SELECT end_station_id, end_station_name, count(*) AS rides
FROM trips WHERE start_station_id = 3171 GROUP BY ALL ORDER BY rides DESC
"""

STATION_NAME_SEARCH = """
SELECT DISTINCT start_station_name, start_station_latitude, start_station_longitude
FROM trips WHERE contains(lower(start_station_name), 'lexington ave')
"""

STATION_DIRECTORY = """
WITH sightings(station_id, leaves, seen_at, name, lat, lon) AS (
    SELECT start_station_id, true, starttime, start_station_name,
           start_station_latitude, start_station_longitude FROM trips
    UNION ALL
    SELECT end_station_id, false, stoptime, end_station_name,
           end_station_latitude, end_station_longitude FROM trips
)
SELECT station_id,
       first(name ORDER BY seen_at DESC NULLS LAST, name) FILTER (name IS NOT NULL) AS station_name,
       first(lat ORDER BY seen_at DESC NULLS LAST, lat, lon) FILTER (abs(lat) + abs(lon) > 0)
           AS latitude,
       first(lon ORDER BY seen_at DESC NULLS LAST, lat, lon) FILTER (abs(lat) + abs(lon) > 0)
           AS longitude,
       count(DISTINCT name) AS name_count,
       count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
FROM sightings WHERE station_id IS NOT NULL GROUP BY 1
"""

STATION_STOCK_NEEDS = """
SELECT station_id, flow_date, greatest(0, max(-level))::BIGINT AS bikes_needed,
       greatest(0, max(level))::BIGINT AS docks_needed, sum(net_flow)::BIGINT AS net_flow
FROM (SELECT *, moment::DATE AS flow_date,
             sum(net_flow) OVER (PARTITION BY station_id, flow_date ORDER BY moment) AS level
      FROM (SELECT start_station_id AS station_id, starttime AS moment, -1 AS net_flow FROM trips
            UNION ALL SELECT end_station_id, stoptime, 1 FROM trips)
      WHERE station_id IS NOT NULL AND moment IS NOT NULL)
GROUP BY 1, 2
"""

BIKE_RELOCATIONS = """
WITH rides AS (
    SELECT DISTINCT bikeid, starttime, start_station_id, end_station_id
    FROM trips WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
), steps AS (
    SELECT bikeid, start_station_id AS to_station_id,
           lag(end_station_id) OVER (
               PARTITION BY bikeid
               ORDER BY starttime, start_station_id NULLS LAST, end_station_id NULLS LAST
           ) AS from_station_id
    FROM rides
)
SELECT from_station_id, to_station_id, count(*) AS moves, count(DISTINCT bikeid) AS bikes
FROM steps WHERE from_station_id <> to_station_id GROUP BY 1, 2
"""

TOP_DESTINATIONS_PER_STATION = """
SELECT start_station_id,
       (row_number() OVER (PARTITION BY start_station_id ORDER BY rides DESC, end_station_id)
       )::INTEGER AS position,
       end_station_id, rides, rides / sum(rides) OVER (PARTITION BY start_station_id) AS share
FROM (SELECT start_station_id, end_station_id, count(*) AS rides FROM trips
      WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2)
QUALIFY position <= 5
"""

STATION_SERVICE_AREAS = """
WITH RECURSIVE links(station_id, neighbour) AS (
    SELECT start_station_id, end_station_id FROM trips
    UNION SELECT end_station_id, start_station_id FROM trips
), reached(station_id, other) AS (
    SELECT DISTINCT station_id, station_id FROM links WHERE station_id IS NOT NULL
    UNION
    SELECT reached.station_id, neighbour FROM reached JOIN links ON links.station_id = other
    WHERE neighbour IS NOT NULL
)
SELECT station_id, min(other) AS area_id, count(*) AS area_stations FROM reached GROUP BY 1
"""
