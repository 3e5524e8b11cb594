"""DuckDB reference SQL for the queries in ``documents``."""

from spokehouse.plans.common_sql import DAY, MONTH


def records(table: str) -> str:
    """Build a subquery for rows whose ``raw_json`` is a JSON object with no duplicate key paths."""
    return f"""(
        WITH objects AS MATERIALIZED (
            SELECT * FROM {table}
            WHERE CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' END
        )
        SELECT * FROM objects
        WHERE (SELECT count(*) = count(DISTINCT fullkey) FROM json_tree(objects.raw_json))
    )"""


def rounded_integer_sql(expr: str) -> str:
    """Build SQL to cast numeric text to BIGINT, rounding half away from zero; null if invalid."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?[0-2]?\d\d?)?')
             THEN try_cast(round(try_cast({expr} AS DECIMAL(38, 15))) AS BIGINT) END"""


PEOPLE_TYPED_VIEW = f"""
SELECT {rounded_integer_sql("raw_json ->> 'id'")} AS id,
       raw_json ->> 'email' AS email, raw_json ->> 'first_name' AS first_name,
       raw_json ->> 'ip_address' AS ip_address, raw_json ->> 'language' AS language,
       raw_json ->> 'city' AS city, raw_json ->> 'street' AS street,
       {rounded_integer_sql("raw_json ->> 'street_number'")} AS street_number,
       raw_json ->> 'phone' AS phone_number
FROM {records("people_json")}
"""

JSON_KEY_PROFILE = f"""
WITH people AS {records("people_json")}
SELECT member.key AS key_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS records, count(*) / (SELECT count(*) FROM people) AS share
FROM people, json_each(people.raw_json) AS member GROUP BY 1, 2
"""

FLATTEN_WEEK_PER_TRIP_DOCUMENTS = f"""
WITH documents AS (
    SELECT {DAY} AS start_time, start_station_name AS start_station,
           list(struct_pack(duration := tripduration, end_station := end_station_name,
                            membership_type, user_type := usertype,
                            user_birth_year := birth_year::VARCHAR))
               OVER (PARTITION BY start_station_name, starttime::DATE) AS elements
    FROM trips WHERE starttime::DATE BETWEEN DATE '2018-06-01' AND DATE '2018-06-07'
)
SELECT *, count(*) AS copies
FROM (SELECT start_time, start_station, unnest(elements, recursive := true) FROM documents)
GROUP BY ALL
"""

NEST_AND_FLATTEN_TRIPS = f"""
SELECT {DAY} AS start_time, start_station_name AS start_station, tripduration AS duration,
       end_station_name AS end_station, membership_type, usertype AS user_type,
       birth_year::VARCHAR AS user_birth_year
FROM trips WHERE starttime IS NOT NULL
"""

FLATTEN_STATION_DOCUMENTS = rf"""
WITH elements AS (
    SELECT raw_json ->> 'day' AS day, raw_json ->> 'stationName' AS station,
           unnest(json_extract(raw_json, '$.trips[*]')) AS trip
    FROM {records("station_day_json")}
)
SELECT CASE WHEN regexp_full_match(day, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
            THEN try_cast(day AS TIMESTAMP) END AS start_time,
       station AS start_station, {rounded_integer_sql("trip ->> 'duration'")} AS duration,
       trip ->> 'endStation' AS end_station, trip ->> 'membershipType' AS membership_type,
       trip ->> '$.userDetails.userType' AS user_type,
       trip ->> '$.userDetails.userbirthYear' AS user_birth_year
FROM elements
"""

MONTHLY_RIDES_WITH_ARCHIVE = f"""
SELECT {MONTH} AS month, user_type,
       count(*) FILTER (NOT archived) AS table_rides, count(*) FILTER (archived) AS archive_rides
FROM (SELECT starttime, usertype AS user_type, false AS archived FROM trips
      UNION ALL SELECT start_time, user_type, true FROM ({FLATTEN_STATION_DOCUMENTS}))
GROUP BY 1, 2
"""
