"""DuckDB reference SQL for the queries in ``rides``."""

from spokehouse.plans.common_sql import MEAN_HUNDREDTHS, MONTH

TRIPS_PER_MONTH = f"""
SELECT {MONTH} AS month, count(*) AS rides FROM trips GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

RIDER_AGE = "SELECT birth_year, 2018 - birth_year AS age FROM trips"

WEEKEND_RIDE_FLAG = (
    "SELECT coalesce(isodow(starttime) >= 6, false) AS is_weekend, * FROM trips"
)

RIDES_BY_AGE_AND_WEEKEND = f"""
SELECT if(2018 - birth_year BETWEEN 0 AND 99, (2018 - birth_year) // 10 * 10, NULL)::INTEGER
           AS age_band,
       usertype, is_weekend, count(*) AS rides,
       ({MEAN_HUNDREDTHS}::BIGINT * 0.01)::DECIMAL(38, 2) AS avg_duration
FROM ({WEEKEND_RIDE_FLAG}) GROUP BY 1, 2, 3
"""

DEDUPLICATE_TRIPS = "SELECT *, count(*) AS copies FROM trips GROUP BY ALL"

TRIP_QUALITY_REPORT = f"""
SELECT {MONTH} AS month, count(*) AS rides,
       count(*) FILTER ((tripduration > 0) IS NOT TRUE) AS bad_duration,
       count(*) FILTER ((stoptime >= starttime) IS NOT TRUE) AS bad_times,
       count(*) FILTER (start_station_id IS NULL OR end_station_id IS NULL) AS missing_station,
       count(*) FILTER ((abs(start_station_latitude) + abs(start_station_longitude) > 0
                         AND abs(end_station_latitude) + abs(end_station_longitude) > 0
                        ) IS NOT TRUE) AS bad_position,
       count(*) FILTER (birth_year NOT BETWEEN 1919 AND 2018) AS bad_birth_year
FROM trips GROUP BY 1
"""

DAILY_RIDES_WITH_WEATHER = """
WITH weather AS (
    SELECT * FROM city_weather WHERE city_name = 'New York' AND feed = 'history'
    QUALIFY row_number() OVER (
        PARTITION BY weather_date
        ORDER BY issued_date DESC NULLS LAST, temperature DESC NULLS LAST,
                 precipitation DESC NULLS LAST) = 1
)
SELECT starttime::DATE AS ride_date, count(*) AS rides, avg(tripduration) AS avg_duration,
       any_value((temperature - 32) * 5 / 9) AS temperature_c,
       any_value(precipitation * 25.4) AS precipitation_mm
FROM trips LEFT JOIN weather ON weather_date = starttime::DATE
WHERE starttime IS NOT NULL GROUP BY 1
"""
