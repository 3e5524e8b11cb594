"""DuckDB SQL that reproduces the final output tables of the jobs in ``streams``."""

from spokehouse.plans.common_sql import (
    FACT_COLUMNS,
    MONTH,
    TRIP_COLUMNS,
    mean_hundredths_sql,
    snapshot_sql,
)
from spokehouse.plans.documents_sql import records, rounded_integer_sql

APPEND_FACTS_PER_COMMIT = (
    f"SELECT commit_seq, {FACT_COLUMNS} FROM trip_changes GROUP BY 1, 2"
)

STREAM_MERGE_MONTHLY_FACTS = f"""
WITH totals AS (
    SELECT {MONTH} AS month, sum(effect) AS rides, sum(effect * tripduration) AS duration,
           sum(effect) FILTER (tripduration IS NOT NULL) AS timed
    FROM (SELECT *, if(metadata_action = 'INSERT', 1, -1) AS effect FROM trip_changes) GROUP BY 1
)
SELECT month, rides::BIGINT AS number_of_rides,
       if(timed <> 0, duration, NULL)::BIGINT AS total_duration,
       ({mean_hundredths_sql("duration * sign(timed)", "abs(timed)")}::BIGINT * 0.01)::DECIMAL(38, 2)
           AS avg_duration
FROM totals WHERE rides <> 0
"""

STREAM_MERGE_CURRENT_TRIPS = (
    f"SELECT row_id, commit_seq, {TRIP_COLUMNS} FROM {snapshot_sql('infinity')}"
)

STREAM_PEOPLE_UPSERT = f"""
SELECT id, received_at, raw_json ->> 'email' AS email, raw_json ->> 'city' AS city,
       raw_json ->> 'street' AS street, raw_json ->> 'phone' AS phone_number
FROM (SELECT *, {rounded_integer_sql("raw_json ->> 'id'")} AS id FROM {records("people_json")})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, raw_json DESC) = 1
"""

STREAM_STATION_HOURLY_FLOW = """
SELECT station_id, date_trunc('hour', seen_at) AS hour_start,
       count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
       arrivals - departures AS net_flow
FROM (SELECT start_station_id AS station_id, starttime AS seen_at, true AS leaves FROM trips
      UNION ALL SELECT end_station_id, stoptime, false FROM trips)
WHERE station_id IS NOT NULL AND seen_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_CREDIT_QUOTA_ALERTS = """
WITH totals AS (
    SELECT warehouse_name, date_trunc('month', start_time)::TIMESTAMP AS month, start_time,
           sum(credits_used) OVER (PARTITION BY warehouse_name, month ORDER BY start_time) AS total
    FROM metering_history WHERE warehouse_name IS NOT NULL AND credits_used IS NOT NULL
)
SELECT warehouse_name, month, quota, min(start_time) AS reached_at,
       arg_min(total, start_time)::DECIMAL(38, 9) AS credits_then
FROM (SELECT *, unnest([1, 10, 100, 1000]) AS quota FROM totals)
WHERE total >= quota GROUP BY 1, 2, 3
"""
