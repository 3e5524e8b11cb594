"""DuckDB reference SQL for the queries in ``changes``."""

from spokehouse.plans.common_sql import MONTH, snapshot_sql

PENDING_CHANGES = "SELECT * FROM trip_changes WHERE commit_seq > 22"

PENDING_CHANGE_KINDS = f"""
SELECT metadata_action, metadata_isupdate, count(*) AS changes,
       count(DISTINCT row_id) AS rows_touched,
       min(changed_at) AS oldest_change, max(changed_at) AS newest_change
FROM ({PENDING_CHANGES}) GROUP BY 1, 2
"""

RECONCILE_APPENDED_FACTS = f"""
WITH appended AS (
    SELECT {MONTH} AS month, count(*) AS rides, sum(tripduration) AS duration
    FROM trip_changes GROUP BY 1
), actual AS (
    SELECT {MONTH} AS month, count(*) AS rides, sum(tripduration) AS duration
    FROM {snapshot_sql("infinity")} GROUP BY 1
)
SELECT appended.month,
       appended.rides AS fact_rides, coalesce(appended.duration, 0)::BIGINT AS fact_duration,
       coalesce(actual.rides, 0) AS table_rides,
       coalesce(actual.duration, 0)::BIGINT AS table_duration,
       fact_rides = table_rides AND fact_duration = table_duration AS in_balance
FROM appended LEFT JOIN actual ON appended.month IS NOT DISTINCT FROM actual.month
"""
