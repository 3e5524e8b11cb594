"""DuckDB reference SQL for the queries in ``history``."""

from spokehouse.plans.common_sql import TRIP_COLUMNS, snapshot_sql
from spokehouse.schemas import TRIPS

_CURRENT_SNAPSHOT = snapshot_sql("2018-08-01 12:00:00")
_SNAPSHOT_TEN_MINUTES_AGO = snapshot_sql("2018-08-01 11:50:00")

TRIPS_AS_OF_TIMESTAMP = (
    f"SELECT row_id, {TRIP_COLUMNS} FROM {snapshot_sql('2018-06-20 14:30:00')}"
)

STATION_NAMES_AS_OF_OFFSET = f"""
SELECT start_station_id, start_station_name,
       count(*) FILTER (NOT is_now) AS rides_then, count(*) FILTER (is_now) AS rides_now
FROM (SELECT *, false AS is_now FROM {_SNAPSHOT_TEN_MINUTES_AGO} UNION ALL SELECT *, true FROM {_CURRENT_SNAPSHOT})
GROUP BY 1, 2
"""

REPAIR_NAME_FROM_HISTORY = f"""
WITH past_names AS (
    SELECT DISTINCT start_station_name AS name FROM {_SNAPSHOT_TEN_MINUTES_AGO} WHERE start_station_id = 2006
), repaired AS (
    SELECT * REPLACE (
        CASE WHEN start_station_id = 2006 AND (SELECT count(*) FROM past_names) <= 1
             THEN (SELECT min(name) FROM past_names) ELSE start_station_name END
        AS start_station_name)
    FROM {_CURRENT_SNAPSHOT}
)
SELECT row_id, {TRIP_COLUMNS} FROM repaired
"""

RESTORE_BY_CLONE_SWAP = (
    f"SELECT row_id, {TRIP_COLUMNS} FROM {_SNAPSHOT_TEN_MINUTES_AGO}"
)

_RESTORED_COLUMNS = ", ".join(
    f"if(d.row_id IS NULL OR rewritten.{name}, kept.{name}, d.{name}) AS {name}"
    for name in TRIPS.names
)
_COLUMN_CHANGED_FLAGS = ", ".join(
    f"count(DISTINCT [{name}]) > 1 AS {name}" for name in TRIPS.names
)

UNDO_MISTAKEN_COMMIT = f"""
SELECT kept.row_id, {_RESTORED_COLUMNS} FROM {snapshot_sql("infinity")} AS kept
LEFT JOIN (SELECT * FROM trip_changes
           WHERE commit_seq = 30 AND metadata_isupdate AND metadata_action = 'DELETE') AS d
    ON d.row_id = kept.row_id
LEFT JOIN (SELECT row_id, {_COLUMN_CHANGED_FLAGS} FROM trip_changes
           WHERE commit_seq >= 30 AND metadata_action = 'INSERT' GROUP BY row_id) AS rewritten
    ON rewritten.row_id = kept.row_id
"""

RELOADED_COMMITS = f"""
SELECT commit_seq, first_sent_in, count(*) AS rows_repeated
FROM (SELECT commit_seq, min(commit_seq) OVER (PARTITION BY {TRIP_COLUMNS}) AS first_sent_in
      FROM trip_changes WHERE metadata_action = 'INSERT' AND NOT metadata_isupdate)
WHERE commit_seq <> first_sent_in GROUP BY 1, 2
"""

NET_CHANGES_SINCE = f"""
WITH old_state AS (SELECT row_id, {TRIP_COLUMNS} FROM {snapshot_sql("2018-06-01")}),
     new_state AS (SELECT row_id, {TRIP_COLUMNS} FROM {_CURRENT_SNAPSHOT})
SELECT row_id,
       if(row_id IN (SELECT row_id FROM old_state), 'UPDATED', 'INSERTED') AS change_kind,
       {TRIP_COLUMNS}
FROM (SELECT * FROM new_state EXCEPT SELECT * FROM old_state)
UNION ALL
SELECT row_id, 'DELETED', {TRIP_COLUMNS} FROM old_state ANTI JOIN new_state USING (row_id)
"""

ROW_VERSION_HISTORY = f"""
WITH versions AS (
    SELECT *, (SELECT min(changed_at) FROM trip_changes AS later
               WHERE later.row_id = change.row_id AND later.commit_seq > change.commit_seq
              ) AS valid_to
    FROM trip_changes AS change WHERE metadata_action = 'INSERT'
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY commit_seq))::INTEGER AS version_no,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current, {TRIP_COLUMNS}
FROM versions
"""

_COMPARISONS = ", ".join(
    f"{{'column_name': '{name}', 'differs': d.{name} IS DISTINCT FROM i.{name},"
    f" 'is_null': i.{name} IS NULL}}"
    for name in TRIPS.names
)

CHANGED_COLUMNS_AUDIT = f"""
WITH compared AS (
    SELECT commit_seq, unnest([{_COMPARISONS}], recursive := true)
    FROM trip_changes AS d JOIN trip_changes AS i USING (row_id, commit_seq)
    WHERE d.metadata_action = 'DELETE' AND d.metadata_isupdate
      AND i.metadata_action = 'INSERT' AND i.metadata_isupdate
)
SELECT commit_seq, column_name, count(*) FILTER (differs) AS rows_changed,
       count(*) FILTER (differs AND is_null) AS rows_nulled, count(*) AS rows_updated
FROM compared GROUP BY 1, 2 HAVING rows_changed > 0
"""

COMPACT_CHANGE_HISTORY = """
SELECT * FROM trip_changes AS change
WHERE commit_seq > 23
   OR metadata_action = 'INSERT' AND NOT EXISTS (
          SELECT 1 FROM trip_changes AS later
          WHERE later.row_id = change.row_id
            AND later.commit_seq > change.commit_seq AND later.commit_seq <= 23)
"""
