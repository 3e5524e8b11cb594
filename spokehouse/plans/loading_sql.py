"""DuckDB SQL for the results of the queries in ``loading``."""

from spokehouse.plans.common_sql import FACT_COLUMNS, TRIP_COLUMNS
from spokehouse.schemas import TRIPS

# For each column type: its name in DuckDB, and how a value must be spelled.
_TYPES = {
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "double": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?[0-2]?\d\d?)?"),
    "timestamp_ntz": (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?",
    ),
    "string": ("VARCHAR", "(?s).*"),
}
_FIELDS = [
    (n, field.name, *_TYPES[field.dataType.simpleString()])
    for n, field in enumerate(TRIPS, 1)
]
_TYPED_COLUMNS = ", ".join(
    f"CASE WHEN regexp_full_match(fields[{n}], '{form}') THEN try_cast(fields[{n}] AS {kind}) END"
    f" AS {name}"
    for n, name, kind, form in _FIELDS
)
_FIRST_INVALID_COLUMN = " ".join(
    f"WHEN fields[{n}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for n, name, _, _ in _FIELDS
)
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'

_VALIDATED_LINES_CTE = f"""
WITH split AS (
    SELECT file_name, line_no, line_text,
           regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN}){{16}}') AS splits,
           [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)] AS fields
    FROM trip_file_lines WHERE line_text <> ''
), typed AS (
    SELECT *, {_TYPED_COLUMNS} FROM split
), checked AS (
    SELECT *, CASE WHEN NOT splits THEN NULL {_FIRST_INVALID_COLUMN} END AS bad_column,
           NOT splits OR bad_column IS NOT NULL AS is_bad
    FROM typed
), files AS (
    SELECT file_name, min(arrived_at) AS arrived_at, count(is_bad) AS rows_parsed,
           count(*) FILTER (is_bad) AS errors_seen
    FROM trip_file_lines LEFT JOIN checked USING (file_name, line_no) GROUP BY file_name
), loaded AS (
    SELECT file_name, {TRIP_COLUMNS} FROM checked JOIN files USING (file_name) WHERE errors_seen = 0
)"""

LIST_STAGED_FILES = """
SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes
FROM trip_file_lines GROUP BY file_name
"""

LOAD_FILE_REPORT = f"""{_VALIDATED_LINES_CTE}
SELECT file_name, if(errors_seen = 0, 'LOADED', 'LOAD_FAILED') AS status, rows_parsed,
       if(errors_seen = 0, rows_parsed, 0) AS rows_loaded, errors_seen
FROM files
"""

CSV_REJECTED_LINES = f"""{_VALIDATED_LINES_CTE}
SELECT file_name, line_no, line_text, if(splits, 'BAD_VALUE', 'FIELD_COUNT') AS reason, bad_column
FROM checked WHERE is_bad
"""

RESENT_FILE_LINES = """
SELECT file_name, first_sent_in, count(*) AS rows_repeated
FROM (SELECT file_name, first(file_name) OVER (PARTITION BY line_text
                                               ORDER BY arrived_at, file_name) AS first_sent_in
      FROM trip_file_lines WHERE line_text <> '')
WHERE file_name <> first_sent_in GROUP BY 1, 2
"""

LOAD_TRIPS_FROM_CSV = f"{_VALIDATED_LINES_CTE} SELECT {TRIP_COLUMNS} FROM loaded"

LOAD_RESUME_NEW_FILES = f"""{_VALIDATED_LINES_CTE},
arrivals AS (SELECT *, if(arrived_at < TIMESTAMP '2018-06-01', 1, 2) AS first_run FROM files),
runs AS (SELECT *, unnest(range(first_run, 4))::INTEGER AS run_no FROM arrivals)
SELECT run_no, file_name,
       CASE WHEN errors_seen > 0 THEN 'LOAD_FAILED'
            WHEN run_no = first_run THEN 'LOADED' ELSE 'ALREADY_LOADED' END AS status,
       if(status = 'LOADED', rows_parsed, 0) AS rows_added
FROM runs
"""

FILES_TO_MONTHLY_FACTS = f"""{_VALIDATED_LINES_CTE}, facts AS (SELECT {FACT_COLUMNS} FROM loaded GROUP BY 1)
SELECT *, max(month) OVER () AS max_loaded_month FROM facts
"""

STREAM_CSV_AUTOLOAD = f"""{_VALIDATED_LINES_CTE}
SELECT file_name, count(*) AS rows_loaded, sum(tripduration)::BIGINT AS total_duration,
       min(starttime) AS first_start, max(starttime) AS last_start
FROM loaded GROUP BY file_name
"""

STREAM_LOAD_AND_TASK_CHAIN = f"""
SELECT * EXCLUDE (avg_duration), (sum(number_of_rides) OVER ())::BIGINT AS rows_consumed
FROM ({FILES_TO_MONTHLY_FACTS})
"""
