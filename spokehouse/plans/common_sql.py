"""DuckDB SQL fragments shared by the reference queries."""

from spokehouse.schemas import TRIPS

TRIP_COLUMNS = ", ".join(TRIPS.names)

MONTH = "date_trunc('month', starttime)::TIMESTAMP"
DAY = "date_trunc('day', starttime)::TIMESTAMP"


def mean_hundredths_sql(total: str, count: str) -> str:
    """Build SQL for a mean in hundredths, rounded half away from zero using integer arithmetic."""
    return f"(sign({total}) * ((abs({total}) * 200 + {count}) // (2 * nullif({count}, 0))))"


MEAN_HUNDREDTHS = mean_hundredths_sql("sum(tripduration)", "count(tripduration)")

FACT_COLUMNS = f"""
    {MONTH} AS month,
    count(*) AS number_of_rides,
    sum(tripduration)::BIGINT AS total_duration,
    (sign({MEAN_HUNDREDTHS}) * ((abs({MEAN_HUNDREDTHS}) + 50) // 100))::BIGINT AS avg_duration
"""


def snapshot_sql(as_of: str) -> str:
    """Build SQL for the ride table snapshot at ``as_of``: all INSERTs not superseded by then."""
    return f"""(
        SELECT * FROM trip_changes AS change
        WHERE metadata_action = 'INSERT' AND changed_at <= TIMESTAMP '{as_of}'
          AND NOT EXISTS (
              SELECT 1 FROM trip_changes AS later
              WHERE later.row_id = change.row_id AND later.commit_seq > change.commit_seq
                AND later.changed_at <= TIMESTAMP '{as_of}')
    )"""
