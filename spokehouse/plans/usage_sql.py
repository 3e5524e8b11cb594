"""DuckDB SQL equivalents of the queries in ``usage``."""

_IN_PERIOD = (
    "start_time >= TIMESTAMP '2018-06-01' AND start_time < TIMESTAMP '2018-07-01'"
)

_EXECUTED_QUERIES_CTE = """ran AS (
    SELECT *, start_time + to_milliseconds(execution_time) AS end_time
    FROM query_history WHERE warehouse_name IS NOT NULL AND execution_time > 0
)"""

USAGE_DASHBOARD_TOTALS = f"""
SELECT (SELECT sum(credits_used) FROM metering_history WHERE {_IN_PERIOD}) AS credits_used,
       (SELECT count(*) FROM query_history WHERE {_IN_PERIOD}) AS number_of_jobs,
       (SELECT avg(storage_bytes + stage_bytes + failsafe_bytes) / 1024 ** 3
        FROM storage_usage WHERE usage_date = DATE '2018-07-31') AS billable_gib
"""

CREDITS_OVER_TIME = f"""
SELECT start_time::DATE AS usage_date, warehouse_name, sum(credits_used) AS total_credits_used
FROM metering_history WHERE {_IN_PERIOD} GROUP BY ALL ORDER BY warehouse_name NULLS LAST, usage_date
"""

CREDITS_BY_WAREHOUSE = f"""
SELECT warehouse_name, sum(credits_used_cloud_services) AS credits_used_cloud_services,
       sum(credits_used_compute) AS credits_used_compute, sum(credits_used) AS credits_used
FROM metering_history WHERE {_IN_PERIOD}
GROUP BY ALL ORDER BY 2 DESC NULLS LAST, warehouse_name NULLS LAST LIMIT 10
"""

QUERY_CREDIT_ATTRIBUTION = f"""
WITH {_EXECUTED_QUERIES_CTE}, metered AS (
    SELECT warehouse_name, date_trunc('hour', start_time) AS opens,
           opens + INTERVAL 1 HOUR AS closes, sum(credits_used)::DOUBLE AS credits
    FROM metering_history WHERE warehouse_name IS NOT NULL AND credits_used IS NOT NULL
    GROUP BY 1, 2
), shares AS (
    SELECT metered.warehouse_name, query_type, query_id IS NULL AS is_idle, credits,
           epoch_us(least(end_time, closes)) - epoch_us(greatest(start_time, opens)) AS micros,
           sum(micros) OVER (PARTITION BY metered.warehouse_name, opens) AS all_micros
    FROM metered LEFT JOIN ran
      ON ran.warehouse_name = metered.warehouse_name AND start_time < closes AND end_time > opens
)
SELECT warehouse_name, query_type, is_idle, sum(credits * micros / all_micros) AS credits
FROM shares GROUP BY 1, 2, 3
"""

TIME_BY_QUERY_TYPE = f"""
SELECT query_type, warehouse_size, avg(execution_time) / 1000 AS average_execution_time
FROM query_history WHERE {_IN_PERIOD} GROUP BY ALL ORDER BY average_execution_time DESC NULLS LAST
"""

SLOWEST_QUERIES = """
SELECT query_id, query_text, execution_time / 60000 AS exec_time FROM query_history
WHERE execution_status = 'SUCCESS' ORDER BY execution_time DESC NULLS LAST, query_id LIMIT 25
"""

TASK_QUERY_LOOKUP = """
SELECT query_id, task_name, warehouse_name, warehouse_size, execution_status, start_time,
       execution_time
FROM query_history WHERE task_name IN ('T_RIDES_AGG', 'T_RIDES_LOG')
"""

REPEATED_QUERY_TIME = """
SELECT query_text, count(*) AS runs, sum(execution_time) / 60000 AS total_minutes,
       min(start_time) AS first_run, max(start_time) AS last_run
FROM query_history WHERE execution_status = 'SUCCESS' AND query_text IS NOT NULL
GROUP BY 1 HAVING runs >= 2
"""


def _running_periods_sql(idle_seconds: int) -> str:
    return f"""
    WITH {_EXECUTED_QUERIES_CTE}, marked AS (
        SELECT *, start_time - INTERVAL {idle_seconds} SECOND > max(end_time) OVER (
                      PARTITION BY warehouse_name ORDER BY start_time
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
        FROM ran
    ), numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY warehouse_name ORDER BY start_time) nth
        FROM marked
    )
    SELECT warehouse_name, min(start_time) AS period_start, max(end_time) AS period_end,
           count(*) AS statements, sum(execution_time)::BIGINT AS execution_ms
    FROM numbered GROUP BY warehouse_name, nth
    """


WAREHOUSE_RUNNING_PERIODS = _running_periods_sql(60)

AUTO_SUSPEND_COMPARISON = " UNION ALL ".join(f"""
    SELECT warehouse_name, {seconds} AS auto_suspend_s, count(*) AS resumes,
           sum(epoch_us(period_end) - epoch_us(period_start)) / 1e6 + count(*) * {seconds}
               AS awake_seconds
    FROM ({_running_periods_sql(seconds)}) GROUP BY 1
    """ for seconds in (60, 180, 360))

WAREHOUSE_PEAK_CONCURRENCY = f"""
WITH {_EXECUTED_QUERIES_CTE}, counted AS (
    SELECT one.warehouse_name, one.start_time, count(*) AS running
    FROM ran AS one JOIN ran AS other
      ON other.warehouse_name = one.warehouse_name
     AND other.start_time <= one.start_time AND one.start_time < other.end_time
    GROUP BY one.query_id, one.warehouse_name, one.start_time
)
SELECT warehouse_name, start_time::DATE AS usage_date, max(running) AS peak_running,
       first(start_time ORDER BY running DESC, start_time) AS peak_at
FROM counted GROUP BY 1, 2
"""
