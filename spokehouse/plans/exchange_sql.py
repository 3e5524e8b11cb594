"""DuckDB reference SQL for the queries in ``exchange``."""

RELOAD_TRIPS_PARQUET = """
SELECT * FROM trips WHERE starttime BETWEEN TIMESTAMP '2018-05-01' AND TIMESTAMP '2018-05-30'
"""

EXPORT_TRIPS_PARQUET = f"""
SELECT starttime::DATE AS ride_date, count(*) AS rides, sum(tripduration)::BIGINT AS total_duration
FROM ({RELOAD_TRIPS_PARQUET}) GROUP BY 1
"""

INFER_EXPORT_SCHEMA = """
SELECT upper(name) AS column_name,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                 ELSE lower(type) END AS data_type,
       true AS nullable, cid::INTEGER AS ordinal
FROM pragma_table_info('trips')
"""
