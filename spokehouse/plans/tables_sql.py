"""DuckDB SQL equivalents of the queries in ``tables``."""

from spokehouse.plans.common_sql import FACT_COLUMNS

CLEAR_IMPLAUSIBLE_BIRTH_YEARS = """
SELECT * REPLACE (if(birth_year BETWEEN 1919 AND 2018, birth_year, NULL) AS birth_year) FROM trips
"""

YEARLY_RIDES_FROM_REBUILT_FACTS = f"""
SELECT year(month)::INTEGER AS year, sum(number_of_rides)::BIGINT AS number_of_rides,
       sum(total_duration)::BIGINT AS total_duration, max(avg_duration) AS highest_monthly_mean
FROM (SELECT {FACT_COLUMNS} FROM trips GROUP BY 1) GROUP BY 1
"""
