"""DuckDB reference SQL for the queries in ``governance``."""

from spokehouse.schemas import BIGINT, TRIPS

MASK_TRIPS_BY_ROLE = """
SELECT 'ANALYST' AS viewer_role, * FROM trips
UNION ALL SELECT 'DEVELOPER', * REPLACE (0 AS birth_year, 0 AS gender) FROM trips
"""

_MASKED_IF_TAGGED = ", ".join(
    f"if('{field.name}' IN (SELECT name FROM tagged), 0, {field.name}) AS {field.name}"
    for field in TRIPS
    if field.dataType == BIGINT
)

MASK_TRIPS_BY_TAG = f"""
WITH tagged AS (
    SELECT lower(tagged_column) AS name FROM column_tags
    WHERE object_name = 'RIDES.PUBLIC.TRIPS' AND tag_name = 'security_level'
)
SELECT * REPLACE ({_MASKED_IF_TAGGED}) FROM trips
"""

MASKED_RIDER_REPORT = f"""
SELECT viewer_role, birth_year, gender, count(*) AS rides, avg(tripduration) AS avg_duration
FROM ({MASK_TRIPS_BY_ROLE}) WHERE birth_year < 1990 GROUP BY 1, 2, 3
"""

STORED_MASK_BINDINGS = """
SELECT stage, viewer_role,
       if(viewer_role = 'DEVELOPER' AND stage IN ('policy_set', 'tag_set', 'tag_unset'),
          0, birth_year) AS birth_year,
       if(viewer_role = 'DEVELOPER' AND stage IN ('policy_set', 'tag_set'), 0, gender) AS gender,
       count(*) AS rides
FROM (SELECT *, unnest(['policy_set', 'policy_unset', 'tag_bound', 'tag_set', 'tag_unset']) AS stage
      FROM (SELECT *, unnest(['ANALYST', 'DEVELOPER']) AS viewer_role FROM trips))
GROUP BY 1, 2, 3, 4
"""

ROLE_INHERITANCE = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT grantee_name, object_name FROM access_grants
    WHERE grantee_type = 'ROLE' AND object_type = 'ROLE'
), chains(role_name, inherited_role, depth) USING KEY (role_name, inherited_role) AS (
    SELECT grantee_name, object_name, 1 FROM edges
    UNION ALL
    SELECT DISTINCT chains.role_name, edges.object_name, chains.depth + 1
    FROM chains JOIN edges ON edges.grantee_name = chains.inherited_role
    ANTI JOIN recurring.chains AS known
        ON known.role_name = chains.role_name AND known.inherited_role = edges.object_name
)
SELECT * FROM chains WHERE role_name <> inherited_role
"""

ROLE_LOOPS = f"""
WITH inherited AS ({ROLE_INHERITANCE})
SELECT there.role_name, least(there.role_name, min(back.role_name)) AS loop_name,
       count(*) + 1 AS loop_roles
FROM inherited AS there JOIN inherited AS back
  ON back.role_name = there.inherited_role AND back.inherited_role = there.role_name
GROUP BY 1
"""

_EFFECTIVE_PRIVILEGES_CTE = """
WITH RECURSIVE reached AS (
    SELECT grantee_type, grantee_name, privilege_name, object_type, object_name, true AS is_direct
    FROM access_grants
    UNION
    SELECT reached.grantee_type, reached.grantee_name,
           given.privilege_name, given.object_type, given.object_name, false
    FROM reached JOIN access_grants AS given
      ON reached.object_type = 'ROLE' AND given.grantee_type = 'ROLE'
     AND given.grantee_name = reached.object_name
), held AS (
    SELECT * EXCLUDE (is_direct), bool_or(is_direct) AS is_direct
    FROM reached WHERE object_type <> 'ROLE' GROUP BY ALL
)"""


def _has_privilege_sql(privilege: str, object_type: str, object_name_expr: str) -> str:
    """Build a SQL predicate checking that the grantee of ``own`` has a privilege on an object."""
    return f"""EXISTS (
        SELECT 1 FROM held
        WHERE held.grantee_type = own.grantee_type AND held.grantee_name = own.grantee_name
          AND held.privilege_name IN ('{privilege}', 'ALL')
          AND held.object_type = '{object_type}' AND held.object_name = {object_name_expr})"""


_DATABASE = "split_part(own.object_name, '.', 1)"
_SCHEMA = f"{_DATABASE} || '.' || split_part(own.object_name, '.', 2)"

_READABLE_TABLES_CTE = f"""{_EFFECTIVE_PRIVILEGES_CTE}, readable AS (
    SELECT DISTINCT grantee_type, grantee_name, object_name FROM held AS own
    WHERE object_type = 'TABLE' AND privilege_name IN ('SELECT', 'ALL')
      AND len(string_split(object_name, '.')) = 3
      AND {_has_privilege_sql("USAGE", "DATABASE", _DATABASE)}
      AND {_has_privilege_sql("USAGE", "SCHEMA", _SCHEMA)}
)"""

EFFECTIVE_PRIVILEGES = f"{_EFFECTIVE_PRIVILEGES_CTE} SELECT * FROM held"

UNUSABLE_TABLE_GRANTS = f"""{_EFFECTIVE_PRIVILEGES_CTE}
SELECT DISTINCT grantee_type, grantee_name, privilege_name, object_name FROM access_grants AS own
WHERE object_type = 'TABLE' AND NOT (
    len(string_split(object_name, '.')) = 3
    AND {_has_privilege_sql("USAGE", "SCHEMA", _SCHEMA)} AND {_has_privilege_sql("USAGE", "DATABASE", _DATABASE)})
"""

SCHEMA_CREATE_RIGHTS = f"""{_EFFECTIVE_PRIVILEGES_CTE}, rights AS (
    SELECT DISTINCT grantee_name AS role_name, object_name AS schema_name,
           {_has_privilege_sql("USAGE", "SCHEMA", "own.object_name")}
               AND {_has_privilege_sql("USAGE", "DATABASE", _DATABASE)} AS can_use,
           {_has_privilege_sql("CREATE TABLE", "SCHEMA", "own.object_name")} AS creates
    FROM held AS own WHERE grantee_type = 'ROLE' AND object_type = 'SCHEMA'
)
SELECT role_name, schema_name, can_use, can_use AND creates AS can_create FROM rights
"""

TAGGED_COLUMN_EXPOSURE = f"""{_READABLE_TABLES_CTE}, readers AS (
    SELECT object_name,
           grantee_name IN ('ANALYST', 'SYSADMIN', 'SECURITYADMIN', 'ACCOUNTADMIN') AS in_clear
    FROM readable WHERE grantee_type = 'ROLE'
), tagged AS (
    SELECT DISTINCT object_name, lower(tagged_column) AS tagged_column
    FROM column_tags WHERE tag_name = 'security_level'
)
SELECT object_name, tagged_column,
       count(*) FILTER (in_clear) AS clear_roles, count(*) FILTER (NOT in_clear) AS masked_roles
FROM tagged LEFT JOIN readers USING (object_name) GROUP BY 1, 2
"""

PUBLISH_SHARES = f"""{_READABLE_TABLES_CTE}, sizes(object_name, row_count) AS (
    SELECT 'RIDES.PUBLIC.TRIPS', count(*) FROM trips
    UNION ALL SELECT 'RIDES.PUBLIC.PEOPLE_JSON', count(*) FROM people_json
    UNION ALL SELECT 'RIDES.PUBLIC.STATION_DAY_JSON', count(*) FROM station_day_json
)
SELECT grantee_name AS share_name, object_name, row_count
FROM readable JOIN sizes USING (object_name) WHERE grantee_type = 'SHARE'
"""
