"""Access review: resolve the effective privileges of roles and shares from a table of grants.

A grant whose ``object_type`` is ROLE makes its grantee inherit that role and, transitively,
everything granted to it. Names are matched exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    lower,
    size,
    split,
    substring_index,
)

from spokehouse.operators.joins import join_groups
from spokehouse.operators.masking import MaskingPolicy
from spokehouse.operators.reachability import (
    prune_acyclic_edges,
    reachable_from,
    shortest_paths,
)

GRANTEE_COLUMNS = ["grantee_type", "grantee_name"]
PRIVILEGE_COLUMNS = ["privilege_name", "object_type", "object_name"]


def _has_grantee_type(grantee_type: str) -> Column:
    return col("grantee_type") == grantee_type


def _has_object_type(*object_types: str) -> Column:
    return col("object_type").isin(*object_types)


def _allows_privilege(privilege: str) -> Column:
    return col("privilege_name").isin(privilege, "ALL")


def _role_edges(grants: DataFrame) -> DataFrame:
    role_to_role_grants = grants.filter(
        _has_grantee_type("ROLE") & _has_object_type("ROLE")
    )
    return role_to_role_grants.select("grantee_name", "object_name").toDF("src", "dst")


def resolve_inherited_roles(grants: DataFrame) -> DataFrame:
    """Pair each role with every other role it inherits, along with the shortest path length."""
    return shortest_paths(_role_edges(grants)).toDF(
        "role_name", "inherited_role", "depth"
    )


def find_role_cycles(grants: DataFrame) -> DataFrame:
    """Find roles that inherit from each other and therefore have the same privileges.

    Each cycle is named after the role in it that sorts first.
    """
    paths = shortest_paths(prune_acyclic_edges(_role_edges(grants)))
    inherited_pairs = paths.select("src", "dst").toDF("role_name", "inherited_role")
    reversed_pairs = inherited_pairs.toDF("inherited_role", "role_name")
    return (
        inherited_pairs.join(reversed_pairs, inherited_pairs.columns, "left_semi")
        .groupBy("role_name")
        .agg(
            least("role_name", F.min("inherited_role")).alias("loop_name"),
            (count("*") + 1).alias("loop_roles"),
        )
    )


def _expand_grants(
    grants: DataFrame, direct_grants: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Union ``direct_grants`` with the grants inherited from each ``role`` in ``memberships``."""
    role_grants = grants.filter(_has_grantee_type("ROLE")).select(
        col("grantee_name").alias("role"), *PRIVILEGE_COLUMNS
    )
    # Deduplicate before the join so duplicate grants don't fan out to every member of the role.
    inherited = memberships.join(role_grants.distinct(), "role")
    direct = direct_grants.select(
        *GRANTEE_COLUMNS, *PRIVILEGE_COLUMNS, lit(True).alias("is_direct")
    )
    return direct.union(
        inherited.select(*GRANTEE_COLUMNS, *PRIVILEGE_COLUMNS, lit(False))
    ).filter(~_has_object_type("ROLE"))


def resolve_all_grants(grants: DataFrame) -> DataFrame:
    """Return each grantee's direct and inherited privileges, one row per source grant.

    Spark pushes filters on the result down to the grants, before the join fans them out.
    """
    role_memberships = resolve_inherited_roles(grants).selectExpr(
        "'ROLE' AS grantee_type", "role_name AS grantee_name", "inherited_role AS role"
    )
    grants_to_non_roles = grants.filter(
        ~_has_grantee_type("ROLE") & _has_object_type("ROLE")
    )
    direct_roles = grants_to_non_roles.select(
        *GRANTEE_COLUMNS, "object_name"
    ).distinct()
    inherited_roles = direct_roles.join(
        role_memberships.selectExpr("grantee_name AS object_name", "role"),
        "object_name",
    )
    non_role_memberships = direct_roles.union(
        inherited_roles.select(*GRANTEE_COLUMNS, "role")
    ).distinct()
    return _expand_grants(grants, grants, role_memberships.union(non_role_memberships))


def resolve_share_grants(grants: DataFrame) -> DataFrame:
    """Resolve grants for shares only, traversing just the roles reachable from them."""
    share_grants = grants.filter(_has_grantee_type("SHARE"))
    start_nodes = share_grants.filter(_has_object_type("ROLE")).select(
        *GRANTEE_COLUMNS, col("object_name").alias("node")
    )
    memberships = reachable_from(start_nodes, _role_edges(grants)).withColumnRenamed(
        "node", "role"
    )
    return _expand_grants(grants, share_grants, memberships)


def effective_privileges(resolved_grants: DataFrame) -> DataFrame:
    """Deduplicate privileges per grantee. ``is_direct`` is false for those that are only inherited."""
    return resolved_grants.groupBy(*GRANTEE_COLUMNS, *PRIVILEGE_COLUMNS).agg(
        bool_or("is_direct").alias("is_direct")
    )


def find_readable_tables(
    resolved_grants: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return every ``DB.SCHEMA.TABLE`` that each grantee can read.

    Reading requires SELECT on the table and USAGE on its schema and database.
    ``among`` restricts the check to the tables in its ``object_name`` column.
    """
    table_grants = resolved_grants.filter(
        _has_object_type("TABLE") & _allows_privilege("SELECT")
    )
    if among is not None:
        table_grants = table_grants.join(among, "object_name", "left_semi")
    return _filter_by_usage_privilege(
        table_grants.select(*GRANTEE_COLUMNS, "object_name").distinct(), resolved_grants
    )


def _filter_by_usage_privilege(
    table_grants: DataFrame, resolved_grants: DataFrame
) -> DataFrame:
    """Keep rows whose grantee has USAGE on both the schema and database of ``object_name``."""
    usable_grants = table_grants.filter(size(split("object_name", r"\.")) == 3)
    for container_type, num_name_parts in (("SCHEMA", 2), ("DATABASE", 1)):
        usage_grants = resolved_grants.filter(
            _has_object_type(container_type) & _allows_privilege("USAGE")
        ).select(*GRANTEE_COLUMNS, col("object_name").alias("container"))
        usable_grants = usable_grants.withColumn(
            "container", substring_index("object_name", ".", num_name_parts)
        ).join(usage_grants, [*GRANTEE_COLUMNS, "container"], "left_semi")
    return usable_grants.select(table_grants.columns)


def find_unusable_table_grants(grants: DataFrame) -> DataFrame:
    """Find direct table grants of any privilege that are unusable because the grantee lacks USAGE."""
    table_grants = grants.filter(_has_object_type("TABLE")).select(
        *GRANTEE_COLUMNS, "privilege_name", "object_name"
    )
    return table_grants.subtract(
        _filter_by_usage_privilege(table_grants, resolve_all_grants(grants))
    )


def summarize_schema_privileges(resolved_grants: DataFrame) -> DataFrame:
    """Return ``can_use`` and ``can_create`` for each role and schema it has any privilege on."""
    role_grants = resolved_grants.filter(_has_grantee_type("ROLE")).withColumnRenamed(
        "grantee_name", "role_name"
    )
    schema_privileges = (
        role_grants.filter(_has_object_type("SCHEMA"))
        .groupBy("role_name", col("object_name").alias("schema_name"))
        .agg(
            bool_or(_allows_privilege("USAGE")).alias("uses_schema"),
            bool_or(_allows_privilege("CREATE TABLE")).alias("creates"),
        )
        .withColumn("database", substring_index("schema_name", ".", 1))
    )
    database_privileges = (
        role_grants.filter(_has_object_type("DATABASE"))
        .groupBy("role_name", col("object_name").alias("database"))
        .agg(bool_or(_allows_privilege("USAGE")).alias("uses_database"))
    )
    can_use = col("uses_schema") & coalesce("uses_database", lit(False))
    return join_groups(
        schema_privileges, database_privileges, ["role_name", "database"], "left"
    ).select(
        "role_name",
        "schema_name",
        can_use.alias("can_use"),
        (can_use & col("creates")).alias("can_create"),
    )


def summarize_column_exposure(
    resolved_grants: DataFrame, column_tags: DataFrame, tag: str, policy: MaskingPolicy
) -> DataFrame:
    """Count the roles with unmasked and masked read access to each column tagged with ``tag``.

    Roles are counted once per table, before the join to the table's columns.
    """
    tagged_columns = (
        column_tags.filter(col("tag_name") == tag)
        .select("object_name", lower("tagged_column").alias("tagged_column"))
        .distinct()
    )
    is_unmasked = col("grantee_name").isin(list(policy.clear_roles))
    reader_counts = (
        find_readable_tables(
            resolved_grants.filter(_has_grantee_type("ROLE")), among=tagged_columns
        )
        .groupBy("object_name")
        .agg(
            count_if(is_unmasked).alias("clear_roles"),
            count_if(~is_unmasked).alias("masked_roles"),
        )
    )
    return join_groups(tagged_columns, reader_counts, ["object_name"], "left").fillna(0)
