"""Queries for PII masking, access auditing and data sharing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spokehouse.operators import access
from spokehouse.operators.masking import MaskedTable
from spokehouse.plans.views import (
    PERSONAL_DATA_POLICY,
    SECURITY_TAG,
    apply_tag_masks,
    object_name,
)
from spokehouse.reports import rides
from spokehouse.sources.catalog import Database
from spokehouse.sources.inputs import read_table
from spokehouse.sources.mask_bindings import MaskBindings
from spokehouse.sources.shares import publish
from spokehouse.sources.work import new_work_folder

VIEWER_ROLES = ("ANALYST", "DEVELOPER")
SHAREABLE_TABLES = ("trips", "people_json", "station_day_json")


def _read_effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.resolve_all_grants(read_table(spark, data_dir, "access_grants"))


def mask_trips_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips as analyst and developer, with a masking policy on birth year and gender."""
    trips = MaskedTable(read_table(spark, data_dir, "trips"))
    return trips.with_policy(PERSONAL_DATA_POLICY, "birth_year", "gender").read_as_each(
        VIEWER_ROLES
    )


def mask_trips_by_tag(
    spark: SparkSession, data_dir: str, *, role: str = "DEVELOPER"
) -> DataFrame:
    """Read trips as ``role``, applying the masking policy to columns with the security tag."""
    return apply_tag_masks(spark, data_dir, "trips").read_as(role)


def masked_rider_report(
    spark: SparkSession, data_dir: str, *, year: int = 1990
) -> DataFrame:
    """Report riders born before ``year`` for each role, masking before filtering and grouping."""
    return rides.riders_born_before(
        mask_trips_by_role(spark, data_dir), year, "viewer_role"
    )


def stored_mask_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each role's view at each step of a migration from column to tag-based masking."""
    database = Database.in_work_folder(spark, "masked")
    masks_dir = new_work_folder(spark, "masks")
    database.create_as("trips", read_table(spark, data_dir, "trips"))
    bindings = MaskBindings(spark, masks_dir)
    pii_columns = ("birth_year", "gender")
    bindings.define_policy("personal_data", PERSONAL_DATA_POLICY)
    steps = {
        "policy_set": lambda: bindings.set_policy(
            "trips", "personal_data", *pii_columns
        ),
        "policy_unset": lambda: bindings.set_policy("trips", None, *pii_columns),
        "tag_bound": lambda: bindings.bind_tag(SECURITY_TAG, "personal_data"),
        "tag_set": lambda: bindings.set_tag("trips", SECURITY_TAG, "pii", *pii_columns),
        "tag_unset": lambda: bindings.set_tag("trips", SECURITY_TAG, None, "gender"),
    }
    stage_results = []
    for stage, step in steps.items():
        step()
        trips = MaskBindings(spark, masks_dir).applied_to(
            MaskedTable(database.read("trips")), "trips"
        )
        stage_results.append(
            trips.read_as_each(VIEWER_ROLES).withColumn("stage", lit(stage))
        )
    grouped = reduce(DataFrame.union, stage_results).groupBy(
        "stage", "viewer_role", *pii_columns
    )
    return grouped.agg(count("*").alias("rides"))


def role_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role's inherited roles with their inheritance depth."""
    return access.resolve_inherited_roles(read_table(spark, data_dir, "access_grants"))


def role_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles in the role hierarchy, which usually indicate a reversed grant."""
    return access.find_role_cycles(read_table(spark, data_dir, "access_grants"))


def unusable_table_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find table grants whose grantee lacks USAGE on the parent schema or database."""
    return access.find_unusable_table_grants(
        read_table(spark, data_dir, "access_grants")
    )


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and inherited privileges of each role or share."""
    return access.effective_privileges(_read_effective_privileges(spark, data_dir))


def schema_create_rights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which roles can use each schema and which can also create tables in it."""
    return access.summarize_schema_privileges(
        _read_effective_privileges(spark, data_dir)
    )


def tagged_column_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roles with unmasked and masked access to each column with the security tag."""
    tags = read_table(spark, data_dir, "column_tags")
    return access.summarize_column_exposure(
        _read_effective_privileges(spark, data_dir),
        tags,
        SECURITY_TAG,
        PERSONAL_DATA_POLICY,
    )


def publish_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy only the granted tables to each share's directory and return their row counts."""
    tables = {
        object_name(table): read_table(spark, data_dir, table)
        for table in SHAREABLE_TABLES
    }
    grants = read_table(spark, data_dir, "access_grants")
    return publish(grants, tables, new_work_folder(spark, "shares")).published
