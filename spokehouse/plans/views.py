"""Views with role-based column masking, for predefined queries and ad hoc Spark SQL."""

from pyspark.sql import SparkSession

from spokehouse.functions import riders
from spokehouse.operators.history import row_versions
from spokehouse.operators.masking import MaskedTable, MaskingPolicy
from spokehouse.schemas import BIGINT, TABLES
from spokehouse.sources.inputs import read_table
from spokehouse.sources.mask_bindings import MaskBindings

# These roles can read numeric personal data unmasked; all other roles see 0.
PERSONAL_DATA_POLICY = MaskingPolicy(
    ("ANALYST", "SYSADMIN", "SECURITYADMIN", "ACCOUNTADMIN"), BIGINT, 0
)
SECURITY_TAG = "security_level"


def object_name(table: str) -> str:
    """Return the fully qualified table name used in grants and tags."""
    return f"RIDES.PUBLIC.{table.upper()}"


def apply_tag_masks(spark: SparkSession, data_dir: str, table: str) -> MaskedTable:
    """Read a table and apply the personal data masking policy to columns with the security tag."""
    tags = read_table(spark, data_dir, "column_tags")
    return (
        MaskedTable(read_table(spark, data_dir, table))
        .with_tag_policy(SECURITY_TAG, PERSONAL_DATA_POLICY)
        .with_tags_from(tags, object_name(table), SECURITY_TAG)
    )


def register_views(
    spark: SparkSession, data_dir: str, role: str, masks_dir: str | None = None
) -> None:
    """Register SQL functions and a temp view per table, with tagged columns masked for ``role``.

    The SQL functions are the rider functions and ``trips_at(moment)``, a point-in-time snapshot
    of trips from the change log. Any ``MaskBindings`` stored in ``masks_dir`` are also applied.
    """
    riders.register(spark)
    for table in TABLES:
        masked_table = apply_tag_masks(spark, data_dir, table)
        if masks_dir is not None:
            masked_table = MaskBindings(spark, masks_dir).applied_to(
                masked_table, table
            )
        masked_table.read_as(role).createOrReplaceTempView(table)
    row_versions(spark.table("trip_changes")).createOrReplaceTempView("trip_versions")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION trips_at(moment TIMESTAMP_NTZ) RETURNS TABLE
        RETURN SELECT * EXCEPT (version_no, valid_from, valid_to, is_current) FROM trip_versions
               WHERE valid_from <= moment AND (is_current OR moment < valid_to)
        """)
