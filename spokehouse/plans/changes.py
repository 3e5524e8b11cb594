"""Change data capture queries: pending changes and the drift caused by naively appending them."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import history
from spokehouse.reports import ride_facts
from spokehouse.sources.inputs import read_table

CONSUMER_POSITION = 22


def pending_changes(
    spark: SparkSession, data_dir: str, *, position: int = CONSUMER_POSITION
) -> DataFrame:
    """Return unconsumed changes without advancing the consumer's offset."""
    return history.changes_after(read_table(spark, data_dir, "trip_changes"), position)


def pending_change_kinds(
    spark: SparkSession, data_dir: str, *, position: int = CONSUMER_POSITION
) -> DataFrame:
    """Summarize pending changes by type, with counts and time ranges."""
    return history.summarize_change_types(
        pending_changes(spark, data_dir, position=position)
    )


def reconcile_appended_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly facts that count every change as a ride against the source table."""
    return ride_facts.reconcile(read_table(spark, data_dir, "trip_changes"))
