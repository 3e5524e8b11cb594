"""Time travel and history queries over a table's change log.

A log row has the ``schemas.CHANGE_HEADER`` columns followed by the data columns. An update is a
DELETE of the old values and an INSERT of the new ones with the same ``row_id`` and ``commit_seq``.
A row therefore has at most two changes per commit, so partitioning by ``row_id`` avoids skew.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    posexplode,
    row_number,
    struct,
    when,
)

from spokehouse.functions.columns import quoted
from spokehouse.functions.dates import TimestampLike, timestamp_literal
from spokehouse.operators.groups import first_per_key
from spokehouse.operators.rows import update_where
from spokehouse.schemas import CHANGE_HEADER, TIMESTAMP
from spokehouse.sources.work import materialize

INSERT, DELETE = "INSERT", "DELETE"


class AmbiguousRepairError(ValueError):
    """Raised when a repair finds more than one historical value to restore."""


def data_columns(log: DataFrame) -> list[str]:
    """Return the table's column names, excluding change metadata."""
    return [name for name in log.columns if name not in CHANGE_HEADER.names]


def is_insert() -> Column:
    """Return true for a change that adds a row or holds the new values of an update."""
    return col("metadata_action") == INSERT


def _latest_first() -> list[Column]:
    return [desc("commit_seq"), is_insert().desc()]


def last_changes(log: DataFrame) -> DataFrame:
    """Return the latest change per row, preferring the INSERT within the same commit."""
    return first_per_key(log, ["row_id"], _latest_first())


def get_current_snapshot(log: DataFrame) -> DataFrame:
    """Return the snapshot after applying all changes in the log, including ``row_id``."""
    return last_changes(log).filter(is_insert()).select("row_id", *data_columns(log))


def with_is_current(log: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for changes that hold a row of the current snapshot."""
    is_latest = (
        row_number().over(Window.partitionBy("row_id").orderBy(_latest_first())) == 1
    )
    return log.withColumn("is_current", is_latest & is_insert())


def as_of(log: DataFrame, timestamp: TimestampLike) -> DataFrame:
    """Return the snapshot as of ``timestamp``, including writes at exactly that time."""
    return get_current_snapshot(
        log.filter(col("changed_at") <= timestamp_literal(timestamp))
    )


def as_of_offset(log: DataFrame, offset_seconds: int, now: datetime) -> DataFrame:
    """Return the snapshot at ``offset_seconds`` from ``now``; -600 is ten minutes ago."""
    return as_of(log, now + timedelta(seconds=offset_seconds))


def get_filtered_snapshot(
    log: DataFrame, timestamp: TimestampLike, condition: Column
) -> DataFrame:
    """Return the rows matching ``condition`` as of ``timestamp``, without replaying the whole log.

    Filtering the log directly would drop the change that made a row stop matching. Instead, all
    changes are replayed, but only for rows that matched at some point.
    """
    candidate_ids = materialize(
        log.filter(is_insert() & condition).select("row_id"), "row_ids"
    )
    return as_of(log.join(candidate_ids, "row_id", "left_semi"), timestamp).filter(
        condition
    )


def changes_after(log: DataFrame, offset: int) -> DataFrame:
    """Return all changes committed after a consumer's offset, without reducing them to net changes."""
    return log.filter(col("commit_seq") > offset)


def summarize_change_types(changes: DataFrame) -> DataFrame:
    """Return the change count, affected row count and time range for each change type."""
    return changes.groupBy("metadata_action", "metadata_isupdate").agg(
        count("*").alias("changes"),
        count_distinct("row_id").alias("rows_touched"),
        F.min("changed_at").alias("oldest_change"),
        F.max("changed_at").alias("newest_change"),
    )


def compare_snapshots(
    log: DataFrame, start_time: TimestampLike, end_time: TimestampLike
) -> DataFrame:
    """Return each row's values at two timestamps, as the structs ``earlier`` and ``later``.

    A struct is null if the row did not exist at that time. Both snapshots share one scan and shuffle.
    """
    sort_key = struct("commit_seq", is_insert())
    values = when(is_insert(), struct(*data_columns(log)))
    visible_at_start, visible_at_end = (
        col("changed_at") <= timestamp_literal(ts) for ts in (start_time, end_time)
    )
    return (
        log.filter(visible_at_start | visible_at_end)
        .groupBy("row_id")
        .agg(
            max_by(values, when(visible_at_start, sort_key)).alias("earlier"),
            max_by(values, when(visible_at_end, sort_key)).alias("later"),
        )
    )


def net_changes(
    log: DataFrame, start_time: TimestampLike, end_time: TimestampLike
) -> DataFrame:
    """Return the rows that differ between two timestamps, labelled INSERTED, UPDATED or DELETED.

    Rows have their values as of ``end_time``, or as of ``start_time`` if they were deleted.
    """
    before, after = col("earlier"), col("later")
    change_kind = (
        when(before.isNull(), "INSERTED")
        .when(after.isNull(), "DELETED")
        .otherwise("UPDATED")
    )
    return (
        compare_snapshots(log, start_time, end_time)
        .filter(~before.eqNullSafe(after))
        .select(
            "row_id",
            change_kind.alias("change_kind"),
            coalesce(after, before).alias("values"),
        )
        .select("row_id", "change_kind", "values.*")
    )


def compare_snapshot_counts(
    log: DataFrame,
    columns: list[str],
    start_time: TimestampLike,
    end_time: TimestampLike,
) -> DataFrame:
    """Count rows grouped by ``columns`` at two timestamps, as ``rows_then`` and ``rows_now``."""
    snapshots = compare_snapshots(
        log.select(*CHANGE_HEADER.names, *columns), start_time, end_time
    )
    unpivoted = snapshots.select(
        posexplode(array("earlier", "later")).alias("_side", "values")
    )
    return (
        unpivoted.filter(isnotnull("values"))
        .select("_side", "values.*")
        .groupBy(*columns)
        .agg(
            count_if(col("_side") == 0).alias("rows_then"),
            count_if(col("_side") == 1).alias("rows_now"),
        )
    )


def row_versions(log: DataFrame) -> DataFrame:
    """Return SCD Type 2 history, with each version valid until the next commit that changes the row."""
    newest_first = Window.partitionBy("row_id").orderBy(desc("commit_seq"))
    later_commits = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    all_commits = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Count down from the total so that version_no and valid_to share a single window sort.
    insert_count = count_if(is_insert())
    version_no = insert_count.over(all_commits) - insert_count.over(later_commits)
    versions = log.withColumns(
        {
            "version_no": version_no.cast("int"),
            "valid_to": F.min("changed_at").over(later_commits),
        }
    )
    return versions.filter(is_insert()).select(
        "row_id",
        "version_no",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        *data_columns(log),
    )


def count_column_changes(log: DataFrame) -> DataFrame:
    """Count, per commit and column, the updates that changed the value and those that set it to null."""
    columns = data_columns(log)
    update_window = Window.partitionBy("row_id", "commit_seq").orderBy(is_insert())
    updates = (
        log.filter("metadata_isupdate")
        .withColumn("_old", lag(struct(*columns)).over(update_window))
        .filter(is_insert() & isnotnull("_old"))
    )

    def count_changes(name: str) -> Column:
        before = col(f"_old.{quoted(name)}")
        after = col(quoted(name))
        is_changed = ~before.eqNullSafe(after)
        return struct(
            lit(name).alias("column_name"),
            count_if(is_changed).alias("rows_changed"),
            count_if(is_changed & isnull(after)).alias("rows_nulled"),
        )

    return (
        updates.groupBy("commit_seq")
        .agg(
            array(*map(count_changes, columns)).alias("tallies"),
            count("*").alias("rows_updated"),
        )
        .select("commit_seq", inline("tallies"), "rows_updated")
        .filter(col("rows_changed") > 0)
    )


def compact(log: DataFrame, oldest_commit: int) -> DataFrame:
    """Drop the changes that are only needed for snapshots before ``oldest_commit``."""
    base = last_changes(log.filter(col("commit_seq") <= oldest_commit)).filter(
        is_insert()
    )
    return base.unionByName(changes_after(log, oldest_commit))


def undo_updates(log: DataFrame, commit: int) -> DataFrame:
    """Return the current snapshot with one commit's updates reverted, column by column.

    Each value is restored to its pre-commit state unless a later commit changed it, even if it was
    then changed back. Values are restored per row, so this also works where a repair is ambiguous.
    """
    columns = data_columns(log)
    values = struct(*columns)
    is_target_update = (col("commit_seq") == commit) & col("metadata_isupdate")
    versions = log.groupBy("row_id").agg(
        max_by(when(is_insert(), values), struct("commit_seq", is_insert())).alias(
            "now"
        ),
        first(when(is_target_update & ~is_insert(), values), ignorenulls=True).alias(
            "old"
        ),
        first(when(is_target_update & is_insert(), values), ignorenulls=True).alias(
            "new"
        ),
        collect_list(when((col("commit_seq") > commit) & is_insert(), values)).alias(
            "later"
        ),
    )
    restore_exprs = [
        f"if(old IS NOT NULL AND forall(later, version -> version.{name} <=> new.{name}),"
        f" old.{name}, now.{name}) AS {name}"
        for name in map(quoted, columns)
    ]
    return versions.filter(isnotnull("now")).selectExpr("row_id", *restore_exprs)


def get_unique_value(df: DataFrame, column: str) -> Column:
    """Return a column's single distinct value as a literal, or null if there are no rows.

    Null counts as a value. Raises ``AmbiguousRepairError`` if there are multiple distinct values.
    """
    values = [row[0] for row in df.select(column).distinct().take(2)]
    if len(values) > 1:
        raise AmbiguousRepairError(f"{column} had several values, among them {values}")
    value = values[0] if values else None
    data_type = df.schema[column].dataType
    return (
        timestamp_literal(value)
        if data_type == TIMESTAMP and value
        else lit(value).cast(data_type)
    )


def repair_column(
    df: DataFrame, snapshot: DataFrame, column: str, condition: Column
) -> DataFrame:
    """Restore ``column`` in rows matching ``condition`` from the matching rows of an earlier snapshot.

    Raises ``AmbiguousRepairError`` if those snapshot rows have more than one distinct value.
    """
    return update_where(
        df, condition, {column: get_unique_value(snapshot.filter(condition), column)}
    )
