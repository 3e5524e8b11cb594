"""Manage tables and views in the Spark catalog so users can query data by name."""

import json
import uuid
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.functions.columns import quoted
from spokehouse.operators.history import DELETE, INSERT
from spokehouse.operators.rows import (
    conform_to_schema,
    conform_by_position,
    update_where,
)
from spokehouse.schemas import CHANGE_HEADER, struct
from spokehouse.sources.tracked import ChangeTrackedTable
from spokehouse.sources.work import new_work_folder, register_cleanup

# Table-valued functions for tracked tables: name suffix -> (parameters, as-of expression).
_TIME_TRAVEL_FUNCTIONS = {
    "_at": ("moment TIMESTAMP_NTZ", "{function}.moment"),
    "_at_offset": (
        "seconds DECIMAL(18, 6), now TIMESTAMP_NTZ DEFAULT NULL",
        """coalesce({function}.now, timestampadd(
               MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01'))
           + make_dt_interval(0, 0, 0, {function}.seconds)""",
    ),
}


class Database:
    """A database of managed Parquet tables. It is created in ``folder`` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark, self.name = spark, name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION :folder",
            {"folder": folder},
        )

    @classmethod
    def in_work_folder(cls, spark: SparkSession, label: str) -> "Database":
        """Create an isolated temporary database that is dropped when the ``work_scope`` exits."""
        name = f"spokehouse_{label}_{uuid.uuid4().hex}"
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE IF EXISTS {quoted(name)} CASCADE")
        )
        return cls(spark, name, new_work_folder(spark, label))

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def read(self, table: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.spark.table(self.full_name(table))

    def sql(self, query: str) -> DataFrame:
        """Run a query with this database temporarily set as the current database.

        This is needed because table-valued function calls cannot be database-qualified.
        """
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(quoted(self.name))
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self._exists(table):
            self.spark.catalog.createTable(
                self.full_name(table), source="parquet", schema=schema
            )

    def create_like(self, table: str, source_table: str) -> None:
        """Create an empty table, if it does not exist, with the schema of ``source_table``."""
        self.create(table, self.read(source_table).schema)

    def create_as(self, table: str, df: DataFrame) -> None:
        """Create or replace a table from a DataFrame, which may read the table it replaces.

        The existing table is left intact until the new one has been fully written.
        """
        temp_table = f"{table}_{uuid.uuid4().hex}"
        df.write.saveAsTable(self.full_name(temp_table), format="parquet")
        self.swap_in(temp_table, table)

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a view. Its query is re-evaluated on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows by column position, rounding fractional values for integer columns."""
        conform_by_position(df, self.read(table).schema).write.insertInto(
            self.full_name(table)
        )

    def update(
        self, table: str, condition: Column, assignments: Mapping[str, Column]
    ) -> None:
        """Update rows that match ``condition`` by rewriting the whole table."""
        df = self.read(table)
        self.create_as(
            table,
            conform_to_schema(update_where(df, condition, assignments), df.schema),
        )

    def truncate(self, table: str) -> None:
        """Remove all rows from a table, preserving its schema."""
        self.spark.sql(f"TRUNCATE TABLE {self.full_name(table)}")

    def swap_in(self, replacement: str, table: str) -> None:
        """Drop ``table`` if it exists, then rename ``replacement`` to ``table``.

        If the job is interrupted between the two steps, retry this call.
        """
        is_tracked = self._exists(_log_table_name(replacement))
        if replacement.lower() == table.lower() or not (
            is_tracked or self._exists(replacement)
        ):
            raise ValueError(
                f"{replacement} is not another table that could replace {table}"
            )
        if self._exists(_log_table_name(table)):
            self._drop_history_views(table)
        for name in (table, _log_table_name(table)):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")
        if is_tracked:
            self._drop_history_views(replacement)
            self._rename(_log_table_name(replacement), _log_table_name(table))
            self._create_history_views(table)
        else:
            self._rename(replacement, table)

    def create_tracked(self, table: str, schema: StructType) -> ChangeTrackedTable:
        """Create an empty change-tracked table if absent. Use the returned object for writes.

        In SQL, ``<table>`` returns the current rows and ``<table>_at(moment)`` returns a snapshot
        as of a UTC timestamp. ``<table>_at_offset(seconds [, now])`` returns a snapshot at an
        offset in seconds from now, such as -600.
        """
        self.create(_log_table_name(table), struct(CHANGE_HEADER, schema))
        self._create_history_views(table)
        return self.tracked(table)

    def clone_tracked(
        self, target_table: str, source_table: str, as_of: datetime
    ) -> ChangeTrackedTable:
        """Deep-clone a tracked table as of a timestamp. The clone is independent of its source."""
        if self._exists(target_table):
            raise ValueError(f"{self.full_name(target_table)} already exists")
        source = self.tracked(source_table)
        snapshot_df = source.as_of(as_of)
        target = self.create_tracked(target_table, source.schema)
        target.insert(snapshot_df)
        return target

    def tracked(self, table: str) -> ChangeTrackedTable:
        """Return the change-tracked table currently registered under this name."""
        log_table = self.full_name(_log_table_name(table))
        metadata_row = self.spark.sql(f"DESCRIBE EXTENDED {log_table} AS JSON").first()
        location = json.loads(metadata_row[0])["location"]
        refresh = partial(self.spark.catalog.refreshTable, log_table)
        return ChangeTrackedTable(
            self.spark, location, self._own_columns(table), after_commit=refresh
        )

    def _exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.full_name(table)} RENAME TO {self.full_name(new_name)}"
        )

    def _own_columns(self, table: str) -> StructType:
        log_schema = self.read(_log_table_name(table)).schema
        return StructType(
            [field for field in log_schema if field.name not in CHANGE_HEADER.names]
        )

    def _create_history_views(self, table: str) -> None:
        log_table = self.full_name(_log_table_name(table))
        versions_view = self.full_name(_versions_table_name(table))
        # Aggregate only the deletes, so query predicates push down to the scan of inserted rows.
        self.create_view(
            _versions_table_name(table),
            f"""
            SELECT inserted.*, array_min(filter(_deletions, at -> at > changed_at)) AS _valid_to
            FROM {log_table} AS inserted LEFT JOIN (
                SELECT row_id, collect_list(changed_at) AS _deletions FROM {log_table}
                WHERE metadata_action = '{DELETE}' GROUP BY row_id) AS deleted
            ON inserted.row_id = deleted.row_id WHERE metadata_action = '{INSERT}'
            """,
        )
        select_sql = f"SELECT {', '.join(map(quoted, self._own_columns(table).names))} FROM {versions_view}"
        self.create_view(table, f"{select_sql} WHERE _valid_to IS NULL")
        for suffix, (parameters, as_of_expr) in _TIME_TRAVEL_FUNCTIONS.items():
            # Qualify parameters with the function name so same-named columns cannot shadow them.
            as_of_expr = as_of_expr.format(function=quoted(table + suffix))
            self.spark.sql(f"""
                CREATE OR REPLACE FUNCTION {self.full_name(table + suffix)}({parameters})
                RETURNS TABLE RETURN {select_sql}
                WHERE changed_at <= {as_of_expr} AND (_valid_to IS NULL OR _valid_to > {as_of_expr})
                """)

    def _drop_history_views(self, table: str) -> None:
        for suffix in _TIME_TRAVEL_FUNCTIONS:
            self.spark.sql(f"DROP FUNCTION IF EXISTS {self.full_name(table + suffix)}")
        for view in (table, _versions_table_name(table)):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.full_name(view)}")


def _log_table_name(table: str) -> str:
    return f"{table}__log"


def _versions_table_name(table: str) -> str:
    return f"{table}__versions"
