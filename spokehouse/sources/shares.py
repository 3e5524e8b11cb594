"""Publish table snapshots to share consumers, with one directory per share."""

from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, explode, lit, when

from spokehouse.operators.access import find_readable_tables, resolve_share_grants
from spokehouse.operators.rows import empty_dataframe
from spokehouse.schemas import STRING, struct
from spokehouse.sources.files import FileSystem
from spokehouse.sources.tables import save_table
from spokehouse.sources.work import materialize, materialize_with_metrics

SHARES_PER_WRITE = 25

_COPY_PARTITION_SCHEMA = struct(shared_with=STRING, shared_table=STRING)
_KEYS = ["share_name", "object_name"]


class Publication(NamedTuple):
    """Snapshots by ``share_name`` and ``object_name``, with the ``row_count`` read back from each.

    ``revoked`` lists the earlier snapshots that this run truncated, with their previous row counts.
    """

    published: DataFrame
    revoked: DataFrame


def publish(
    grants: DataFrame, tables: Mapping[str, DataFrame], path: str
) -> Publication:
    """For each share, write full snapshots of only those ``tables`` it has read access to.

    Each snapshot is written to ``path/shared_with=<share>/shared_table=<table>`` and replaces the
    previous one once complete. Snapshots whose grant has been revoked are truncated.
    """
    spark = grants.sparkSession
    FileSystem(spark, path).make_folder(path)
    granted_tables, metrics = materialize_with_metrics(
        find_readable_tables(resolve_share_grants(grants))
        .select("grantee_name", "object_name")
        .toDF(*_KEYS),
        "granted",
        tables=collect_set(when(col("object_name").isin(*tables), col("object_name"))),
    )
    for table_name in metrics["tables"]:
        for shares in _batch_shares(granted_tables, table_name):
            _write_copies(tables[table_name], table_name, shares, path)

    stale_snapshots = _copies(spark, path).join(granted_tables, _KEYS, "left_anti")
    revoked = materialize(stale_snapshots, "revoked")
    for share, table_name, _ in revoked.toLocalIterator():
        snapshot_path = FileSystem(spark, path).partition_folder(
            path, shared_with=share, shared_table=table_name
        )
        save_table(
            empty_dataframe(spark, spark.read.parquet(snapshot_path).schema),
            snapshot_path,
            replace=True,
        )
    published = granted_tables.filter(col("object_name").isin(*tables))
    return Publication(
        published.join(_copies(spark, path), _KEYS, "left").fillna(0), revoked
    )


def _copies(spark: SparkSession, path: str) -> DataFrame:
    # Spark reads an empty partition value back as null.
    snapshots = (
        spark.read.schema(_COPY_PARTITION_SCHEMA).parquet(path).toDF(*_KEYS).fillna("")
    )
    return snapshots.groupBy(*_KEYS).agg(count("*").alias("row_count"))


def _batch_shares(granted_tables: DataFrame, table_name: str) -> Iterator[list[str]]:
    """Yield batches of the shares with access to a table. Each batch needs one table scan."""
    rows = granted_tables.filter(col("object_name") == table_name).toLocalIterator()
    while shares := [row.share_name for row in islice(rows, SHARES_PER_WRITE)]:
        yield shares


def _write_copies(df: DataFrame, table_name: str, shares: list[str], path: str) -> None:
    if df.isEmpty():
        # Dynamic partition overwrite only replaces partitions present in the input.
        fs = FileSystem(df.sparkSession, path)
        for share in shares:
            snapshot_path = fs.partition_folder(
                path, shared_with=share, shared_table=table_name
            )
            save_table(df, snapshot_path, replace=True)
    else:
        partition_columns = {
            "shared_with": explode(lit(shares)),
            "shared_table": lit(table_name),
        }
        writer = df.withColumns(partition_columns).write.partitionBy(*partition_columns)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )
