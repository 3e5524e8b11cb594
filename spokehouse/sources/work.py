"""Work directories on shared storage for intermediate tables and query outputs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokehouse.sources.files import FileSystem


class _Scope(NamedTuple):
    folder: str
    cleanups: ExitStack


_scope: ContextVar[_Scope | None] = ContextVar("work_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique work directory path on shared storage."""
    scope = _scope.get()
    parent = scope.folder if scope else f"{get_checkpoint_root(spark)}/spokehouse"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the work directories created inside the block on exit.

    DataFrames read lazily from those directories, so consume them inside the block.
    """
    root = get_checkpoint_root(spark)
    with FileSystem(spark, root).temporary(
        root, "spokehouse"
    ) as folder, ExitStack() as cleanups:
        cleanups.callback(_scope.reset, _scope.set(_Scope(folder, cleanups)))
        yield


def register_cleanup(callback: Callable[[], Any]) -> None:
    """Register a callback to run when the enclosing ``work_scope`` exits. No-op outside a scope."""
    if scope := _scope.get():
        scope.cleanups.callback(callback)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a work directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so the result is broadcast in a join only if it is small.
    """
    path = new_work_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    return materialize(observed_df, label), observation.get


def materialize_partitions(
    rows: DataFrame, label: str, partition_col: str, values: Sequence[int]
) -> dict[int, DataFrame]:
    """Materialize with a single partitioned write and return one DataFrame per partition value."""
    spark = rows.sparkSession
    path = new_work_folder(spark, label)
    rows.write.partitionBy(partition_col).parquet(path)
    data_df = rows.drop(partition_col)
    partition_dirs = FileSystem(spark, path).names(path)
    return {
        value: (
            spark.read.schema(data_df.schema).parquet(f"{path}/{partition_col}={value}")
            if f"{partition_col}={value}" in partition_dirs
            else data_df.limit(0)
        )
        for value in values
    }
