"""Readers for the corpus tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.joins import repartition_across_cores
from spokehouse.sources.files import FileSystem

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file since text processing is CPU-heavy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = f"{data_dir}/documents.parquet"
    if (
        len(docs.inputFiles()) == 1
        and FileSystem(spark, path).size(path) <= _ROW_GROUP_BYTES
    ):
        return repartition_across_cores(docs)
    return docs
