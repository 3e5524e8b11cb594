"""Path-based Parquet tables with declared schemas."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from spokehouse.functions.columns import quoted
from spokehouse.functions.dates import date_of, in_month, truncate_to_month
from spokehouse.operators.joins import join_groups
from spokehouse.operators.rows import conform_to_schema, empty_dataframe
from spokehouse.schemas import DATE, struct
from spokehouse.sources.files import FileSystem

# Name prefixes of the entries that Spark writes to a table directory.
_TABLE_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary")


def save_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a DataFrame as a Parquet table and return a DataFrame that reads it back.

    If ``replace`` is set, an existing table at the path is overwritten. A directory that contains
    anything other than table files is never overwritten.
    """
    if replace:
        names = FileSystem(df.sparkSession, path).names(path)
        if unexpected_names := [
            name for name in names if not name.startswith(_TABLE_FILE_PREFIXES)
        ]:
            raise FileExistsError(
                f"{path} is not a table: it holds {unexpected_names[0]}"
            )
    df.write.mode("overwrite" if replace else "error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Table:
    """A table with a declared schema. It is created empty if the directory does not exist."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        FileSystem(spark, path).make_folder(path)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and casting them to the table's schema."""
        conform_to_schema(df, self.schema).write.mode("append").parquet(self.path)


class MonthlyTable:
    """A table partitioned by the ``month`` of a time column, allowing per-month reprocessing."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time_column = time_column
        FileSystem(spark, path).make_folder(path)

    def read(self, month: date | None = None) -> DataFrame:
        """Read the rows with their ``month``. If a month is given, scan only that partition."""
        df = self.spark.read.schema(struct(self.schema, month=DATE)).parquet(self.path)
        return df if month is None else df.filter(col("month") == month.replace(day=1))

    def append(self, df: DataFrame) -> None:
        """Append rows to their month partitions."""
        self._write(conform_to_schema(df, self.schema), "append")

    def replace_month(self, month: date, source: DataFrame) -> None:
        """Overwrite only the given month's partition with that month's rows from ``source``."""
        month_df = conform_to_schema(source, self.schema).filter(
            in_month(self.time_column, month)
        )
        if month_df.isEmpty():
            # Dynamic partition overwrite only replaces partitions present in the input.
            partition_path = f"{self.path}/month={month.replace(day=1)}"
            save_table(
                empty_dataframe(self.spark, self.schema), partition_path, replace=True
            )
        else:
            self._write(month_df, "overwrite")

    def file_counts(self) -> DataFrame:
        """Return the number of ``rows`` and non-empty ``files`` for each ``month``."""
        counts_by_file = self.read().groupBy("month", "_metadata.file_path").count()
        totals = F.sum("count").alias("rows"), count("*").alias("files")
        return counts_by_file.groupBy("month").agg(*totals)

    def compact(self, rows_per_file: int = 100_000) -> None:
        """Compact the month partitions that have more than ``ceil(rows / rows_per_file)`` files.

        Other partitions are unchanged. A large partition is written by multiple tasks, and its old
        files are retained until all the new ones are complete.
        """
        target_file_count = ceil(col("rows") / rows_per_file).alias("_files")
        # Safe to collect to the driver: at most one row per calendar month.
        plan = (
            self.file_counts()
            .filter(col("files") > target_file_count)
            .select("month", target_file_count)
            .toArrow()
        )
        months = plan["month"].to_pylist()
        if not months:
            return
        needs_compaction = col("month").isin(months) | (
            isnull("month") & lit(None in months)
        )
        plan_df = broadcast(self.spark.createDataFrame(plan))
        df = join_groups(self.read().filter(needs_compaction), plan_df, ["month"])
        # Salt the hash with the Spark partition ID so that duplicate rows are distributed too.
        row_hash = xxhash64(spark_partition_id(), *map(quoted, self.schema.names))
        repartitioned = df.withColumn("_file", pmod(row_hash, "_files")).repartition(
            "month", "_file"
        )
        self._write(repartitioned.drop("_file", "_files"), "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        df_with_month = df.withColumn(
            "month", date_of(truncate_to_month(self.time_column))
        )
        writer = df_with_month.write.mode(mode).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("month").parquet(self.path)
