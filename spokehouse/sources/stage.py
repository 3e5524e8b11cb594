"""A staging directory for text files to be loaded."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    when,
)

from spokehouse.operators.joins import join_groups, without_keys
from spokehouse.sources.files import FileSystem
from spokehouse.sources.inputs import create_file_stream_reader
from spokehouse.sources.work import materialize

# Path prefix of files written by ``put``. Spark writes a placeholder for an empty file name.
_PUT_FOLDER_PATTERN = (
    r"delivery-\p{XDigit}{32}/file_name=(?:__HIVE_DEFAULT_PARTITION__(?=/))?+"
)


class Stage:
    """A directory of staged files, each identified by its relative path.

    Producers may add plain or compressed files at any depth. Files added with ``put`` are written
    by Spark to a ``file_name=<name>`` partition directory and are identified by that name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._files = FileSystem(spark, path)
        self._files.make_folder(path)

    def put(self, lines: DataFrame, line_sep: str = "\n") -> None:
        """Write rows of ``file_name``, ``line_no`` and ``line_text`` as uncompressed UTF-8 files.

        One file is written per name. Its task uses an external sort and streams the output, so a
        file need not fit in memory. New files appear atomically; names already staged are skipped.
        """
        if self._files.names(self.path):
            lines = without_keys(lines, self.list_files(), "file_name")
        sorted_lines = lines.repartition("file_name").sortWithinPartitions(
            "file_name", "line_no"
        )
        writer = sorted_lines.select("file_name", "line_text").write.option(
            "maxRecordsPerFile", 0
        )
        with self._files.appearing_at(
            f"{self.path}/delivery-{uuid.uuid4().hex}"
        ) as temp_path:
            writer.partitionBy("file_name").text(
                temp_path, compression="none", lineSep=line_sep
            )

    def list_files(self) -> DataFrame:
        """List non-empty files (``file_name``, ``size_bytes``, ``file_path``) without opening them."""
        files = self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )
        file_sizes = files.select(
            col("length").alias("size_bytes"), "_metadata.file_path"
        )
        return file_sizes.select(self.file_name(), "*")

    def read_lines(self, line_sep: str = "\n") -> DataFrame:
        """Read each ``line_text`` with its ``file_path``. Filtering on the path prunes files."""
        return _with_file_metadata(
            self.spark.read.text(self.path, lineSep=line_sep, recursiveFileLookup=True)
        )

    def stream_lines(self, line_sep: str = "\n") -> DataFrame:
        """Read the staged lines as a stream. Files are never split across micro-batches."""
        reader = create_file_stream_reader(self.spark)
        return _with_file_metadata(
            reader.text(self.path, lineSep=line_sep, recursiveFileLookup=True)
        )

    def file_name(self) -> Column:
        """Extract from ``file_path`` the name given to ``put``, or else the stage-relative path."""
        uri = col("file_path")
        stage_pattern = (
            rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{self._files.depth(self.path)}}}/"
        )
        partition_value_pattern = r"(?<!/)[^/]*+"
        relative_path_pattern = ".*+"
        pattern = f"{stage_pattern}(?:{_PUT_FOLDER_PATTERN})?+({partition_value_pattern}|{relative_path_pattern})"
        name = regexp_extract(uri, pattern, 1)
        # Names written by ``put`` are encoded twice: as a partition value, then as part of a URI.
        decoded_once = _percent_decode(name)
        decoded_name = when(
            uri.rlike(stage_pattern + _PUT_FOLDER_PATTERN),
            _percent_decode(decoded_once),
        ).otherwise(decoded_once)
        return when(name.contains("%"), decoded_name).otherwise(name).alias("file_name")


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no``. The input must be the unshuffled lines of complete staged files.

    A line's position is known only from its task's read order, and another scan may split the
    files differently. The lines are therefore materialized with that order before being counted.
    """
    indexed_lines = materialize(
        lines.withColumn("_place", monotonically_increasing_id()), "lines"
    )
    block_keys = ["file_path", "block_start"]
    block_stats = indexed_lines.groupBy(block_keys).agg(
        F.max("_place").alias("_last"), count("*").alias("_lines")
    )
    cumulative_count = F.sum("_lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    offsets = materialize(
        block_stats.select(
            *block_keys, (cumulative_count - col("_last")).alias("_shift")
        ),
        "shifts",
    )
    line_no = (col("_place") + col("_shift")).alias("line_no")
    return join_groups(indexed_lines, offsets, block_keys).select(
        "file_path", line_no, "line_text"
    )


def _with_file_metadata(lines: DataFrame) -> DataFrame:
    lines_with_metadata = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return lines_with_metadata.toDF("file_path", "block_start", "line_text")


def _percent_decode(text: Column) -> Column:
    """Percent-decode a path, preserving plus signs, which form decoding would turn into spaces."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
