"""Bulk-load staged CSV files. Each file is loaded atomically and at most once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from spokehouse.operators.joins import with_keys, with_lookup
from spokehouse.schemas import BIGINT, STRING, struct
from spokehouse.sources.batches import BatchTable
from spokehouse.sources.csv_format import CsvFormat
from spokehouse.sources.stage import Stage, with_line_numbers
from spokehouse.sources.work import work_scope

LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"
ALREADY_LOADED = "ALREADY_LOADED"

REPORT_SCHEMA = struct(
    file_name=STRING,
    status=STRING,
    rows_parsed=BIGINT,
    rows_loaded=BIGINT,
    errors_seen=BIGINT,
)
QUARANTINE_SCHEMA = struct(
    file_name=STRING, line_no=BIGINT, line_text=STRING, reason=STRING, bad_column=STRING
)
# Snapshot the loaded file names at this interval so that a run need not read all earlier reports.
RUNS_PER_SUMMARY = 32


def validate_files(stage: Stage, lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return a load report with each file's record count, error count and load status.

    Lines are validated in the task that reads them; only counts are shuffled. Header lines are
    excluded from the counts. ``header_hashes`` lets a later scan identify them. It is null if a
    header line is a valid record, since only its line number distinguishes it from an identical
    data line.
    """
    line = col("line_text")
    is_record = csv_format.is_record(line)
    validated_lines = lines.withColumns(
        {"is_record": is_record, "is_bad": is_record & ~csv_format.is_valid(line)}
    )
    counts = _counts_per_file(validated_lines, csv_format.header_lines)
    is_valid_file = col("errors_seen") == 0
    return counts.select(
        stage.file_name(),
        when(is_valid_file, LOADED).otherwise(LOAD_FAILED).alias("status"),
        "rows_parsed",
        when(is_valid_file, col("rows_parsed")).otherwise(0).alias("rows_loaded"),
        "errors_seen",
        "file_path",
        "header_hashes",
    )


def _counts_per_file(validated_lines: DataFrame, header_lines: int) -> DataFrame:
    """Count records and errors per file, excluding headers, in one pass over unshuffled lines.

    A task knows the order of its own lines but not their line numbers, so each block's lines are
    assigned round-robin to ``header_lines`` groups. Each header line is then the first line of one
    of the file's earliest groups, even if the header spans blocks, and is subtracted from the counts.
    """
    record_count = count_if("is_record")
    error_count = count_if("is_bad")
    count_exprs = record_count.alias("rows_parsed"), error_count.alias("errors_seen")
    if not header_lines:
        return validated_lines.groupBy("file_path").agg(
            *count_exprs, array().alias("header_hashes")
        )

    indexed_lines = validated_lines.withColumn("place", monotonically_increasing_id())
    groups = indexed_lines.groupBy(
        "file_path", "block_start", col("place") % header_lines
    ).agg(
        *count_exprs,
        F.min("place").alias("first_place"),
        min_by("is_record", "place").alias("first_is_record"),
        min_by("is_bad", "place").alias("first_is_bad"),
        min_by(xxhash64("line_text"), "place").alias("first_hash"),
    )
    file_window = Window.partitionBy("file_path").orderBy("block_start", "first_place")
    groups = groups.withColumn(
        "has_header", row_number().over(file_window) <= header_lines
    )

    has_header = col("has_header")
    header_records = count_if(has_header & col("first_is_record"))
    header_errors = count_if(has_header & col("first_is_bad"))
    header_hashes = collect_set(when(has_header, col("first_hash")))
    return groups.groupBy("file_path").agg(
        (F.sum("rows_parsed") - header_records).alias("rows_parsed"),
        (F.sum("errors_seen") - header_errors).alias("errors_seen"),
        when(header_records == header_errors, header_hashes).alias("header_hashes"),
    )


class CsvLoader:
    """Loads CSV files from a stage into a table in numbered runs.

    A run first persists its load report, which determines the files to load. If ``quarantine_path``
    is set, the invalid lines of rejected files are written there next. Finally, the rows of valid
    files are appended with their ``file_name`` and ``run_no``, which commits the run. Files must
    arrive complete and must not be modified or moved during a run.
    """

    def __init__(
        self,
        stage: Stage,
        csv_format: CsvFormat,
        table_path: str,
        history_path: str,
        quarantine_path: str | None = None,
    ):
        self.stage = stage
        self.csv_format = csv_format
        spark = stage.spark
        file_name_schema = struct(file_name=STRING)
        self.table = BatchTable(
            spark, table_path, struct(csv_format.schema, file_name_schema), "run_no"
        )
        self.quarantine = (
            BatchTable(spark, quarantine_path, QUARANTINE_SCHEMA, "run_no")
            if quarantine_path
            else None
        )
        report_schema = struct(
            REPORT_SCHEMA, file_path=STRING, header_hashes=ArrayType(BIGINT)
        )
        self._reports = BatchTable(spark, history_path, report_schema, "run_no")
        self._summaries = BatchTable(
            spark, f"{history_path}/_loaded", file_name_schema, "run_no"
        )

    def history(self) -> DataFrame:
        """Return the load reports of all completed runs."""
        return self._reports.read(through=self.table.last()).drop("header_hashes")

    def stream_lines(self) -> DataFrame:
        """Read the stage as a stream whose micro-batches can be passed to ``load_arrivals``."""
        return self.stage.stream_lines(self.csv_format.line_end)

    def load(self) -> int:
        """Load the staged files and return the run number.

        Previously loaded files are not reopened, and rejected files are retried. If the
        last run was interrupted, this call resumes that run instead.
        """
        lines = self.stage.read_lines(self.csv_format.line_end)
        if not self.table.last():
            return self._run(lines, lambda report: report)
        staged_files = self.stage.list_files()
        loaded_files = self._loaded_files()
        pending_lines = with_keys(
            lines,
            staged_files.join(loaded_files, "file_name", "left_anti"),
            "file_path",
        )
        skipped_files = staged_files.join(
            loaded_files, "file_name", "left_semi"
        ).select("file_name", "file_path", lit(ALREADY_LOADED).alias("status"))
        return self._run(
            pending_lines,
            lambda report: report.unionByName(
                skipped_files, allowMissingColumns=True
            ).fillna(0),
        )

    def load_arrivals(self, lines: DataFrame) -> None:
        """Load a micro-batch as one run. The batch must contain all lines of each of its files."""
        if self._reports.last() > self.table.last():
            self.load()
        self._run(
            lines,
            lambda report: report.join(self._loaded_files(), "file_name", "left_anti"),
        )

    def _run(
        self, lines: DataFrame, adjust_report: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Validate and load lines. ``adjust_report`` accounts for files loaded by earlier runs."""
        run_no = self.table.last() + 1
        line = col("line_text")
        with work_scope(self.stage.spark):
            report = adjust_report(validate_files(self.stage, lines, self.csv_format))
            has_ambiguous_header = (col("status") == LOADED) & isnull("header_hashes")
            metrics = self._reports.append(
                run_no,
                report,
                bad_lines=F.sum("errors_seen"),
                unclear_headers=count_if(has_ambiguous_header),
            )
            if self.quarantine and metrics.get("bad_lines"):
                self.quarantine.append(run_no, self._bad_lines(run_no, lines))
            valid_lines = self._good_lines(
                run_no, lines, metrics.get("unclear_headers") == 0
            )
            parsed = valid_lines.filter(self.csv_format.is_record(line)).select(
                self.csv_format.parse(line).alias("record"), "file_name"
            )
            self.table.append(run_no, parsed.select("record.*", "file_name"))
        return run_no

    def _good_lines(
        self, run_no: int, lines: DataFrame, all_headers_hashed: bool
    ) -> DataFrame:
        """Return valid files' non-header lines. Only files without hashes need line numbering."""
        valid_files = self._files_of(run_no, LOADED)
        line = col("line_text")
        if not self.csv_format.header_lines:
            return with_lookup(lines, valid_files.drop("header_hashes"), "file_path")
        # Only header lines can be invalid in a valid file, so revalidate only the hash matches.
        matches_header_hash = array_contains("header_hashes", xxhash64(line))
        lines_with_hashes = with_lookup(
            lines, valid_files.filter(isnotnull("header_hashes")), "file_path"
        )
        data_lines = lines_with_hashes.filter(
            ~matches_header_hash | self.csv_format.is_valid(line)
        )
        if all_headers_hashed:
            return data_lines
        unhashed_files = valid_files.filter(isnull("header_hashes"))
        numbered_lines = with_lookup(
            self._numbered_below_header(lines, unhashed_files),
            unhashed_files,
            "file_path",
        )
        return data_lines.drop("block_start").unionByName(
            numbered_lines.drop("line_no")
        )

    def _bad_lines(self, run_no: int, lines: DataFrame) -> DataFrame:
        numbered_lines = self._numbered_below_header(
            lines, self._files_of(run_no, LOAD_FAILED)
        )
        return self.csv_format.rejected_lines(numbered_lines).select(
            "*", self.stage.file_name()
        )

    def _numbered_below_header(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        numbered_lines = with_line_numbers(with_keys(lines, files, "file_path"))
        return numbered_lines.filter(col("line_no") > self.csv_format.header_lines)

    def _files_of(self, run_no: int, status: str) -> DataFrame:
        report = self._reports.read_batches([run_no]).filter(col("status") == status)
        return report.select("file_path", "file_name", "header_hashes")

    def _loaded_files(self) -> DataFrame:
        last_summary_run = self._summaries.last()
        last_run = self.table.last()
        recent_files = self._reports.read(
            after=last_summary_run, through=last_run
        ).filter(col("status") == LOADED)
        summary = self._summaries.read(after=last_summary_run - 1)
        file_names = summary.select("file_name").union(recent_files.select("file_name"))
        if last_run - last_summary_run >= RUNS_PER_SUMMARY:
            self._summaries.append(last_run, file_names)
        return file_names
