"""Ingest the CSV files whose raw lines are stored in ``trip_file_lines``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spokehouse.functions.dates import timestamp_literal
from spokehouse.operators.groups import count_redelivered_rows, sum_by
from spokehouse.operators.joins import with_keys
from spokehouse.schemas import TRIPS
from spokehouse.sources.csv_loader import REPORT_SCHEMA, CsvLoader, validate_files
from spokehouse.sources.inputs import read_table
from spokehouse.sources.stage import Stage
from spokehouse.sources.tables import save_table
from spokehouse.sources.work import new_work_folder
from spokehouse.streaming.autoload import Autoload
from spokehouse.streaming.rollup_tasks import ROLLUP_TASK, SUCCEEDED
from spokehouse.warehouse import TRIP_CSV_FORMAT, Warehouse, create_trip_loader

FIRST_LOAD_DAY = date(2018, 6, 1)


def _create_stage(lines: DataFrame) -> Stage:
    stage = Stage(lines.sparkSession, new_work_folder(lines.sparkSession, "stage"))
    stage.put(lines)
    return stage


def _create_loader(lines: DataFrame) -> CsvLoader:
    return create_trip_loader(
        _create_stage(lines), new_work_folder(lines.sparkSession, "warehouse")
    )


def list_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the files and list them with their sizes in bytes."""
    return (
        _create_stage(read_table(spark, data_dir, "trip_file_lines"))
        .list_files()
        .drop("file_path")
    )


def load_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged file and save its load status, row counts and error count."""
    stage = _create_stage(read_table(spark, data_dir, "trip_file_lines"))
    report = validate_files(stage, stage.read_lines(), TRIP_CSV_FORMAT).select(
        REPORT_SCHEMA.names
    )
    return save_table(report, new_work_folder(spark, "load_report"))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines with their location and reason so the sender can fix them."""
    lines = read_table(spark, data_dir, "trip_file_lines").drop("arrived_at")
    return save_table(
        TRIP_CSV_FORMAT.rejected_lines(lines), new_work_folder(spark, "quarantine")
    )


def resent_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files duplicating an earlier file's lines, which filename-based load history misses."""
    lines = read_table(spark, data_dir, "trip_file_lines").drop("line_no")
    records = lines.filter(TRIP_CSV_FORMAT.is_record(col("line_text")))
    return count_redelivered_rows(records, "file_name", "arrived_at")


def load_trips_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files into a typed table, skipping any file that has a malformed line."""
    loader = _create_loader(read_table(spark, data_dir, "trip_file_lines"))
    loader.load()
    return loader.table.read().select(TRIPS.names)


def load_resume_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load once before June's files arrive and twice after; report rows added per run and file."""
    lines = read_table(spark, data_dir, "trip_file_lines")
    initial_lines = lines.filter(col("arrived_at") < timestamp_literal(FIRST_LOAD_DAY))
    loader = _create_loader(
        with_keys(lines, initial_lines.select("file_name").distinct(), "file_name")
    )
    loader.load()
    loader.stage.put(lines)
    loader.load()
    loader.load()
    row_counts = loader.table.read().groupBy("run_no", "file_name").count()
    runs = loader.history().join(row_counts, ["run_no", "file_name"], "left")
    return runs.selectExpr(
        "int(run_no) AS run_no",
        "file_name",
        "status",
        "coalesce(count, 0) AS rows_added",
    )


def files_to_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse from the staged files and return its monthly facts."""
    stage = _create_stage(read_table(spark, data_dir, "trip_file_lines"))
    warehouse = Warehouse(spark, stage.path, new_work_folder(spark, "warehouse"))
    warehouse.refresh()
    return warehouse.facts()


def stream_csv_autoload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged files into the table and summarize the rows loaded from each file."""
    loader = _create_loader(read_table(spark, data_dir, "trip_file_lines"))
    job = Autoload(loader, new_work_folder(spark, "autoload")).catch_up(
        loader.stream_lines()
    )
    return (
        job.read()
        .groupBy("file_name")
        .agg(
            count("*").alias("rows_loaded"),
            F.sum("tripduration").alias("total_duration"),
            F.min("starttime").alias("first_start"),
            F.max("starttime").alias("last_start"),
        )
    )


def stream_load_and_task_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged files through the load, rollup and log tasks and return monthly totals."""
    stage = _create_stage(read_table(spark, data_dir, "trip_file_lines"))
    warehouse = Warehouse(spark, stage.path, new_work_folder(spark, "warehouse"))
    warehouse.follow()
    rollup_runs = warehouse.tasks.history(ROLLUP_TASK).filter(col("state") == SUCCEEDED)
    facts = warehouse.facts().drop("avg_duration")
    totals = sum_by(facts, ["month", "max_loaded_month"]).select(facts.columns)
    return totals.withColumn(
        "rows_consumed", rollup_runs.agg(F.sum("rows_consumed")).scalar()
    )
