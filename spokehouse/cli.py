"""The command line: run the warehouse's jobs, a ready-made query, or SQL of your own."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from spokehouse.plans.directory import Query, all_queries
from spokehouse.plans.streams import CREDIT_QUOTAS
from spokehouse.plans.views import object_name, register_views
from spokehouse.schemas import TABLES, TRIPS
from spokehouse.session import build_session
from spokehouse.sources.csv_format import CsvFormat
from spokehouse.sources.inputs import read_table, stream_files
from spokehouse.sources.shares import publish
from spokehouse.sources.tables import MonthlyTable
from spokehouse.sources.work import work_scope
from spokehouse.streaming.contacts import LatestContacts
from spokehouse.streaming.facts import AppendedFacts, MergedFacts
from spokehouse.streaming.quota_alerts import QuotaAlerts
from spokehouse.streaming.replica import Replica
from spokehouse.streaming.station_flow import StationFlow
from spokehouse.warehouse import Warehouse

# Each streaming job, with the table whose columns its source has.
_STREAM_JOBS = {
    "append-facts": (AppendedFacts, "trip_changes"),
    "merge-facts": (MergedFacts, "trip_changes"),
    "replica": (partial(Replica, schema=TRIPS), "trip_changes"),
    "contacts": (LatestContacts, "people_json"),
    "station-flow": (StationFlow, "trips"),
    "quota-alerts": (partial(QuotaAlerts, quotas=CREDIT_QUOTAS), "metering_history"),
}
_LINE_ENDS = {"LF": "\n", "CRLF": "\r\n", "CR": "\r"}


def _refresh(arguments: argparse.Namespace) -> None:
    """Load new staged files, append their monthly facts and log that."""
    warehouse = _build_warehouse(arguments)
    warehouse.refresh()
    history = warehouse.loader.history()
    history.filter(history.run_no == warehouse.loader.table.last()).groupBy(
        "status"
    ).count().show()


def _runs(arguments: argparse.Namespace) -> None:
    """Show the latest runs of the rollup tasks."""
    warehouse = Warehouse(build_session(), arguments.stage, arguments.warehouse)
    warehouse.tasks.history(arguments.task, arguments.newest).show(
        arguments.newest, truncate=False
    )


def _autoload(arguments: argparse.Namespace) -> None:
    """Load, roll up and log staged files as they arrive."""
    _build_warehouse(arguments).follow(arguments.every)


def _compact(arguments: argparse.Namespace) -> None:
    """Rewrite the months of a table that lie in many small files."""
    table = MonthlyTable(build_session(), arguments.table, TRIPS, "starttime")
    table.compact(arguments.rows_per_file)


def _stream(arguments: argparse.Namespace) -> None:
    """Keep a table up to date from the Parquet files that arrive in a folder."""
    spark = build_session()
    make_job, table = _STREAM_JOBS[arguments.job]
    source = stream_files(
        spark, arguments.source, TABLES[table], arguments.files_per_batch
    )
    make_job(spark, arguments.output).run(source, arguments.every)


def _publish(arguments: argparse.Namespace) -> None:
    """Copy tables to the shares that they are granted to."""
    spark = build_session()
    read = partial(read_table, spark, arguments.data)
    with work_scope(spark):
        tables = {object_name(table): read(table) for table in arguments.tables}
        publication = publish(read("access_grants"), tables, arguments.output)
        for title, copies in publication._asdict().items():
            print(title)
            copies.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries with their parameters."""
    for name, query in all_queries().items():
        defaults = ", ".join(
            f"{key}={value}" for key, value in _get_query_defaults(query).items()
        )
        print(f"{name}({defaults})\n    {query.__doc__}")


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query."""
    query = all_queries()[arguments.name]
    parameters = dict(_parse_parameter(query, setting) for setting in arguments.set)
    spark = build_session()
    with work_scope(spark):
        _show_or_write(query(spark, arguments.data, **parameters), arguments.output)


def _sql(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query of your own over the tables."""
    spark = build_session()
    register_views(spark, arguments.data, arguments.role, arguments.masks)
    _show_or_write(spark.sql(arguments.text), arguments.output)


def _get_query_defaults(query: Query) -> dict[str, Any]:
    return query.__kwdefaults__ or {}


def _parse_parameter(query: Query, setting: str) -> tuple[str, Any]:
    """A ``name=value`` setting, with the value read as the type of the parameter's default."""
    name, _, text = setting.partition("=")
    if name not in _get_query_defaults(query):
        raise SystemExit(
            f"{query.__name__} has no parameter {name}, only {[*_get_query_defaults(query)]}"
        )
    kind = type(_get_query_defaults(query)[name])
    return name, getattr(kind, "fromisoformat", kind)(text)


def _show_or_write(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show()
    else:
        result.write.parquet(output)


def _build_warehouse(arguments: argparse.Namespace) -> Warehouse:
    dialect = arguments.delimiter, arguments.quote, _LINE_ENDS[arguments.line_end]
    csv_format = CsvFormat(TRIPS, *dialect, arguments.header_lines)
    return Warehouse(build_session(), arguments.stage, arguments.warehouse, csv_format)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    folders, files, timing, tables, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    folders.add_argument(
        "--stage", required=True, help="folder in which the CSV files land"
    )
    folders.add_argument("--warehouse", required=True, help="folder for the tables")
    files.add_argument(
        "--delimiter", default=",", help="between fields; default: a comma"
    )
    files.add_argument(
        "--quote", default='"', help="around fields; default: a double quote"
    )
    files.add_argument("--line-end", choices=_LINE_ENDS, default="LF")
    files.add_argument(
        "--header-lines", type=int, default=0, help="lines to skip in every file"
    )
    timing.add_argument(
        "--every", help="keep running, e.g. '1 minute'; default: until caught up"
    )
    tables.add_argument("--data", required=True, help="folder with the input tables")
    result.add_argument(
        "--output", help="new Parquet folder; default: show the first rows"
    )

    command(_refresh, folders, files)
    runs = command(_runs, folders)
    runs.add_argument("--task", help="only this task's runs")
    runs.add_argument(
        "--newest", type=int, default=40, help="how many attempts to look at"
    )
    command(_autoload, folders, files, timing)

    compact = command(_compact)
    compact.add_argument(
        "table", metavar="FOLDER", help="a table of trips, partitioned by month"
    )
    compact.add_argument("--rows-per-file", type=int, default=5_000_000)

    stream = command(_stream, timing)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--source", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the table and its checkpoint"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: up to 64 GiB of them"
    )

    shares = command(_publish, tables)
    shares.add_argument("tables", nargs="+", choices=TABLES, metavar="TABLE")
    shares.add_argument(
        "--output", required=True, help="folder that holds the shares' folders"
    )

    command(_list)
    query = command(_query, tables, result)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")

    sql = command(_sql, tables, result)
    sql.add_argument("text", metavar="QUERY")
    sql.add_argument(
        "--role", required=True, help="tagged columns are masked for this role"
    )
    sql.add_argument("--masks", help="folder of stored mask bindings to apply as well")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)
