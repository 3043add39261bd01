"""CLI with one subcommand per job, so any scheduler can run and retry each job independently."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import epoch_seconds
from tillbook.plans import daily
from tillbook.plans.database import read_sources
from tillbook.plans.restore import restore_files
from tillbook.quality.gate import PASS_MARK, QualityGateError
from tillbook.registry import get_all_queries
from tillbook.sales.star import SUMMARY_SOURCES
from tillbook.schemas import FEED_SCHEMA, MART_SCHEMA, SOURCE_SCHEMAS, SUMMARY_TABLE
from tillbook.session import build_session
from tillbook.sources.jdbc import CONNECTIONS, Database
from tillbook.sources.parquet import read_named_tables, read_tables
from tillbook.streaming import jobs, runner
from tillbook.streaming.outputs import FeedOutputs
from tillbook.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A dedicated exit code lets a scheduler distinguish bad data (not retryable) from a crash.
EXIT_GATE_FAILED = 3
# Read passwords from the environment, since CLI arguments are visible in process lists and logs.
PASSWORD_ENV_VARS = {
    "source": "TILLBOOK_SOURCE_PASSWORD",
    "sink": "TILLBOOK_SINK_PASSWORD",
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        arguments.handler(arguments)
    except argparse.ArgumentError as error:
        parser.error(str(error))
    except QualityGateError as error:
        logger.error("%s", error)
        return EXIT_GATE_FAILED
    return 0


def _restore(arguments: Arguments) -> None:
    """Append the CSV backups `<table>.csv` of a folder to the source tables, each file once."""
    backup_paths = {
        name: f"{arguments.backups}/{name}.csv" for name in arguments.tables
    }
    restore_files(
        backup_paths, _get_warehouse(arguments), not arguments.one_line_records
    )


def _extract(arguments: Arguments) -> None:
    """Score the source tables, record the scores, and stage the tables if all pass."""
    policy = daily.GatePolicy(pass_mark=arguments.pass_mark)
    sources = _read_sources(arguments)
    warehouse = _get_warehouse(arguments)
    daily.extract(
        sources, warehouse, arguments.run_date, policy, _get_target(arguments)
    )


def _transform(arguments: Arguments) -> None:
    """Summarize a run date's staged tables."""
    daily.transform(_get_warehouse(arguments), arguments.run_date)


def _load(arguments: Arguments) -> None:
    """Publish a run date's summary to the load log and the mart."""
    daily.load(
        _get_warehouse(arguments),
        arguments.run_date,
        _get_target(arguments),
        arguments.version,
    )


def _run(arguments: Arguments) -> None:
    """Extract, transform and load for one run date."""
    daily.run_daily(
        _read_sources(arguments),
        _get_warehouse(arguments),
        arguments.run_date,
        policy=daily.GatePolicy(pass_mark=arguments.pass_mark),
        target=_get_target(arguments),
        version=arguments.version,
        resume=arguments.resume,
    )


def _rebuild(arguments: Arguments) -> None:
    """Rebuild the mart from its whole load log."""
    for mart in _get_target(arguments).marts(_get_warehouse(arguments)):
        mart.rebuild()


def _repair(arguments: Arguments) -> None:
    """Replace a range of the mart's dates by the figures of a run date's summary."""
    warehouse = _get_warehouse(arguments)
    summary = warehouse.results.read(arguments.run_date, SUMMARY_TABLE)
    for mart in _get_target(arguments).marts(warehouse):
        mart.repair(
            summary, arguments.first, arguments.last, epoch_seconds(arguments.run_date)
        )


def _stream(arguments: Arguments) -> None:
    """Run a streaming job on the Parquet files of an inbox folder, resuming where it stopped."""
    warehouse = _get_warehouse(arguments)
    schema = MART_SCHEMA if arguments.job == "mart" else FEED_SCHEMA
    stream = runner.read_file_stream(warehouse.spark, arguments.inbox, schema)
    job = _build_streaming_job(arguments, warehouse)
    checkpoint = warehouse.checkpoint(arguments.job)
    query = runner.start(
        job, stream, checkpoint, arguments.every, arguments.state_partitions
    )
    query.awaitTermination()


def _query(arguments: Arguments) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    query = get_all_queries()[arguments.name]
    if arguments.warehouse:
        if "warehouse" not in inspect.signature(query).parameters:
            raise argparse.ArgumentError(None, f"{arguments.name} takes no --warehouse")
        query = partial(
            query, warehouse=Warehouse(_get_session(arguments), arguments.warehouse)
        )
    result = query(_get_session(arguments), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _list(_arguments: Arguments) -> None:
    """Name and describe the ready-made queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_session(arguments: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"tillbook {arguments.command}"
    )


def _get_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(
        _get_session(arguments), arguments.warehouse, arguments.catalog_prefix
    )


def _read_sources(arguments: Arguments) -> dict[str, DataFrame]:
    spark = _get_session(arguments)
    if arguments.source_folder:
        return read_named_tables(spark, arguments.source_folder, arguments.tables)
    if database := _get_database(arguments, "source"):
        overrides = dict(arguments.table_schema)
        schemas = {
            name: overrides.get(name, arguments.source_schema)
            for name in arguments.tables
        }
        return read_sources(spark, database, schemas, arguments.source_connections)
    return {
        name: _get_warehouse(arguments).source_table(name).read()
        for name in arguments.tables
    }


def _get_target(arguments: Arguments) -> daily.Target:
    return daily.Target(arguments.target, _get_database(arguments, "sink"))


def _get_database(arguments: Arguments, role: str) -> Database | None:
    url, driver, user, options = (
        getattr(arguments, f"{role}_{suffix}")
        for suffix in ("url", "class", "user", "option")
    )
    if not url:
        return None
    if not driver:
        raise argparse.ArgumentError(None, f"--{role}-url needs --{role}-class")
    return Database(
        url, driver, user, os.environ.get(PASSWORD_ENV_VARS[role]), dict(options)
    )


def _build_streaming_job(
    arguments: Arguments, warehouse: Warehouse
) -> runner.StreamingJob:
    outputs = FeedOutputs.of(warehouse)
    if arguments.job == "summary":
        if not arguments.dimensions:
            raise argparse.ArgumentError(None, "the summary job needs --dimensions")
        items, times = read_tables(
            warehouse.spark, arguments.dimensions, "dim_item", "dim_time"
        )
        return partial(
            jobs.maintain_summary, items=items, times=times, summary=outputs.daily
        )
    return {
        "lines": partial(jobs.land_feed, lines=outputs.lines),
        "scores": partial(jobs.maintain_day_scores, scores=outputs.day_scores),
        "silences": partial(jobs.maintain_silences, silences=outputs.silences),
        "mart": partial(jobs.maintain_mart, mart=warehouse.mart(arguments.target)),
    }[arguments.job]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Quality-gated retail reporting."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    options_by_handler = {
        _restore: [_warehouse_options, _backup_options],
        _extract: [
            _warehouse_options,
            _run_date_option,
            _source_options,
            _sink_options,
        ],
        _transform: [_warehouse_options, _run_date_option],
        _load: [_warehouse_options, _run_date_option, _sink_options, _version_option],
        _run: [
            _warehouse_options,
            _run_date_option,
            _source_options,
            _sink_options,
            _version_option,
            _resume_option,
        ],
        _rebuild: [_warehouse_options, _sink_options],
        _repair: [_warehouse_options, _run_date_option, _sink_options, _range_options],
        _stream: [_warehouse_options, _target_option, _stream_options],
        _query: [_query_options],
        _list: [],
    }
    for handler, option_groups in options_by_handler.items():
        name = handler.__name__.lstrip("_")
        help_text = handler.__doc__
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(handler=handler)
        for add_options in option_groups:
            add_options(command)
    return parser


def _warehouse_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="root folder of all stored tables"
    )
    command.add_argument(
        "--catalog-prefix",
        help="also register the tables in the catalog, with this name prefix",
    )


def _run_date_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--run-date", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )


def _target_option(command: argparse.ArgumentParser) -> None:
    command.add_argument("--target", default=SUMMARY_TABLE, help="name of the mart")


def _sink_options(command: argparse.ArgumentParser) -> None:
    _target_option(command)
    sink = command.add_argument_group(
        "sink", "a database that keeps scores, log and mart as well"
    )
    sink.add_argument("--sink-url", help="JDBC URL")
    _add_connection_options(sink.add_argument, "sink")


def _resume_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--resume", action="store_true", help="reuse finished staging snapshots"
    )


def _range_options(command: argparse.ArgumentParser) -> None:
    for bound in ("first", "last"):
        command.add_argument(
            f"--{bound}", required=True, type=date.fromisoformat, help="inclusive"
        )


def _backup_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--backups", required=True, help="folder of the CSV backups")
    command.add_argument(
        "--tables", nargs="+", choices=SOURCE_SCHEMAS, default=[*SOURCE_SCHEMAS]
    )
    command.add_argument(
        "--one-line-records",
        action="store_true",
        help="no text holds a line break, so a large file can be split between tasks",
    )


def _source_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--tables", nargs="+", choices=SOURCE_SCHEMAS, default=SUMMARY_SOURCES
    )
    command.add_argument(
        "--pass-mark", type=float, default=PASS_MARK, help="lowest passing score"
    )
    source = command.add_argument_group(
        "source", "by default the warehouse's restored tables"
    )
    location = source.add_mutually_exclusive_group()
    location.add_argument("--source-folder", help="folder of <table>.parquet tables")
    location.add_argument("--source-url", help="JDBC URL")
    _add_connection_options(source.add_argument, "source")
    source.add_argument("--source-schema", default="public")
    source.add_argument(
        "--table-schema",
        nargs=2,
        metavar=("TABLE", "SCHEMA"),
        action="append",
        default=[],
        help="for a table that lies in another schema",
    )
    source.add_argument(
        "--source-connections", type=int, default=CONNECTIONS, help="per table"
    )


def _version_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--version", type=int, help="by default the run date in epoch seconds"
    )


def _add_connection_options(add_option: Callable, role: str) -> None:
    add_option(f"--{role}-class", help="name of the database's JDBC class")
    add_option(f"--{role}-user", help=f"its password is ${PASSWORD_ENV_VARS[role]}")
    add_option(
        f"--{role}-option",
        nargs=2,
        metavar=("NAME", "VALUE"),
        action="append",
        default=[],
        help="any other option of Spark's JDBC source, such as createTableOptions",
    )


def _stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "job", choices=["lines", "summary", "scores", "silences", "mart"]
    )
    command.add_argument(
        "--inbox", required=True, help="feed files, or load log files for 'mart'"
    )
    command.add_argument(
        "--dimensions", help="folder with dim_item and dim_time, for 'summary'"
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command.add_argument(
        "--state-partitions", type=int, help="fixed by the job's first start"
    )


def _query_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see `tillbook list`"
    )
    command.add_argument(
        "--data", required=True, help="folder of <table>.parquet tables"
    )
    command.add_argument(
        "--warehouse", help="where a query that writes named tables keeps them"
    )
    command.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
