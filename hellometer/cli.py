"""Run the jobs, streams and named queries from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime
from inspect import signature

from pyspark.sql import SparkSession

from hellometer.functions.clients import FINGERPRINT_MODES
from hellometer.named_queries import discover_queries
from hellometer.periods import as_day
from hellometer.plans import (
    arrivals,
    daily,
    dev_tools,
    export,
    ingest,
    monthly,
    refresh,
    registry,
)
from hellometer.session import build_session
from hellometer.sources.dump import read_export
from hellometer.sources.tables import find_superseded_paths
from hellometer.sources.warehouse import Warehouse
from hellometer.streaming.launch import FEEDS, launch_feed


def main(argv: Sequence[str] | None = None) -> str | None:
    """Run a command and return an error message, or None on success."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:36}{query.__doc__.splitlines()[0]}")
        return None
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hellometer").setLevel(logging.INFO)
    try:
        return options.run(build_session(), options)
    except ValueError as error:
        return str(error)


def _run_refresh(spark: SparkSession, options: Namespace) -> str | None:
    refresh_args = (
        options.jobs,
        options.namespace,
        options.overlap_days,
        options.registry,
    )
    failures = refresh.run_refresh(
        _build_warehouse(spark, options), options.output, options.as_of, *refresh_args
    )
    return (
        "\n".join(
            f"the {job} job failed: {failure}" for job, failure in failures.items()
        )
        or None
    )


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    backfill_args = (
        _build_warehouse(spark, options),
        options.output,
        options.start,
        options.end,
    )
    if options.job == "daily":
        daily.backfill_daily(*backfill_args, resume=options.resume)
    elif options.job == "monthly":
        monthly.backfill_monthly(*backfill_args, options.fingerprint, options.wait_days)
    else:
        dev_tools.backfill_dev_tools(*backfill_args)


def _run_sync(spark: SparkSession, options: Namespace) -> None:
    arrivals.sync_daily(_build_warehouse(spark, options), options.output, options.as_of)


def _run_migrate(spark: SparkSession, options: Namespace) -> None:
    warehouse = _build_warehouse(spark, options)
    lake = ingest.migrate_to_lake(
        warehouse.batches, warehouse.dump_lines, options.output
    )
    if options.namespace:
        lake.expose(options.namespace)


def _run_export(spark: SparkSession, options: Namespace) -> None:
    for path in export.export_history(spark, options.output, options.months).paths(
        options.months
    ):
        print(path)


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    for spec in (registry.REGISTRY, arrivals.SYNC_CHANGES):
        spec.open(spark, options.output).compact()


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    ingest.ingest_export(read_export(spark, options.export), options.output)
    ingest.read_ingest_status(spark, options.output).groupBy("status").count().show()


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    launch_feed(
        options.name, _build_warehouse(spark, options), options.output, options.every
    ).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> str | None:
    query = discover_queries()[options.name]
    param_names = ("output", "as_of", "billing_start", "start", "end", "overlap_days")
    query_kwargs = {
        name: value
        for name in param_names
        if (value := getattr(options, name)) is not None
    }
    if unsupported_params := query_kwargs.keys() - signature(query).parameters.keys():
        return f"{options.name} takes no {' or '.join(sorted(unsupported_params))}"
    result_df = query(spark, options.input, **query_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)
    return None


def _run_superseded(spark: SparkSession, options: Namespace) -> None:
    for path in find_superseded_paths(spark, options.output):
        print(path)


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(
        spark, options.input, options.format, dict(options.path), dict(options.table)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hellometer",
        description=__doc__,
        epilog="Days are yyyy-MM-dd or yyyyMMdd.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder of the result tables"
    )
    job_parser = ArgumentParser(add_help=False, parents=[output_parser])
    job_parser.add_argument("--input", help="folder of the input tables")
    job_parser.add_argument("--format", default="parquet", help="their file format")
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    job_parser.add_argument(
        "--path",
        metavar="INPUT=PATH",
        help="read one input from another place",
        **key_value_kwargs,
    )
    job_parser.add_argument(
        "--table",
        metavar="INPUT=NAME",
        help="read one input from a table of the catalogue",
        **key_value_kwargs,
    )
    as_of_parser = ArgumentParser(add_help=False, parents=[job_parser])
    as_of_parser.add_argument(
        "--as-of",
        type=as_day,
        default=datetime.now(UTC).date(),
        help="default: today, UTC",
    )

    command = subparsers.add_parser(
        "refresh", parents=[as_of_parser], help="run the regular jobs"
    )
    command.add_argument(
        "--jobs", nargs="+", choices=refresh.JOBS, default=list(refresh.JOBS)
    )
    command.add_argument(
        "--namespace",
        help="make the results readable by name in this namespace of the catalogue",
    )
    command.add_argument(
        "--overlap-days",
        type=int,
        default=0,
        help="daily: load this many complete days again",
    )
    command.add_argument(
        "--registry",
        action="store_true",
        help="connectors: take first uses from the registry",
    )
    command.set_defaults(run=_run_refresh)

    command = subparsers.add_parser(
        "sync",
        parents=[as_of_parser],
        help="merge newly stored batches into the daily tables",
    )
    command.set_defaults(run=_run_sync)

    command = subparsers.add_parser(
        "migrate",
        parents=[job_parser],
        help="move source and export into one flat lake table",
    )
    command.add_argument(
        "--namespace",
        help="make the lake readable by name in this namespace of the catalogue",
    )
    command.set_defaults(run=_run_migrate)

    command = subparsers.add_parser(
        "export",
        parents=[output_parser],
        help="write the monthly history as JSON documents",
    )
    command.add_argument(
        "--months", nargs="+", type=as_day, help="their first days; default: all"
    )
    command.set_defaults(run=_run_export)

    command = subparsers.add_parser(
        "compact",
        parents=[output_parser],
        help="merge the folders that batch jobs have appended",
    )
    command.set_defaults(run=_run_compact)

    command = subparsers.add_parser(
        "backfill",
        parents=[job_parser],
        help="load or reload a range of days or months",
    )
    command.add_argument("job", choices=["daily", "monthly", "dev_tools"])
    command.add_argument("--start", type=as_day, required=True, help="first day")
    command.add_argument("--end", type=as_day, required=True, help="day after the last")
    command.add_argument(
        "--resume", action="store_true", help="daily: skip the days that are complete"
    )
    command.add_argument(
        "--wait-days",
        type=int,
        default=0,
        help="monthly: also take rows that came this late",
    )
    command.add_argument(
        "--fingerprint",
        choices=FINGERPRINT_MODES,
        default="all",
        help="monthly: 'any' excludes the unwanted client",
    )
    command.set_defaults(run=_run_backfill)

    command = subparsers.add_parser(
        "stream", parents=[job_parser], help="keep a table current from arriving files"
    )
    command.add_argument("name", choices=FEEDS)
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    command.set_defaults(run=_run_stream)

    command = subparsers.add_parser(
        "ingest",
        parents=[output_parser],
        help="read a JSON-lines export of handshake batches",
    )
    command.add_argument("export", help="its file or folder")
    command.set_defaults(run=_run_ingest)

    command = subparsers.add_parser("query", help="run a named query")
    command.add_argument("name", choices=discover_queries(), metavar="name")
    command.add_argument(
        "--input", required=True, help="folder of the input tables, as Parquet"
    )
    command.add_argument("--output", help="folder for the tables that the query stores")
    for option in ("--as-of", "--billing-start", "--start", "--end"):
        command.add_argument(option, type=as_day)
    command.add_argument("--overlap-days", type=int)
    command.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    command.set_defaults(run=_run_query)

    command = subparsers.add_parser(
        "superseded",
        parents=[output_parser],
        help="list the folders that no table uses any more",
    )
    command.set_defaults(run=_run_superseded)
    return parser
