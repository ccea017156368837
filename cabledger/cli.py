"""Command-line interface. Run ``python -m cabledger --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabledger.catalog import discover_queries
from cabledger.feeds import FARES, FEEDS, TRIPS
from cabledger.plans.ingest import import_tables
from cabledger.plans.layout import OutputPaths
from cabledger.plans.monthly_job import run_monthly_job
from cabledger.plans.publish import LossError, get_month_status, read_rides
from cabledger.plans.retention import RETENTION_MONTHS, redact_departed_drivers
from cabledger.plans.warehouse import Warehouse
from cabledger.session import build_session
from cabledger.sources.csv_feed import watch_feed, watch_files
from cabledger.sources.landing import LandingError
from cabledger.streaming import cleaning, matching, sessions, totals

# Maps each streaming job name to its start function and input feeds.
STREAMS = {
    "clean-trips": (cleaning.start_clean_trip_files, [TRIPS]),
    "distinct-fares": (cleaning.start_distinct_fares, [FARES]),
    "audit": (totals.start_live_audit, FEEDS),
    "slot-demand": (totals.start_slot_demand, [TRIPS]),
    "last-pickups": (totals.start_last_pickups, [TRIPS]),
    "merge": (matching.start_live_merge, FEEDS),
    "awaiting-fare": (matching.start_awaiting_fare, FEEDS),
    "sessions": (sessions.start_sessions, [TRIPS]),
}

_INPUT_HELP = f"folder with the subfolders {TRIPS.name} and {FARES.name}"
_ROWS_TO_SHOW = 50


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _run_command(options: argparse.Namespace) -> None:
    months = run_monthly_job(
        _create_session(options),
        options.input_dir,
        options.output_dir,
        incremental=options.incremental or bool(options.redo),
        redo=options.redo,
        max_removed_pct=options.max_removed_pct,
        months_per_step=options.months_per_step,
    )
    print(
        f"Published months: {', '.join(map(str, months))}" if months else "Nothing new."
    )


def _status_command(options: argparse.Namespace) -> None:
    status_df = get_month_status(
        _create_session(options), OutputPaths(options.output_dir)
    )
    status_df.orderBy("month").show(status_df.count())


def _erase_command(options: argparse.Namespace) -> None:
    months = redact_departed_drivers(
        _create_session(options),
        OutputPaths(options.output_dir),
        options.retention_months,
    )
    print(
        f"Rewritten months: {', '.join(map(str, months))}"
        if months
        else "Nobody to erase."
    )


def _warehouse_command(options: argparse.Namespace) -> None:
    rides_df = read_rides(
        _create_session(options), OutputPaths(options.output_dir), options.months
    )
    Warehouse(options.warehouse_dir).load(rides_df, options.months)


def _import_command(options: argparse.Namespace) -> None:
    import_tables(_create_session(options), options.input_dir, options.data_dir)


def _list_command(options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _query_command(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    query_kwargs = {"output_dir": options.output_dir} if writes_tables else {}
    result_df = query(_create_session(options), options.data_dir, **query_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(_ROWS_TO_SHOW)


def _watch_command(options: argparse.Namespace) -> None:
    start_job, feeds = STREAMS[options.job]
    spark = _create_session(options)
    read_stream = (
        watch_files if start_job is cleaning.start_clean_trip_files else watch_feed
    )
    streams = (
        read_stream(
            spark, f"{options.input_dir}/{feed.name}", feed, options.files_per_batch
        )
        for feed in feeds
    )
    start_job(*streams, options.output_dir, options.interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cabledger", description="Process cab trips and fares."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run_cmd = commands.add_parser(
        "run", help="clean, merge, publish and audit the monthly files"
    )
    run_cmd.add_argument("input_dir", help=_INPUT_HELP)
    run_cmd.add_argument(
        "output_dir", help="folder of the merged table and the audit log"
    )
    run_cmd.add_argument(
        "--incremental", action="store_true", help="do only the unfinished months"
    )
    run_cmd.add_argument(
        "--redo",
        type=int,
        nargs="+",
        default=(),
        metavar="N",
        help="do these months again too",
    )
    run_cmd.add_argument(
        "--max-removed-pct",
        type=float,
        metavar="P",
        help="stop at a file that would lose more",
    )
    run_cmd.add_argument(
        "--months-per-step", type=int, metavar="N", help="do at most N at once"
    )
    run_cmd.set_defaults(handle=_run_command)

    erase_cmd = commands.add_parser(
        "erase", help="erase departed drivers' ids from the merged table"
    )
    erase_cmd.add_argument("output_dir")
    erase_cmd.add_argument(
        "--retention-months", type=int, default=RETENTION_MONTHS, metavar="N"
    )
    erase_cmd.set_defaults(handle=_erase_command)

    warehouse_cmd = commands.add_parser(
        "warehouse", help="load published months into a star schema"
    )
    warehouse_cmd.add_argument("output_dir")
    warehouse_cmd.add_argument("warehouse_dir")
    warehouse_cmd.add_argument("months", type=int, nargs="+")
    warehouse_cmd.set_defaults(handle=_warehouse_command)

    status_cmd = commands.add_parser(
        "status", help="show the finished months and their sizes"
    )
    status_cmd.add_argument("output_dir")
    status_cmd.set_defaults(handle=_status_command)

    import_cmd = commands.add_parser(
        "import", help="convert the files to the tables that queries read"
    )
    import_cmd.add_argument("input_dir", help=_INPUT_HELP)
    import_cmd.add_argument("data_dir")
    import_cmd.set_defaults(handle=_import_command)

    commands.add_parser("list", help="list the queries").set_defaults(
        handle=_list_command
    )

    query_cmd = commands.add_parser(
        "query", help="run a check, report or model on a data folder"
    )
    query_cmd.add_argument("name", choices=discover_queries(), metavar="name")
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    query_cmd.add_argument(
        "--output-dir", help="folder for the tables that the query publishes"
    )
    query_cmd.set_defaults(handle=_query_command)

    watch_cmd = commands.add_parser(
        "watch", help="keep a table current while files arrive"
    )
    watch_cmd.add_argument("job", choices=STREAMS)
    watch_cmd.add_argument("input_dir", help=_INPUT_HELP)
    watch_cmd.add_argument("output_dir", help="folder for this job alone")
    watch_cmd.add_argument(
        "--interval", help="keep running, with a batch every '5 minutes' or so"
    )
    watch_cmd.add_argument("--files-per-batch", type=int, metavar="N")
    watch_cmd.set_defaults(handle=_watch_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        options.handle(options)
    except (LandingError, LossError) as error:
        print(f"Stopped: {error}", file=sys.stderr)
        return 1
    return 0
