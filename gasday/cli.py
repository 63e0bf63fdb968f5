"""Command-line interface. See `python -m gasday --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import os
import typing
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from gasday.feeds import PRICES, VOLUMES
from gasday.jobs.daily import run_daily
from gasday.jobs.dashboard import refresh_dashboard
from gasday.jobs.ingest import copy_history, copy_markets
from gasday.operators.load_windows import build_scheduled_runs
from gasday.plans.catalog import discover_queries
from gasday.schemas import FEED_RESPONSES
from gasday.session import build_session
from gasday.sources.data_folder import query_raw_tables, read_markets, read_table
from gasday.sources.service import FeedService, request_ticket
from gasday.sources.warehouse import Warehouse
from gasday.streaming.loading import start_mart
from gasday.streaming.runtime import read_parquet_stream


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gasday", description="Daily gas market feeds on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    query_options = argparse.ArgumentParser(add_help=False)
    query_options.add_argument(
        "--out", help="write the result to this new folder, instead of showing it"
    )
    query_options.add_argument(
        "--set", action="append", default=[], type=_parse_setting, metavar="NAME=VALUE"
    )

    retention_options = argparse.ArgumentParser(add_help=False)
    retention_options.add_argument(
        "--keep",
        type=lambda hours: timedelta(hours=float(hours)),
        metavar="HOURS",
        help="free the versions that were superseded at least this long ago",
    )

    commands.add_parser("list", help="describe the named queries").set_defaults(
        command=_list_queries
    )

    run = commands.add_parser(
        "run", parents=[query_options], help="run a named query on a data folder"
    )
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument("data_dir")
    run.set_defaults(command=_run_query)

    sql = commands.add_parser(
        "sql", parents=[query_options], help="query raw_prices and raw_volumes"
    )
    sql.add_argument("text")
    sql.add_argument("data_dir")
    sql.set_defaults(command=_run_sql)

    daily = commands.add_parser(
        "daily",
        parents=[retention_options],
        help="ingest both feeds, refresh the mart and dashboard",
    )
    daily.add_argument(
        "data_dir", help="holds load_runs or markets, and any landed feed_responses"
    )
    daily.add_argument("warehouse")
    daily.add_argument(
        "--day", type=date.fromisoformat, help="run all markets for this day"
    )
    daily.add_argument(
        "--backfill", action="store_true", help="with --day, reload 360 days too"
    )
    daily.add_argument(
        "--with-history", action="store_true", help="start from its raw tables"
    )
    daily.add_argument("--fetch", nargs=2, metavar=("PRICES_URL", "VOLUMES_URL"))
    daily.add_argument(
        "--login", metavar="URL", help="log in instead of using GASDAY_TICKET"
    )
    daily.add_argument(
        "--views", metavar="DATABASE", help="expose the dashboard as catalog views"
    )
    daily.set_defaults(command=_run_daily_job)

    follow = commands.add_parser(
        "follow",
        parents=[retention_options],
        help="keep the mart current as responses land",
    )
    follow.add_argument("landing", help="a folder of Parquet files with responses")
    follow.add_argument("warehouse")
    follow.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    follow.set_defaults(command=_run_streaming_job)
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:27}{inspect.getdoc(query)}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.query]
    type_hints = typing.get_type_hints(query)
    allowed = list(inspect.signature(query).parameters)[2:]
    if unknown := [name for name, _ in arguments.set if name not in allowed]:
        raise SystemExit(
            f"{arguments.query} has no setting {unknown[0]!r}; it has {allowed}"
        )
    settings = {
        name: _cast_setting(text, type_hints[name]) for name, text in arguments.set
    }
    _write_or_show(
        query(build_session(), arguments.data_dir, **settings), arguments.out
    )


def _run_sql(arguments: argparse.Namespace) -> None:
    parameters = dict(arguments.set)
    result = query_raw_tables(
        build_session(), arguments.data_dir, arguments.text, parameters
    )
    _write_or_show(result, arguments.out)


def _run_daily_job(arguments: argparse.Namespace) -> int:
    """Run the daily job. Return exit code 1 if any run failed, so that a scheduler can retry."""
    spark = build_session()
    data_dir = arguments.data_dir
    if arguments.day:
        runs = build_scheduled_runs(
            read_markets(spark, data_dir), arguments.day, arguments.backfill
        )
    else:
        runs = read_table(spark, data_dir, "load_runs")
    if arguments.fetch:
        urls = dict(zip((PRICES.name, VOLUMES.name), arguments.fetch))
        source = FeedService(urls, _get_auth_ticket(arguments.login))
    else:
        source = read_table(spark, data_dir, "feed_responses")

    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.with_history:
        copy_history(warehouse, data_dir)
    copy_markets(warehouse, data_dir)
    status_counts = dict(
        run_daily(warehouse, runs, source).groupBy("status").count().collect()
    )
    refresh_dashboard(warehouse)
    if arguments.views:
        warehouse.dashboard.expose(arguments.views)
    if arguments.keep is not None:
        for table in (warehouse.mart, warehouse.dashboard):
            for folder in table.versions.free(arguments.keep):
                print(f"no longer needed: {folder}")
    print(
        f"{status_counts.get('succeeded', 0)} runs succeeded, {status_counts.get('failed', 0)} failed"
    )
    return int("failed" in status_counts)


def _run_streaming_job(arguments: argparse.Namespace) -> None:
    spark = build_session()
    responses = read_parquet_stream(spark, arguments.landing, FEED_RESPONSES)
    warehouse = Warehouse(spark, arguments.warehouse)
    start_mart(
        warehouse, responses, arguments.every, retention=arguments.keep
    ).awaitTermination()


def _get_auth_ticket(login_url: str | None) -> str:
    if login_url:
        return request_ticket(
            login_url, _get_secret("GASDAY_USERNAME"), _get_secret("GASDAY_PASSWORD")
        )
    return _get_secret("GASDAY_TICKET")


def _get_secret(name: str) -> str:
    if name not in os.environ:
        raise SystemExit(f"set the environment variable {name}")
    return os.environ[name]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _cast_setting(text: str, type_hint: object) -> object:
    """Cast a setting to its parameter's annotated type. Naive datetimes are treated as UTC."""
    types = typing.get_args(type_hint) or (type_hint,)
    if datetime in types:
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if date in types:
        return date.fromisoformat(text)
    if any(typing.get_origin(candidate) is Mapping for candidate in types):
        return json.loads(text)
    return json.loads(text.lower()) if int in types or bool in types else text


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show(truncate=False)
