"""Clickstream and ad-click analytics for a web shop."""

from __future__ import annotations

import importlib
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from footfall.functions.times import UTC
from footfall.jobs.reports import offline_reports_job, top_products_per_area
from footfall.jobs.warehouse import load_tables, run_report
from footfall.plans.fraud import BAN_THRESHOLD
from footfall.session import build_session
from footfall.sinks.key_value import KeyValueMirror
from footfall.sinks.reports import JdbcReports, ParquetReports, ReportStore
from footfall.sources.ad_log import stream_kafka, with_clock_ticks
from footfall.sources.conditions import STANDARD_CONDITIONS
from footfall.sources.schemas import AD_LOG, PRIOR_BANS
from footfall.sources.tables import read_table, stream_table
from footfall.streaming.bans import request_bans
from footfall.streaming.job import DEFAULT_TRIGGER_INTERVAL
from footfall.streaming.realtime import RealtimeJob

PASSWORD_ENV_VAR = "FOOTFALL_JDBC_PASSWORD"
MAX_DISPLAY_ROWS = 200


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        _show(result)


def _create_report_store(spark: SparkSession, args: Namespace) -> ReportStore:
    if args.output:
        return ParquetReports(spark, args.output)
    login = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return JdbcReports(
        spark, args.jdbc_url, {key: value for key, value in login.items() if value}
    )


def _redis_mirror(url: str) -> KeyValueMirror:
    try:
        from redis import Redis
    except ImportError as error:
        raise ArgumentTypeError(
            "needs the redis package, also on the executors"
        ) from error
    return KeyValueMirror(partial(Redis.from_url, url))


def _query_function(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.rpartition(".")
    try:
        return getattr(importlib.import_module(f"footfall.{module}"), function)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(f"no query {name!r}; QUERIES.md lists them") from error


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the four shop tables into a catalog database."""
    load_tables(spark, args.source, args.database)


def reports(spark: SparkSession, args: Namespace) -> None:
    """Store the category, session and page-conversion reports."""
    _show(
        offline_reports_job(
            spark, args.source, args.conditions, _create_report_store(spark, args)
        )
    )


def top_products(spark: SparkSession, args: Namespace) -> None:
    """Store each area's most clicked products."""
    _show(top_products_per_area(spark, args.source, _create_report_store(spark, args)))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a report given as SQL over the four shop tables."""
    _write_or_show(run_report(spark, args.source, args.report), args.output)


def realtime(spark: SparkSession, args: Namespace) -> None:
    """Keep the five ad views current."""
    prior_bans = (
        None if args.no_prior_bans else read_table(spark, args.source, PRIOR_BANS)
    )
    job = RealtimeJob(
        spark,
        args.folder,
        prior_bans,
        args.gate,
        args.threshold,
        args.redis,
        args.time_zone,
    )
    if args.kafka:
        records = stream_kafka(spark, args.kafka, args.topic)
    else:
        records = stream_table(spark, args.source, AD_LOG, args.files_per_batch)
    if args.wall_clock:
        records = with_clock_ticks(records)
    if args.once:
        _show(job.catch_up(records).groupBy("store_key").count().orderBy("store_key"))
    else:
        job.start(records, interval=args.interval).awaitTermination()


def ban(spark: SparkSession, args: Namespace) -> None:
    """Ban users from the real-time job's next batch on, whether it runs or not."""
    request_bans(
        spark.range(1).select(explode(lit(args.uid)).alias("uid")), args.folder
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run any query with its default parameters."""
    _write_or_show(args.query(spark, args.source), args.output)


def build_parser() -> ArgumentParser:
    """The command line's arguments. ``run`` is the chosen command."""
    parser = ArgumentParser(prog="footfall", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        arguments = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        arguments.add_argument(
            "source", help="folder of Parquet tables, or catalog:<database>"
        )
        arguments.set_defaults(run=run)
        return arguments

    def report_command(
        run: Callable[[SparkSession, Namespace], None],
    ) -> ArgumentParser:
        arguments = command(run)
        target = arguments.add_mutually_exclusive_group(required=True)
        target.add_argument("--output", help="folder for the report tables")
        target.add_argument("--jdbc-url", help="database for the report tables")
        arguments.add_argument(
            "--jdbc-user", help=f"its password is read from {PASSWORD_ENV_VAR}"
        )
        return arguments

    command(load).add_argument("database")
    report_command(reports).add_argument(
        "--conditions", default=STANDARD_CONDITIONS, help="JSON"
    )
    report_command(top_products)

    arguments = command(sql)
    arguments.add_argument("report", help="SQL text")
    arguments.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )

    arguments = command(realtime)
    arguments.add_argument(
        "folder", help="where the views and the job's progress are kept"
    )
    arguments.add_argument(
        "--gate", action="store_true", help="leave out banned users' clicks"
    )
    arguments.add_argument("--threshold", type=int, default=BAN_THRESHOLD)
    arguments.add_argument(
        "--no-prior-bans", action="store_true", help="start with nobody banned"
    )
    arguments.add_argument("--interval", default=DEFAULT_TRIGGER_INTERVAL)
    arguments.add_argument(
        "--time-zone", default=UTC, help="zone of the days and minutes"
    )
    arguments.add_argument(
        "--files-per-batch", type=int, help="for files in arrival order"
    )
    arguments.add_argument(
        "--wall-clock", action="store_true", help="slide the hour while idle"
    )
    arguments.add_argument("--once", action="store_true", help="catch up, then stop")
    arguments.add_argument("--kafka", metavar="SERVERS", help="read the log from Kafka")
    arguments.add_argument("--topic", default=AD_LOG)
    arguments.add_argument(
        "--redis", metavar="URL", type=_redis_mirror, help="mirror the views"
    )

    arguments = commands.add_parser("ban", help=ban.__doc__, description=ban.__doc__)
    arguments.add_argument("folder", help="the folder of the real-time job")
    arguments.add_argument("uid", type=int, nargs="+")
    arguments.set_defaults(run=ban)

    arguments = command(query)
    arguments.add_argument(
        "query", type=_query_function, help="such as plans.users.buyer_scores"
    )
    arguments.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    args.run(build_session(), args)
