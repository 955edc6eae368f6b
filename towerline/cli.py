"""Command-line entry point: ``python -m towerline <job> ...`` or ``... query <name>``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from towerline.commands import COMMANDS
from towerline.days import Days, Hours
from towerline.deployment import Deployment
from towerline.errors import MissingInputError
from towerline.jobs.bandwidth import CLEANING_RULES
from towerline.jobs.link_analyses import ANALYSES
from towerline.plans.counters import HOURLY, QUARTER_HOURLY
from towerline.queries import (
    access,
    catalog,
    counters,
    database,
    interfaces,
    latency,
    links,
    sessions,
    stages,
)
from towerline.scratch import staging_scope
from towerline.session import build_session
from towerline.streaming.session_feed import MAX_MESSAGES

log = logging.getLogger(__name__)

# EX_TEMPFAIL from sysexits.h: a temporary failure that the caller should retry.
EXIT_MISSING_INPUT = 75


def day_range(text: str) -> Days:
    first, _, last = text.partition("..")
    return Days(date.fromisoformat(first), date.fromisoformat(last or first))


def hour_range(text: str) -> Hours:
    first, _, last = text.partition("..")
    return Hours(datetime.fromisoformat(first), datetime.fromisoformat(last or first))


_PERIOD_OPTIONS = {
    "--days": {
        "type": day_range,
        "help": "2025-04-05 or 2025-04-01..2025-04-07; default: all",
    },
    "--hours": {
        "type": hour_range,
        "help": "2025-04-05T10 or 2025-04-05T10..2025-04-05T12",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "work the feed's lag behind this time",
    },
}
_OTHER_OPTIONS = {
    "--minutes": {"type": int, "choices": (QUARTER_HOURLY, HOURLY), "required": True},
    "--rules": {
        "choices": tuple(CLEANING_RULES),
        "default": "v2",
        "help": "the cleaning rules",
    },
    "--from-warehouse": {
        "action": "store_true",
        "help": "read what earlier jobs stored",
    },
    "--keep-replays": {
        "action": "store_true",
        "help": "append instead of inserting new ids",
    },
    "--max-messages": {
        "type": int,
        "default": MAX_MESSAGES,
        "help": "the most messages per batch",
    },
    "--analysis": {"choices": tuple(ANALYSES), "required": True},
    "--fail-on-alarm": {
        "action": "store_true",
        "help": "exit with an error if there is an alarm",
    },
    "--remember": {
        "help": "suppress replays only this long, such as '3 days'; default: for ever"
    },
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = (
        access,
        catalog,
        counters,
        database,
        interfaces,
        latency,
        links,
        sessions,
        stages,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(site: Deployment, args: Namespace) -> None:
    """Run a query over all feeds and print the result or write it as Parquet."""
    result_df = discover_queries()[args.name](site.spark, site.feeds)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument("--config", type=Path, help="a deployment file")
    common.add_argument("--feeds", help="the folder of raw Parquet feeds")
    common.add_argument("--warehouse", help="the folder for everything that jobs store")

    parser = ArgumentParser(
        prog="towerline", description="Network performance jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, parents=[common], help=command.action.__doc__
        )
        job_parser.set_defaults(action=command.action)
        period_options = [
            option for option in command.options if option in _PERIOD_OPTIONS
        ]
        period_group = (
            job_parser.add_mutually_exclusive_group() if period_options else job_parser
        )
        for option in command.options:
            if option in period_options:
                period_group.add_argument(option, **_PERIOD_OPTIONS[option])
            else:
                job_parser.add_argument(option, **_OTHER_OPTIONS[option])

    query_parser = subparsers.add_parser(
        "query", parents=[common], help=run_query.__doc__
    )
    query_parser.set_defaults(action=run_query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and return its exit code, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = spark or build_session()
    deployment = Deployment.load(
        spark, args.config, feeds=args.feeds, warehouse=args.warehouse
    )
    try:
        with staging_scope():
            args.action(deployment, args)
    except MissingInputError as error:
        log.error("%s", error)
        return EXIT_MISSING_INPUT
    return 0
