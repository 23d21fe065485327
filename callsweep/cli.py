"""The command line. Exit status: 0 done, 2 bad usage, 3 policy rejected, 4 some job failed."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from callsweep import commands, presets
from callsweep.catalog import NAMED_JOBS
from callsweep.functions.times import UTC, as_utc
from callsweep.jobs.compaction import SMALL_FOLDER_ROW_THRESHOLD
from callsweep.jobs.run import ExitStatus, JobFailed
from callsweep.plans.requests import PolicyRejected
from callsweep.session import build_session
from callsweep.sinks.store import TableStore, WrongOutput
from callsweep.sources.database import Database
from callsweep.sources.schemas import RECORD_TABLE_NAMES, SCHEMAS, StorageLayout

logger = logging.getLogger(__name__)

Command = Callable[[Namespace, TableStore], ExitStatus]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Carry out one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(
            options, TableStore(spark or build_session(), options.output)
        )
    except PolicyRejected as rejection:
        logger.error("policy rejected, so nothing is written: %s", rejection)
        return ExitStatus.REJECTED
    except WrongOutput as error:
        logger.error("%s", error)
        return ExitStatus.BAD_USAGE
    except JobFailed as error:
        logger.error("%s", error)
        return ExitStatus.JOB_FAILED


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _setting(text: str) -> tuple[str, object]:
    """``name=value``, where the value is JSON or else a time."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, _time(value)


def _build_parser() -> ArgumentParser:
    data, time, zone, policy, schedule, layout = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument("--data", required=True, help="folder that holds <table>.parquet")
    time.add_argument(
        "--as-of",
        type=_time,
        default=as_utc(datetime.now(timezone.utc)),
        help="ISO time from which ages are counted, UTC unless it has an offset (default: now)",
    )
    zone.add_argument(
        "--zone", default=UTC, help="zone whose calendar days the records age in"
    )
    policy.add_argument("--days", help="least age of the data to purge")
    policy.add_argument("--domains", help="'all', or tenant names separated by commas")
    policy.add_argument("--exclude", help="tenant names to spare; only with 'all'")
    schedule.add_argument("--schedule", default=presets.ACTIVE_SCHEDULE)
    for setting in fields(StorageLayout):
        layout.add_argument(
            f"--{setting.name.replace('_', '-')}", default=setting.default
        )

    parser = ArgumentParser(prog="callsweep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *groups: ArgumentParser) -> ArgumentParser:
        name, purpose = command.__name__, command.__doc__
        added = subparsers.add_parser(
            name, parents=groups, help=purpose, description=purpose
        )
        added.add_argument(
            "--output", required=True, help="folder of the published tables"
        )
        added.set_defaults(command=command)
        return added

    add(commands.run, data, policy, time, zone, layout)
    add(commands.schedule, data, schedule, time, zone, layout)
    add(commands.resume)
    add(commands.verify)
    add(commands.daily, data, schedule, time, zone, layout).add_argument(
        "--new-rows",
        required=True,
        help="folder with the <table>.parquet that have come in",
    )
    add(commands.compact).add_argument(
        "--small-rows",
        type=int,
        default=SMALL_FOLDER_ROW_THRESHOLD,
        help="a folder with fewer rows is merged",
    )
    add(commands.dump, policy, time, zone, layout).add_argument(
        "--dump", required=True, help="folder with a text file or folder for each table"
    )

    orders = add(commands.orders, time, layout)
    confirm = add(commands.confirm, time)
    confirm.add_argument("--later-scan", required=True, help="output of a new scan")
    for command in (orders, confirm):
        command.add_argument(
            "--data", help="the purge's input folder, unless OUTPUT holds a run"
        )

    job = add(commands.job, data, policy, schedule, time, layout)
    job.add_argument(
        "name", choices=NAMED_JOBS, metavar="NAME", help="one of: %(choices)s"
    )
    job.add_argument(
        "--set",
        dest="settings",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further keyword setting of the job, as JSON or an ISO time",
    )

    for command in (commands.archive, commands.restore):
        add(command, data, policy, time, zone).add_argument(
            "table", choices=RECORD_TABLE_NAMES
        )

    database = add(commands.database, policy, time, zone, layout)
    url_help = (
        f"JDBC URL of the records; the password is in ${commands.PASSWORD_ENV_VAR}"
    )
    for command in (database, orders):
        command.add_argument("--url", required=command is database, help=url_help)
        command.add_argument("--table-prefix", default=Database.table_prefix)
        command.add_argument(
            "--slices", type=int, default=Database.slices, help="reads per table"
        )

    follow = add(commands.follow, data, schedule, time)
    follow.add_argument("name", choices=commands.STREAMS)
    follow.add_argument("--inbox", required=True)
    follow.add_argument("--files-per-batch", type=int, default=1000)
    follow.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )

    scan = add(commands.scan, layout)
    scan.add_argument(
        "--shared-mount", default="", help="where the media storage's / is mounted"
    )
    scan.add_argument(
        "--nodes-mount", required=True, help="folder with each server's / in it"
    )

    load = add(commands.load)
    load.add_argument("table", choices=SCHEMAS)
    load.add_argument("--export", required=True, help="folder of the text files")

    add(commands.folders)
    return parser
