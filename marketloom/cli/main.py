"""Read the arguments, start a session and run a subcommand."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Callable, Sequence
from decimal import Decimal

from marketloom.catalog import QUERIES
from marketloom.cli import commands
from marketloom.functions.segments import DEFAULT_SEGMENT_RULE
from marketloom.plans.daily import EXPORT_STAGES, STAGES
from marketloom.quality.rules import QualityError
from marketloom.session import SettingError, build_session
from marketloom.sources.csv_records import FILE_TEMPLATE
from marketloom.sources.schemas import SOURCE_SCHEMAS, UnknownTableError
from marketloom.sources.sql_names import NameTakenError

log = logging.getLogger("marketloom")

RETRY_DELAY_SECONDS = 300

_EXPECTED_ERRORS = (
    FileNotFoundError,
    NameTakenError,
    QualityError,
    SettingError,
    UnknownTableError,
)
_FOLDER_HELP = {
    "drop": "folder of CSV files",
    "data": "folder of tables: an output folder, or one with a NAME.parquet per table",
    "out": "folder for the tables that are written",
    "batch": "folder with the order_updates.parquet of one batch",
    "watched": "folder with a subfolder per watched table",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit status, on which a scheduler can raise an alert."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{_get_docstring_summary(query)}")
        return 0
    if (
        args.command == "stream"
        and args.name in commands.STREAMS_WITH_TABLES
        and not args.data
    ):
        parser.error(f"the stream {args.name} needs --data")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"marketloom {args.command}"), args)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="marketloom", description="Marketplace analytics on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=60, metavar="N", help="rows to print, or 0"
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )

    def add(run: Callable, *folders: str, **choices: Sequence[str]) -> ArgumentParser:
        command = subcommands.add_parser(
            run.__name__,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(run=run)
        for name, allowed in choices.items():
            command.add_argument(
                name, choices=allowed, metavar=name.upper(), help="%(choices)s"
            )
        for name in folders:
            command.add_argument(name, metavar=name.upper(), help=_FOLDER_HELP[name])
        return command

    daily = _add_rule_arguments(_add_file_arguments(add(commands.daily, "drop", "out")))
    daily.add_argument(
        "--stop-after", choices=(*STAGES, *EXPORT_STAGES), help="last stage to run"
    )
    daily.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before a retry",
    )
    daily.add_argument(
        "--require-tests",
        action="store_true",
        help="publish no mart if a quality test fails",
    )
    daily.add_argument(
        "--strict", action="store_true", help="fail on a review's unreadable time"
    )
    daily.add_argument(
        "--export", action="store_true", help="end by loading the SQL database"
    )
    add(commands.land, "drop", "out")
    load = _add_file_arguments(add(commands.load, "drop", "out"))
    load.add_argument(
        "--by-header",
        action="store_true",
        help="any SOURCE.*.csv, with inferred columns and types",
    )
    add(commands.rejects, "data")
    _add_file_arguments(add(commands.infer, "drop"))
    _add_rule_arguments(add(commands.build, "data", "out"))
    add(commands.check, "data")
    add(commands.publish, "data", "out")
    add(commands.dashboard, "data", "out")
    add(commands.study, "data", "out")
    score = add(commands.score, "data", "out")
    score.add_argument(
        "--refit", action="store_true", help="fit and save a new model first"
    )
    expired = add(commands.expired, "out")
    expired.add_argument(
        "--keep-hours", type=float, default=24, help="longest time a reader takes"
    )

    export = add(commands.export, "data")
    export.add_argument(
        "tables", nargs="*", metavar="TABLE", help="without any, the raw tables"
    )
    query = add(commands.query, "data", name=list(QUERIES))
    query.add_argument(
        "--out", help="folder in which to store the result under its name"
    )
    subcommands.add_parser("list", help="List the queries.")

    add(commands.merge, "data", "batch", "out")
    _add_trigger_arguments(
        _add_file_arguments(
            add(commands.ingest, "drop", "out", source=list(SOURCE_SCHEMAS))
        )
    )
    stream = _add_trigger_arguments(
        add(commands.stream, "watched", "out", name=list(commands.STREAMS))
    )
    stream.add_argument(
        "--data", help="folder of the fixed tables, for streams that join them"
    )
    return parser


def _add_file_arguments(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--files", default=FILE_TEMPLATE, help="glob of each source's files"
    )
    command.add_argument(
        "--source-files",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "GLOB"),
        help="the files of a source that --files does not fit",
    )
    return command


def _add_rule_arguments(command: ArgumentParser) -> ArgumentParser:
    for option, kind, default, meaning in (
        (
            "--vip-monetary",
            Decimal,
            DEFAULT_SEGMENT_RULE.vip_monetary,
            "least spending of a VIP",
        ),
        (
            "--active-days",
            int,
            DEFAULT_SEGMENT_RULE.active_days,
            "greatest recency of an active customer",
        ),
        (
            "--at-risk-days",
            int,
            DEFAULT_SEGMENT_RULE.at_risk_days,
            "greatest recency before one is lost",
        ),
    ):
        command.add_argument(option, type=kind, default=default, help=meaning)
    return command


def _add_trigger_arguments(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    return command


def _get_docstring_summary(function: Callable) -> str:
    return (inspect.getdoc(function) or "").partition("\n")[0]
