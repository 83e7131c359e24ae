"""Clean, validate, analyse and publish official crime statistics with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyard.jobs.briefing import QualityGateError
from tallyard.jobs.catalogue import FOLDER_JOBS, JOBS
from tallyard.jobs.refresh import Mode, full_refresh_run
from tallyard.jobs.requests import answer_request
from tallyard.plans.catalogue import FOLDER_REPORTS, REPORTS, run_sql
from tallyard.plans.quality import EXPECTED_YEAR, PUBLISH_THRESHOLD
from tallyard.plans.requests import (
    ALL_AREAS,
    ALL_CATEGORIES,
    REQUEST_TYPES,
    Request,
    latest_requests,
)
from tallyard.session import build_session
from tallyard.sources.store import Store
from tallyard.sources.tables import Source
from tallyard.sources.workbooks import WorkbookLayout
from tallyard.storage.formats import write_csv
from tallyard.streaming.catalogue import STREAMS
from tallyard.streaming.running import TriggerConfig

EXIT_QUALITY_GATE_FAILED = 3

# Maps each subcommand to the registry of functions it can run.
REGISTRY_BY_COMMAND = {
    "report": REPORTS | FOLDER_REPORTS,
    "job": FOLDER_JOBS | JOBS,
    "stream": STREAMS,
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0, or `EXIT_QUALITY_GATE_FAILED` if an enforced gate fails."""
    args = _parse_args(argv)
    if args.command == "list":
        print(_format_listing())
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(), args)
    except QualityGateError as error:
        _log.error("%s", error)
        return EXIT_QUALITY_GATE_FAILED
    if args.csv:
        write_csv(result_df, args.csv, mode="error")
    else:
        result_df.show(args.rows, truncate=False)
    return 0


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate the arguments, so that usage errors are reported before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.store and args.name in FOLDER_JOBS | FOLDER_REPORTS:
        parser.error(f"{args.name} reads the published tables, not a store")
    for name, _ in args.parameters:
        valid_names = _get_optional_parameters(
            REGISTRY_BY_COMMAND[args.command][args.name]
        )
        if name not in valid_names:
            choices = ", ".join(valid_names) or "none"
            parser.error(f"{args.name} has no parameter {name}; it has {choices}")
    if args.command == "request":
        try:
            args.request = Request(args.type, *args.years, args.area, args.category)
        except ValueError as error:
            parser.error(str(error))
    return args


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyard", description=__doc__)
    parser.set_defaults(name=None, store=False, parameters=[])
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports, jobs and streams.")

    def add_command(
        name: str, handler: Command, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if name in REGISTRY_BY_COMMAND:
            subparser.add_argument(
                "name",
                choices=REGISTRY_BY_COMMAND[name],
                metavar="name",
                help="see `list`",
            )
        for positional, help_text in positionals.items():
            subparser.add_argument(positional, help=help_text)
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many result rows to show"
        )
        subparser.add_argument("--csv", help="a new folder for the whole result as CSV")
        return subparser

    source_help = "the published tables"
    store_help = "the store's folder"
    output_help = "the folder to write to"

    refresh = add_command(
        "refresh", _run_refresh, source=source_help, output=output_help
    )
    refresh.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.FULL
    )
    refresh.add_argument("--expected-year", type=int, default=EXPECTED_YEAR)
    refresh.add_argument("--threshold", type=float, default=PUBLISH_THRESHOLD)
    refresh.add_argument(
        "--enforce-gate", action="store_true", help="stop below the threshold"
    )
    refresh.add_argument(
        "--national-periods", type=int, default=WorkbookLayout.n_periods
    )
    refresh.add_argument("--national-year", type=int, default=WorkbookLayout.last_year)

    job = add_command("job", _run_job, source=source_help, output=output_help)
    report = add_command("report", _run_report, source=source_help)
    sql = add_command(
        "sql",
        _run_sql,
        source=source_help,
        statement="such as 'SELECT * FROM {zone_trends}'",
    )
    sql.add_argument(
        "--bind",
        type=_parse_sql_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="the number or text that :NAME stands for",
    )
    for command_parser in (job, report, sql):
        command_parser.add_argument(
            "--store", action="store_true", help="the source is a store"
        )
    for configurable_parser in (job, report):
        configurable_parser.add_argument(
            "--set",
            dest="parameters",
            type=_parse_numeric_parameter,
            action="append",
            default=[],
            metavar="NAME=NUMBER",
            help="a parameter, such as year=2025",
        )

    request = add_command(
        "request", _run_request, source=store_help, output=output_help
    )
    request.add_argument("--type", required=True, help="; ".join(REQUEST_TYPES))
    request.add_argument(
        "--years", required=True, type=int, nargs=2, metavar=("FIRST", "LAST")
    )
    request.add_argument("--area", default=ALL_AREAS)
    request.add_argument(
        "--category", default=ALL_CATEGORIES, help="an offence division"
    )

    add_command("history", _run_history, source=store_help)

    stream = add_command("stream", _run_stream, source=source_help, output=output_help)
    stream.add_argument(
        "--interval", help="keep running at this pace, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the store and publish a full release."""
    quality_gate_args = args.expected_year, args.threshold, args.enforce_gate
    layout = WorkbookLayout(
        n_periods=args.national_periods, last_year=args.national_year
    )
    return full_refresh_run(
        spark, args.source, args.output, args.mode, *quality_gate_args, layout
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one job."""
    job = REGISTRY_BY_COMMAND["job"][args.name]
    return job(
        spark, _resolve_source(spark, args), args.output, **dict(args.parameters)
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show one report."""
    return REGISTRY_BY_COMMAND["report"][args.name](
        spark, _resolve_source(spark, args), **dict(args.parameters)
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query in which {name} placeholders refer to reports."""
    return run_sql(spark, _resolve_source(spark, args), args.statement, dict(args.bind))


def _run_request(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process and log one data request."""
    return answer_request(Store(spark, args.source), args.request, args.output)


def _run_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the latest entries of a store's audit log."""
    return latest_requests(Store(spark, args.source).audit_log().entries(), args.rows)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one stream, resuming from its checkpoint."""
    trigger = TriggerConfig(args.interval, args.files_per_batch)
    return STREAMS[args.name](spark, args.source, args.output, trigger)


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    return Store(spark, args.source) if args.store else args.source


def _parse_numeric_parameter(text: str) -> tuple[str, int | float]:
    name, _, number = text.partition("=")
    try:
        return name, float(number) if "." in number else int(number)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form NAME=NUMBER"
        ) from None


def _parse_sql_parameter(text: str) -> tuple[str, int | float | str]:
    try:
        return _parse_numeric_parameter(text)
    except argparse.ArgumentTypeError:
        name, _, value = text.partition("=")
        return name, value


def _get_optional_parameters(function: Callable) -> Collection[str]:
    optional_names = list(inspect.signature(function).parameters)[2:]
    return [name for name in optional_names if name not in ("output", "pace")]


def _format_listing() -> str:
    lines = []
    for command, registry in REGISTRY_BY_COMMAND.items():
        for name, function in registry.items():
            parameters = "".join(
                f" [{parameter}]" for parameter in _get_optional_parameters(function)
            )
            lines += [
                f"{command} {name}{parameters}",
                f"    {function.__doc__.splitlines()[0]}",
            ]
    return "\n".join(lines)
