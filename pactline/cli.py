"""CLI for running reports and jobs, applying deliveries and consuming snapshot streams."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from pactline import jobs, models, plans, streaming
from pactline.jobs.landing import with_landed_history
from pactline.jobs.nightly import publish_to_catalog, drop_replaced_tables
from pactline.jobs.updates import update_daily_history
from pactline.rules import DEFAULT_RULES
from pactline.session import build_session
from pactline.sources import schemas
from pactline.sources.catalog import publish_table
from pactline.sources.checks import SourceError
from pactline.sources.crm import Crm, open_crm, read_stream
from pactline.sources.stored import overwrite_table

_BATCH_COMMANDS = {
    name: getattr(module, name)
    for module in (plans, models, jobs)
    for name in module.__all__
}
_STREAMING_COMMANDS = {name: getattr(streaming, name) for name in streaming.__all__}

# Maps each stream parameter of a streaming job to its source history table.
_STREAM_SOURCES = {
    "contracts": schemas.CONTRACT_HISTORY,
    "orders": schemas.ORDER_HISTORY,
    "deals": schemas.OPPORTUNITY_HISTORY,
    "accounts": schemas.ACCOUNT_HISTORY,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        sys.stdout.write(_format_command_list())
        return 0
    try:
        options.rules = DEFAULT_RULES.with_settings(options.rule)
    except ValueError as error:
        parser.error(str(error))
    try:
        options.action(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except SourceError as error:
        print(f"The sources are not as declared: {error}", file=sys.stderr)
        return 1
    return 0


def _format_command_list() -> str:
    return "".join(
        f"{name}\n    {inspect.getdoc(func).splitlines()[0]}\n"
        for name, func in (_BATCH_COMMANDS | _STREAMING_COMMANDS).items()
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    func = _BATCH_COMMANDS[options.name]
    available_kwargs = {
        "rules": options.rules,
        "output": options.output,
        "landing": options.landing,
    }
    kwargs = _filter_kwargs(func, **available_kwargs, as_of=options.rules.as_of)
    # Jobs that validate source storage take the source name instead of a Crm instance.
    takes_source_name = inspect.signature(func).parameters["source"].annotation is str
    result_df = func(
        spark,
        options.source if takes_source_name else _load_crm(spark, options),
        **kwargs,
    )
    if options.output and "output" not in kwargs:
        result_df = overwrite_table(result_df, options.output)
    result_df.show(truncate=40)


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = options.rules, options.output, options.month_ends, options.landing
    jobs.nightly_run(spark, options.source, *settings).show(truncate=40)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = options.rules, options.output, options.month_ends, options.landing
    publish_to_catalog(spark, options.source, options.target, *settings).show(
        truncate=40
    )
    if options.retire:
        for folder in drop_replaced_tables(spark, options.target, options.output):
            print(f"No longer needed: {folder}")


def _run_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    crm = _load_crm(spark, options)
    table = update_daily_history(
        crm, options.days, options.output, options.delivery, options.rules
    )
    if options.table:
        publish_table(table, options.table)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    func = _STREAMING_COMMANDS[options.name]
    streams = {
        name: read_stream(spark, options.source, table, options.files_per_batch)
        for name, table in _filter_kwargs(func, **_STREAM_SOURCES).items()
    }
    available_kwargs = {
        "source": options.source,
        "rules": options.rules,
        "landing": options.landing,
    }
    kwargs = _filter_kwargs(func, **available_kwargs)
    func(**streams, **kwargs, output=options.output).start(
        options.every
    ).awaitTermination()


def _load_crm(spark: SparkSession, options: argparse.Namespace) -> Crm:
    return with_landed_history(open_crm(spark, options.source), options.landing)


def _filter_kwargs(func: Callable, **kwargs: Any) -> dict[str, Any]:
    parameters = inspect.signature(func).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pactline", description="Partner-contract analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all reports and jobs")

    def add_command(
        name: str, help_text: str, output_required: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--source", required=True, help="folder, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--output", required=output_required, help="folder for the result"
        )
        subparser.add_argument(
            "--landing", help="read landed or repaired history from this folder"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--rule",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a rule, such as return_gap_days=60 or billing_types=Usage,Upfront",
        )
        return subparser

    nightly = add_command("nightly", "check the sources and publish both reports")
    nightly.set_defaults(action=_run_nightly)

    publish = add_command(
        "publish", "publish both reports under catalog names", output_required=False
    )
    publish.add_argument("--target", required=True, help="database for the reports")
    publish.add_argument(
        "--retire", action="store_true", help="unlist the replaced copies"
    )
    publish.set_defaults(action=_publish)
    for command_parser in (nightly, publish):
        command_parser.add_argument(
            "--month-ends", action="store_true", help="add the month-end history"
        )

    run = add_command(
        "run", "run one report or job and show its first rows", output_required=False
    )
    run.add_argument(
        "name",
        choices=_BATCH_COMMANDS,
        metavar="NAME",
        help="a name from the list command",
    )
    run.set_defaults(action=_run)

    deliver = add_command(
        "deliver", "update the stored daily history for new or late snapshot days"
    )
    deliver.add_argument("delivery", help="a name of its own; a known name is skipped")
    deliver.add_argument("days", nargs="+", type=date.fromisoformat, metavar="DAY")
    deliver.add_argument(
        "--table", help="DATABASE.TABLE, under which others then query it"
    )
    deliver.set_defaults(action=_run_delivery)

    stream = add_command("stream", "keep a table up to date as snapshot files arrive")
    stream.add_argument(
        "name", choices=_STREAMING_COMMANDS, metavar="NAME", help="one of: %(choices)s"
    )
    stream.add_argument(
        "--every", help="such as '10 minutes'; otherwise stop when caught up"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files of a table in a batch"
    )
    stream.set_defaults(action=_run_stream)
    return parser
