"""The command line: ``python -m visitledger --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from visitledger.catalog import STREAMS, find_queries
from visitledger.jobs.importing import import_landing_tables
from visitledger.jobs.nightly import JOBS, run_job, run_night
from visitledger.plans.reports.enrichment import Programme
from visitledger.session import build_session
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.exports import Exports
from visitledger.sinks.tables import publish_table


def _build_settings(args: argparse.Namespace) -> Settings:
    run_time = args.run_time or datetime.now(timezone.utc).replace(microsecond=0)
    return Settings(
        run_time=run_time,
        target_rate=args.target_rate,
        call_weeks=args.call_weeks,
        report_weeks=args.report_weeks,
        seed=args.seed,
        care_question=args.care_question,
    )


def _job(args: argparse.Namespace) -> None:
    """Run one scheduled job."""
    spark = build_session()
    run_job(
        Programme(spark, args.data, args.output),
        Exports(spark, args.output),
        args.settings,
        args.name,
    )


def _night(args: argparse.Namespace) -> None:
    """Run all scheduled jobs of one day from one shared enrichment."""
    spark = build_session()
    run_night(
        Programme(spark, args.data, args.output),
        Exports(spark, args.output),
        args.settings,
    ).show()


def _query(args: argparse.Namespace) -> None:
    """Run any query, backfill or model, and store its result as a Parquet table."""
    query = find_queries()[args.name]
    settings = args.settings
    offered = {"settings": settings, "output_dir": args.output}
    options = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(query).parameters
    }
    result = query(build_session(), args.data, **options)
    publish_table(result, args.name, settings.run_time, f"{args.output}/results").show()


def _stream(args: argparse.Namespace) -> None:
    """Run a stream over the files that land in a feed folder."""
    stream = STREAMS[args.name](
        build_session(),
        args.feeds,
        args.output,
        args.data,
        args.settings,
        args.batch_bytes,
    )
    stream.start(args.interval).awaitTermination()


def _import(args: argparse.Namespace) -> None:
    """Build a data folder from document exports, uploaded sheets and saved survey pages."""
    import_landing_tables(build_session(), args.landing, args.data)


def _list(_args: argparse.Namespace) -> None:
    """List the queries and what each is for."""
    for name, query in find_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _build_run_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument
    add("--data", required=True, help="folder of the input tables")
    add("--output", required=True, help="folder for exports and stored tables")
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="UTC, by default now; give it again to resume a run",
    )
    add(
        "--target-rate",
        type=float,
        default=DEFAULTS.target_rate,
        help="share of reports to audit",
    )
    add(
        "--call-weeks",
        type=float,
        default=DEFAULTS.call_weeks,
        help="look-back of the audit calls",
    )
    add(
        "--report-weeks",
        type=float,
        default=DEFAULTS.report_weeks,
        help="look-back of the report",
    )
    add(
        "--seed",
        type=int,
        help="for the random draws, by default taken from the run time",
    )
    add(
        "--care-question",
        default=DEFAULTS.care_question,
        help="id of the question on whether care was given",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="visitledger")
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, parents=parents
        )
        added.set_defaults(action=action)
        return added

    run_options = _build_run_options_parser()
    command(_job, run_options).add_argument(
        "name", nargs="?", choices=JOBS, default="payments"
    )
    command(_night, run_options)
    command(_query, run_options).add_argument(
        "name", choices=find_queries(), metavar="name"
    )
    stream = command(_stream, run_options)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--feeds", required=True, help="folder in which new files land")
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; by default stop once the backlog is done",
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="the most input to take into one batch"
    )
    importing = command(_import)
    importing.add_argument("--landing", required=True, help="folder of the deliveries")
    importing.add_argument(
        "--data", required=True, help="new folder for the input tables"
    )
    command(_list)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if "run_time" in args:
        try:
            args.settings = _build_settings(args)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("visitledger").setLevel(logging.INFO)
    args.action(args)
