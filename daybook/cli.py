"""Run one job: ``python -m daybook JOB --source PATH --output PATH``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from daybook.dates import DEFAULT_DATES, DayRange, ReportDates
from daybook.jobs import JOBS, parameters
from daybook.models.cancellations import TRAINING_CUTOFFS
from daybook.session import build_session
from daybook.settings import ExtractSettings
from daybook.sinks.output import Output
from daybook.sources.schemas import WAREHOUSE_TABLES
from daybook.sources.tables import Catalog, Database, Folder, Source


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    job = JOBS[args.job]
    job_kwargs = {name: _get_setting(args, name) for name in parameters(job)[2:]}
    spark = build_session(f"daybook {args.job}")
    result = job(spark, _resolve_source(args), **job_kwargs)
    if "output" not in job_kwargs:
        Output(spark, args.output).replace(args.job, result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daybook", description="Run one reporting job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = job.__doc__.replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        if "table" in parameters(job):
            _add_export_args(subparser)
        else:
            _add_source_args(subparser)
        subparser.add_argument(
            "--output", metavar="PATH", required=True, help="folder to write into"
        )
        _add_setting_args(subparser, parameters(job))
    return parser


def _add_export_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", metavar="PATH", required=True, help="the exported text files"
    )
    parser.add_argument("--table", required=True, choices=WAREHOUSE_TABLES)
    parser.set_defaults(catalog=None, database=None, format=None)


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="PATH", help="folder that holds the input files"
    )
    source_group.add_argument(
        "--catalog", metavar="NAMESPACE", help="namespace of the input tables"
    )
    source_group.add_argument(
        "--database",
        metavar="FILE",
        type=Path,
        help="JSON file with a JDBC url and optional properties, names and connections",
    )
    parser.add_argument("--format", help="file format of --source, if not Parquet")


def _add_setting_args(
    parser: argparse.ArgumentParser, param_names: Sequence[str]
) -> None:
    def add_date_arg(flag: str, default: date | None, help_text: str) -> None:
        parser.add_argument(
            flag,
            type=date.fromisoformat,
            default=default,
            required=not default,
            help=help_text,
        )

    today = datetime.now(UTC).date()
    if "dates" in param_names:
        add_date_arg("--as-of", today, "day of the run, by default today in UTC")
        add_date_arg(
            "--usage-start",
            DEFAULT_DATES.usage_start,
            "first day of usage (%(default)s)",
        )
        add_date_arg(
            "--history-start",
            DEFAULT_DATES.history_start,
            "first past day (%(default)s)",
        )
    if "runs" in param_names:
        add_date_arg("--first-as-of", None, "first day on which a run was due")
        add_date_arg(
            "--as-of", today, "last day on which a run was due, by default today in UTC"
        )
    if "cutoff" in param_names:
        add_date_arg("--cutoff", None, "whoever left before this day is erased")
    if "settings" in param_names:
        parser.add_argument(
            "--settings",
            metavar="FILE",
            type=Path,
            help="JSON file with any of statuses, no_coupon, counters and sender_id",
        )
    if "inbox" in param_names:
        parser.add_argument(
            "--inbox", metavar="PATH", help="folder to deliver payloads to"
        )
    if "training_moments" in param_names:
        parser.add_argument(
            "--training-moments",
            type=int,
            default=TRAINING_CUTOFFS,
            help="how many earlier moments, 30 days apart, to learn from (%(default)s)",
        )
    if "batch" in param_names:
        parser.add_argument(
            "--batch", required=True, help="name of the load; it counts once"
        )
    if "interval" in param_names:
        parser.add_argument(
            "--interval", help='keep running, with pauses such as "5 minutes"'
        )
    if "retrain" in param_names:
        parser.add_argument(
            "--no-retrain",
            dest="retrain",
            action="store_false",
            help="use the saved model",
        )


def _get_setting(args: argparse.Namespace, name: str) -> object:
    if name == "dates":
        return ReportDates(args.as_of, args.usage_start, args.history_start)
    if name == "runs":
        return DayRange(args.first_as_of, args.as_of)
    if name == "settings":
        return ExtractSettings(**(_read_json(args.settings) if args.settings else {}))
    return getattr(args, name)


def _read_json(path: Path) -> dict:
    return json.loads(path.read_text(encoding="utf-8"))


def _resolve_source(args: argparse.Namespace) -> Source:
    if args.catalog:
        return Catalog(args.catalog)
    if args.database:
        return Database(**_read_json(args.database))
    return Folder(args.source, args.format) if args.format else args.source
