"""Run the jobs from a shell or a scheduler. A missing input or a failed check exits with 1."""

import argparse
import datetime
import inspect
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from callsheet.catalog import discover_queries
from callsheet.operators.checks import CheckFailed
from callsheet.plans.exports.ingest import run_guarded_ingest
from callsheet.plans.exports.preflight import run_preflight
from callsheet.plans.reporting.job import ReportSettings, run_daily_report
from callsheet.plans.reporting.run_history import DailyRuns
from callsheet.rules import EXPORT_RECORD_THRESHOLD, REPORT_ROW_THRESHOLD
from callsheet.session import get_session
from callsheet.sources.parquet import replace_table
from callsheet.streaming.lists import CsvIngest, LiveDepartmentStats
from callsheet.streaming.messages import HourlyActivity, MessageRouter
from callsheet.streaming.persons import CurrentPeople, LiveLeaders
from callsheet.streaming.tiers import TierChanges
from callsheet.wording import ReportTemplates

STREAMS = {
    "csv-ingest": CsvIngest,
    "department-stats": LiveDepartmentStats,
    "route-messages": MessageRouter,
    "hourly-activity": HourlyActivity,
    "current-people": CurrentPeople,
    "leaders": LiveLeaders,
    "tier-changes": TierChanges,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except FileNotFoundError as error:
        print(f"Missing input: {error}", file=sys.stderr)
        return 1
    except CheckFailed as error:
        print(f"Check failed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="callsheet", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("csv_path", help="a CSV file or a folder of them")
    input_parser.add_argument(
        "--record-floor",
        type=int,
        default=EXPORT_RECORD_THRESHOLD,
        help="refuse an export with no more records",
    )
    io_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    io_parser.add_argument(
        "output_root", help="the folder below which the outputs are replaced"
    )

    check = subparsers.add_parser(
        "check",
        parents=[input_parser],
        help="profile and check an export, writing nothing",
    )
    check.set_defaults(run=_run_check)

    report = subparsers.add_parser(
        "report", parents=[io_parser], help="check, clean and report on an export"
    )
    report.add_argument(
        "--success-floor",
        type=int,
        default=REPORT_ROW_THRESHOLD,
        help="warn with no more rows",
    )
    report.add_argument(
        "--run-id", help="a rerun with the same id and files keeps the finished outputs"
    )
    report.add_argument(
        "--date", type=datetime.date.fromisoformat, help="record the run in the history"
    )
    report.add_argument(
        "--wording",
        type=Path,
        help="a JSON file of phrases that replace the English ones",
    )
    report.set_defaults(run=_report)

    ingest = subparsers.add_parser(
        "ingest", parents=[io_parser], help="clean an export if two counts of it agree"
    )
    ingest.set_defaults(run=_run_ingest)

    stream = subparsers.add_parser(
        "stream", help="keep a table current as files land in a folder"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("landing", help="the folder to watch")
    stream.add_argument(
        "root", help="the folder for the stream's checkpoint and outputs"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch at an interval such as "1 minute"'
    )
    stream.set_defaults(run=_stream)

    query = subparsers.add_parser("query", help="run a query on a folder of tables")
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    query.add_argument("tables", help="the folder of the input tables")
    query.add_argument(
        "--output",
        help="replace this Parquet table with the result instead of previewing it",
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def _run_check(options: argparse.Namespace) -> None:
    run_preflight(get_session(), options.csv_path, options.record_floor).enforce()


def _report(options: argparse.Namespace) -> None:
    template_overrides = (
        json.loads(options.wording.read_text(encoding="utf-8"))
        if options.wording
        else {}
    )
    settings = ReportSettings(
        record_floor=options.record_floor,
        success_floor=options.success_floor,
        run_id=options.run_id,
        wording=ReportTemplates(**template_overrides),
    )
    if options.date is None:
        run_daily_report(get_session(), options.csv_path, options.output_root, settings)
        return
    status = DailyRuns(get_session(), options.output_root, settings).run(
        options.date, options.csv_path
    )
    if status != "ok":
        raise CheckFailed(status, {"csv_path": options.csv_path})


def _run_ingest(options: argparse.Namespace) -> None:
    result = run_guarded_ingest(
        get_session(), options.csv_path, options.output_root, options.record_floor
    )
    print(
        f"Wrote {result.cleaned.row_count} of {result.record_count} records to {result.cleaned.path}"
    )


def _stream(options: argparse.Namespace) -> None:
    job = STREAMS[options.job](get_session(), options.root)
    job.start(options.landing, options.every).awaitTermination()


def _run_query(options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](get_session(), options.tables)
    if options.output:
        print(
            f"Wrote {replace_table(result, options.output).row_count} rows to {options.output}"
        )
    else:
        result.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }
    sys.stdout.write(
        "".join(f"{name:32}{summary}\n" for name, summary in sorted(summaries.items()))
    )
