"""Run the jobs and queries from a shell or a scheduler: `python -m claimtide --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from claimtide.catalog import get_named_queries, get_named_reports, run_report
from claimtide.lake import Lake
from claimtide.plans.aggregate import run_aggregate
from claimtide.plans.end_to_end import run_all
from claimtide.plans.refine import release, run_refine
from claimtide.plans.summaries import SUMMARIES
from claimtide.profiles import Profile
from claimtide.quality.gate import QualityError, check_layer
from claimtide.quality.gold import gate_gold
from claimtide.quality.history import run_daily_checks
from claimtide.session import start_session
from claimtide.streaming.current_claims import (
    EventDeduplicator,
    LiveTotals,
    run_silver_upsert,
)
from claimtide.streaming.dead_letters import run_replay
from claimtide.streaming.ingest import OUTPUTS, IngestSettings, run_ingest
from claimtide.streaming.monitors import DenialMonitor, IntakeMonitor, OverdueMonitor

log = logging.getLogger("claimtide")

_MESSAGE_STREAMS = {"live-totals": LiveTotals, "intake-windows": IntakeMonitor}
_EVENT_STREAMS = {
    "distinct-events": EventDeduplicator,
    "denial-windows": DenialMonitor,
    "overdue-claims": OverdueMonitor,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a data quality check fails, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(options.log_level)
    try:
        options.run(options)
    except QualityError as error:
        log.error("%s", error)
        return 1
    return 0


def _ingest(lake: Lake, profile: Profile, options: argparse.Namespace) -> None:
    """Stream messages into the Bronze and dead-letter tables."""
    run_ingest(
        profile.message_feed(),
        lake,
        _resolve_ingest_settings(profile, options),
        options.only,
    )


def _refine(lake: Lake, _: Profile, options: argparse.Namespace) -> None:
    """Merge Bronze into Silver and quarantine invalid claims."""
    run_refine(lake, options.incremental)


def _aggregate(lake: Lake, _: Profile, options: argparse.Namespace) -> None:
    """Refresh the Gold tables from Silver."""
    selected_summaries = [
        summary for summary in SUMMARIES if options.table in (None, summary.name)
    ]
    run_aggregate(lake, options.incremental, summaries=selected_summaries)


def _release(lake: Lake, _: Profile, options: argparse.Namespace) -> None:
    """Revalidate quarantined versions with new thresholds and merge the valid ones into Silver."""
    release(lake, options.max_amount, options.allow_zero)


def _check(lake: Lake, profile: Profile, options: argparse.Namespace) -> None:
    """Run a layer's data quality checks and fail if it does not pass."""
    if options.layer == "gold":
        gate_gold(lake)
    else:
        check_layer(
            lake, options.layer, profile.failure_threshold(), options.sample_rows
        ).enforce()


def _run_all(lake: Lake, profile: Profile, options: argparse.Namespace) -> None:
    """Run the full pipeline: ingest pending messages, validate, refine, validate and aggregate."""
    feed = profile.message_feed()
    settings = profile.ingest_settings()
    run_all(
        feed,
        lake,
        settings,
        profile.failure_threshold(),
        options.incremental,
        options.halt,
    )


def _check_days(lake: Lake, _: Profile, options: argparse.Namespace) -> None:
    """Store Bronze data quality results per ingestion date."""
    run_daily_checks(
        lake.bronze_since(options.since), lake, options.since, options.before
    )


def _replay(lake: Lake, *_: object) -> None:
    """Replay recoverable dead letters into Bronze."""
    run_replay(lake)


def _follow(lake: Lake, profile: Profile, options: argparse.Namespace) -> None:
    """Run a streaming query that updates Silver or a live table."""
    settings = _resolve_ingest_settings(profile, options)
    if options.table in _MESSAGE_STREAMS:
        _MESSAGE_STREAMS[options.table](lake).run(profile.message_feed(), settings)
    elif options.table in _EVENT_STREAMS:
        _EVENT_STREAMS[options.table](lake).run(lake.bronze_feed, settings)
    else:
        run_silver_upsert(lake.bronze_feed, lake, settings)


def _report(lake: Lake, _: Profile, options: argparse.Namespace) -> None:
    """Run a named report on the lake."""
    run_report(options.name, lake).write.parquet(options.output)


def _resolve_ingest_settings(
    profile: Profile, options: argparse.Namespace
) -> IngestSettings:
    settings = profile.ingest_settings()
    return replace(settings, trigger_interval=None) if options.once else settings


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_named_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    spark = start_session(f"claimtide-{options.name}", {})
    get_named_queries()[options.name](spark, options.data_dir).write.parquet(
        options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimtide")
    parser.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_job(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        def run(options: argparse.Namespace) -> None:
            profile = Profile.load(options.profile)
            spark = start_session(f"claimtide-{name}", profile.spark_settings())
            handler(profile.open_lake(spark), profile, options)

        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "--profile", required=True, help="TOML file of paths and settings"
        )
        command.set_defaults(run=run)
        return command

    ingest_cmd = add_job("ingest", _ingest)
    refine_cmd = add_job("refine", _refine)
    aggregate_cmd = add_job("aggregate", _aggregate)
    check_cmd = add_job("check", _check)
    run_all_cmd = add_job("run-all", _run_all)
    check_days_cmd = add_job("check-days", _check_days)
    add_job("replay", _replay)
    release_cmd = add_job("release", _release)
    follow_cmd = add_job("follow", _follow)
    report_cmd = add_job("report", _report)

    for command in (ingest_cmd, follow_cmd):
        command.add_argument(
            "--once", action="store_true", help="stop when nothing is waiting"
        )
    for command in (refine_cmd, aggregate_cmd, run_all_cmd):
        command.add_argument(
            "--incremental", action="store_true", help="only what is new"
        )
    ingest_cmd.add_argument(
        "--only", choices=OUTPUTS, help="one output, at its own pace"
    )
    aggregate_cmd.add_argument(
        "--table", choices=[s.name for s in SUMMARIES], help="one Gold table"
    )
    release_cmd.add_argument(
        "--max-amount", type=float, required=True, help="greatest valid amount"
    )
    release_cmd.add_argument(
        "--allow-zero", action="store_true", help="count 0 as a valid amount"
    )
    check_cmd.add_argument("layer", choices=["bronze", "silver", "gold"])
    check_cmd.add_argument(
        "--sample-rows", type=int, help="check a sample of about this size"
    )
    run_all_cmd.add_argument(
        "--halt", action="store_true", help="stop at a failed quality check"
    )
    check_days_cmd.add_argument("--since", type=date.fromisoformat, help="first day")
    check_days_cmd.add_argument(
        "--before", type=date.fromisoformat, help="day after the last"
    )
    follow_cmd.add_argument(
        "table", choices=["silver", *_MESSAGE_STREAMS, *_EVENT_STREAMS]
    )
    report_cmd.add_argument(
        "name", choices=get_named_reports(), metavar="name", help="%(choices)s"
    )
    report_cmd.add_argument("output", help="new folder for the result, as Parquet")

    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        run=_list_queries
    )
    query_cmd = subparsers.add_parser(
        "query", help="Run a named query on a folder of tables."
    )
    query_cmd.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see `list`"
    )
    query_cmd.add_argument("data_dir", help="folder with one <table>.parquet per table")
    query_cmd.add_argument("output", help="new folder for the result, as Parquet")
    query_cmd.set_defaults(run=_run_query)
    return parser
