"""Audit, privacy and traffic jobs for web request logs and shop access logs.

Pass @FILE to read arguments from a file, one per line, which keeps secrets off the command line.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logtally.domains import DOMAINS, ECOMMERCE, REQUEST, LogDomain
from logtally.plans.jobs import run_audits
from logtally.plans.lake import LogLake
from logtally.plans.request_store import RequestStore
from logtally.plans.settings import load_settings
from logtally.privacy.archive import ArchiveErasure
from logtally.privacy.subjects import addresses_to_erase
from logtally.quality.repair import repair_files
from logtally.reports import all_reports
from logtally.session import STREAM_SETTINGS, build_session
from logtally.sources.csv_logs import stream_logs, claim_pending_files
from logtally.sources.increments import iter_increments
from logtally.sources.landing import LandingZone
from logtally.sources.tables import TABLES, request_logs, stream_table
from logtally.storage.scratch import scratch_scope
from logtally.storage.versioned import VersionedTable
from logtally.streaming.counters import ErrorRateStream, MembershipAccessesStream
from logtally.streaming.distinct_requests import DistinctRequestsStream
from logtally.streaming.error_streaks import ErrorStreaksStream
from logtally.streaming.errors_before_purchase import ErrorsBeforePurchaseStream
from logtally.streaming.late_rows import LateRowRouter
from logtally.streaming.request_audit import RequestAuditStream
from logtally.streaming.shop_visits import ShopVisitsStream

_STREAMS = {
    "request_audit": (RequestAuditStream, [REQUEST]),
    "membership_accesses": (MembershipAccessesStream, [ECOMMERCE]),
    "error_rate_windows": (ErrorRateStream, [REQUEST]),
    "dedupe_requests": (DistinctRequestsStream, [REQUEST]),
    "late_row_routing": (LateRowRouter, [REQUEST]),
    "shop_visits": (ShopVisitsStream, [ECOMMERCE]),
    "errors_before_purchase": (ErrorsBeforePurchaseStream, [REQUEST, ECOMMERCE]),
    "error_streaks": (ErrorStreaksStream, [REQUEST]),
}
_OPTION_HELP = {
    "store": "folder for the tables or model that the job writes; default: discard them",
    "secret": "required; pass it in an @FILE",
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


_TYPE_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: instant,
    timedelta: seconds,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("logtally").setLevel(logging.INFO)
    args.run(spark or build_session(STREAM_SETTINGS), args)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = load_settings(args.settings)
    if args.domain and args.domain not in settings:
        raise SystemExit(f"{args.settings} has no section [{args.domain}]")
    jobs = [settings[args.domain]] if args.domain else settings.values()
    _write_or_show(run_audits(spark, jobs, args.run_time), args)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    store = RequestStore(spark, f"{args.store}/requests")
    if args.backfill:
        for increment in iter_increments(
            request_logs(spark, args.backfill), args.store
        ):
            store.backfill(increment.rows, increment.load())
    store.ingest(
        LandingZone(spark, REQUEST, args.raw, args.archive, f"{args.store}/ledger")
    )
    store.compact()


def _run_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = LogLake(spark, DOMAINS[args.domain], args.raw, args.store)
    lake.load()
    _write_or_show(lake.ledger.read(), args)


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        repair_files(spark, args.raw, DOMAINS[args.domain], args.store), args
    )


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    erasure = ArchiveErasure(spark, DOMAINS[args.domain], args.archive, args.store)
    _write_or_show(
        erasure.run(addresses_to_erase(spark.read.parquet(args.requests)).rows), args
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {name: getattr(args, name) for name in args.options}
    _write_or_show(args.report(spark, args.data, **options), args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    def read_stream(domain: LogDomain) -> DataFrame:
        input_dir = getattr(args, domain.name)
        if args.format == "csv":
            return stream_logs(spark, input_dir, domain, args.max_batch_bytes)
        return stream_table(
            spark, input_dir, TABLES[f"{domain.name}_logs"], args.max_batch_bytes
        )

    job = args.job(spark, args.store)
    streams = [read_stream(domain) for domain in args.domains]
    if args.every:
        query = job.start(*streams, every=args.every)
        while not query.awaitTermination(max(round(args.every.total_seconds()), 1)):
            for domain in args.domains if args.format == "csv" else []:
                with scratch_scope(spark):
                    claim_pending_files(spark, getattr(args, domain.name))
    else:
        job.catch_up(*streams)
        _write_or_show(job.read(), args)


def _run_table_action(spark: SparkSession, args: argparse.Namespace) -> None:
    table = VersionedTable.open(spark, args.path)
    if args.action == "read":
        _write_or_show(table.read(), args)
    elif args.action == "compact":
        table.compact()
    else:
        for folder in table.unused_folders():
            print(folder)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=70)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "logtally", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    audit = _add_command(
        subparsers, "audit", "Audit the waiting CSV files and archive them.", _run_audit
    )
    audit.add_argument(
        "--settings", required=True, help="TOML file with a section per domain"
    )
    audit.add_argument("--domain", choices=DOMAINS, help="default: all in the settings")
    audit.add_argument("--run-time", type=instant, help="default: now")

    ingest = subparsers.add_parser(
        "ingest", help="Store waiting request files by day; archive them."
    )
    ingest.add_argument("--raw", required=True, help="folder where files land")
    ingest.add_argument(
        "--archive", required=True, help="folder that they are moved to"
    )
    ingest.add_argument(
        "--store", required=True, help="folder for the table and the ledger"
    )
    ingest.add_argument(
        "--backfill", metavar="DATA", help="also store this archive's new rows"
    )
    ingest.set_defaults(run=_run_ingest)

    lake = _add_command(
        subparsers, "lake", "Load waiting files into the layers of a lake.", _run_lake
    )
    repair = _add_command(
        subparsers, "repair", "Bind the fields of waiting files by name.", _run_repair
    )
    erase = _add_command(
        subparsers, "erase", "Rewrite archived files without some people.", _run_erase
    )
    for command in (lake, repair, erase):
        command.add_argument("--domain", required=True, choices=DOMAINS)
        command.add_argument(
            "--store", required=True, help="folder for what the job keeps"
        )
    for command in (lake, repair):
        command.add_argument("--raw", required=True, help="folder where files land")
    erase.add_argument(
        "--archive", required=True, help="folder whose files are rewritten"
    )
    erase.add_argument(
        "--requests", required=True, help="Parquet table of subject requests"
    )

    reports = subparsers.add_parser(
        "report", help="Run a report on a folder of archived tables."
    )
    _add_report_commands(reports.add_subparsers(required=True, metavar="REPORT"))

    streams = subparsers.add_parser(
        "stream", help="Keep a table current from arriving files."
    )
    _add_stream_commands(streams.add_subparsers(required=True, metavar="JOB"))

    table = _add_command(
        subparsers,
        "table",
        "Read or maintain a table that a job keeps.",
        _run_table_action,
    )
    table.add_argument("action", choices=["read", "compact", "unused"])
    table.add_argument("path")
    return parser


def _add_command(
    subparsers, name: str, summary: str, handler, **defaults
) -> argparse.ArgumentParser:
    command = subparsers.add_parser(name, help=summary, description=summary)
    command.add_argument(
        "--output", help="new folder for the result as Parquet; default: preview"
    )
    command.set_defaults(run=handler, **defaults)
    return command


def _add_report_commands(subparsers) -> None:
    """Register a subcommand per report, exposing its function parameters as CLI options."""
    for name, report in all_reports().items():
        parameters = list(inspect.signature(report).parameters.values())[2:]
        options = [parameter.name for parameter in parameters]
        command = _add_command(
            subparsers, name, report.__doc__, _report, report=report, options=options
        )
        command.add_argument(
            "--data", required=True, help="folder with the <table>.parquet inputs"
        )
        for parameter in parameters:
            type_parser = _TYPE_PARSERS.get(parameter.annotation, str)
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=type_parser,
                default=parameter.default,
                required=parameter.name == "secret",
                metavar="SECONDS" if type_parser is seconds else None,
                help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
            )


def _add_stream_commands(subparsers) -> None:
    for name, (job_class, domains) in _STREAMS.items():
        summary = job_class.__doc__.splitlines()[0]
        command = _add_command(
            subparsers, name, summary, _run_stream, job=job_class, domains=domains
        )
        for domain in domains:
            command.add_argument(
                f"--{domain.name}", required=True, help="folder where files land"
            )
        command.add_argument(
            "--store", required=True, help="folder for tables and checkpoint"
        )
        command.add_argument("--format", choices=["csv", "parquet"], default="csv")
        command.add_argument(
            "--every", type=seconds, metavar="SECONDS", help="default: catch up"
        )
        command.add_argument(
            "--max-batch-bytes", type=int, help="default: all new files at once"
        )
