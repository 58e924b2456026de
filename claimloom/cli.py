"""Command-line interface. Run with ``python -m claimloom <command>`` or through ``spark-submit``."""

from __future__ import annotations

import json
import logging
import sys
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimloom.config import DEFAULT_KINDS, EXPECTED_FILES, HISTORY_START, ReportKind
from claimloom.functions.values import as_date
from claimloom.jobs.backfill import backfill_missing_exports
from claimloom.jobs.consolidate import MissingKindsError, consolidate_reports
from claimloom.jobs.daily import daily_refresh_landed, daily_refresh_from_source
from claimloom.jobs.distribute import publish_to_store, resume_publication
from claimloom.jobs.extracts import split_claims_by_window
from claimloom.jobs.incremental import append_new_denials, upsert_current_claims
from claimloom.jobs.merge import merge_plain_files, publish_claims_only
from claimloom.jobs.polling import PollLog
from claimloom.jobs.repair import salvage_damaged_files
from claimloom.jobs.run_folders import consolidate_run_folders
from claimloom.jobs.typed import rewrite_typed_reports
from claimloom.operators.extract import (
    extract_claims,
    extract_denials,
    extract_submissions,
)
from claimloom.operators.polls import check_batch_completeness
from claimloom.operators.union import union_kind_tables
from claimloom.operators.windows import WindowRule
from claimloom.plans.catalog import QUERIES
from claimloom.session import build_session
from claimloom.sources.landing import open_files
from claimloom.sources.reports import build_report_manifest
from claimloom.sources.tables import read_table, read_tables
from claimloom.storage.hadoop import escape_glob
from claimloom.storage.scratch import create_scratch_folder, scratch_space
from claimloom.streaming.downloads import BatchGateStream
from claimloom.streaming.reports import LatestDatasetStream, ReportFileStream
from claimloom.streaming.sources import SWEEP_TRIGGERS, watch_folder

EXTRACTS = {
    "claims": extract_claims,
    "submissions": extract_submissions,
    "denials": extract_denials,
}
STREAM_JOBS = {
    "clean": ReportFileStream,
    "latest": LatestDatasetStream,
    "gate": BatchGateStream,
}


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the claims, submissions or denials of a date range from the portal's table."""
    return EXTRACTS[args.table](
        read_table(spark, args.tables, args.table), args.start, args.end
    )


def split_claims(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the claims history as one extract per date window."""
    rule = WindowRule(args.start, args.months, args.max_windows)
    extracts = split_claims_by_window(
        read_table(spark, args.tables, "claims"), args.output, args.as_of, rule
    )
    return extracts.groupBy("window_start").count().orderBy("window_start")


def manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the CSV files of the runs with their titles and kinds."""
    return build_report_manifest(
        open_files(spark, args.landing, args.run_date), args.kinds
    )


def poll(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a listing of the landing area to a poll log and report which runs are complete."""
    log = PollLog(spark, args.log)
    log.record(args.landing, args.run_date)
    return check_batch_completeness(log.read(), args.expected)


def consolidate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and merge the report files of all sites, and publish one dataset per kind."""
    result = consolidate_reports(
        spark,
        args.landing,
        args.output,
        args.kinds,
        run_date=args.run_date,
        match_columns=args.match_columns,
        require_all_kinds=args.require_all_kinds,
    )
    rows = union_kind_tables(
        {kind: dataset.select("run_date") for kind, dataset in result.datasets.items()}
    )
    return rows.groupBy("run_date", "kind").count().orderBy("run_date", "kind")


def clean_folders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean plain dated download folders, each into its own subfolder 'cleaned'."""
    result = consolidate_run_folders(spark, args.bases, args.kinds)
    for name in ("skipped_files", "other_folders", "missing_kinds"):
        if not getattr(result, name).isEmpty():
            print(f"{name.replace('_', ' ')}:")
            _show_or_write(getattr(result, name), args.save and f"{args.save}-{name}")
    return result.datasets


def publish_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish each site's latest run that has every kind, from and to any store configured in the session."""
    return publish_to_store(spark, args.landing, args.target, args.kinds)


def fill_lost(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing exports by publishing each export from the latest run that has rows for it."""
    published = backfill_missing_exports(
        spark, args.landing, args.target, kinds=args.kinds
    )
    rows = union_kind_tables(
        {kind: dataset.select("source_run") for kind, dataset in published.items()}
    )
    return rows.groupBy("source_run", "kind").count().orderBy("source_run", "kind")


def refresh_landed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish each site's latest complete run to the site's own folder."""
    log = PollLog(spark, args.poll_log or create_scratch_folder(spark, "polls"))
    if args.poll_log is None:
        log.record(args.landing, args.run_date)
        time.sleep(1)
        log.record(args.landing, args.run_date)
    options = {"run_date": args.run_date, "kinds": args.kinds}
    return daily_refresh_landed(
        spark, args.landing, log.read(), args.target, args.expected, **options
    )


def refresh_source(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload all history from the portal's tables and publish the three datasets."""
    tables = read_tables(spark, args.tables, "claims", "submissions", "denials")
    published = daily_refresh_from_source(*tables, args.start, args.as_of, args.target)
    return (
        union_kind_tables(
            {kind: dataset.select() for kind, dataset in published.items()}
        )
        .groupBy("kind")
        .count()
    )


def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the datasets of each site's latest run that have no verified upload."""
    attempts = spark.read.parquet(escape_glob(args.attempts))
    return resume_publication(spark, args.landing, attempts, args.target, args.kinds)


def merge_plain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge banner-less CSV files into Parquet, uncleaned."""
    return merge_plain_files(spark, args.folder, args.target).validation


def publish_claims(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the exports whose banner is exactly the claims title into Parquet, uncleaned."""
    return publish_claims_only(
        spark, open_files(spark, args.landing, args.run_date), args.target
    ).validation


def rewrite_typed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite each run's denials and submissions report with inferred types and without its banner."""
    selected_files = rewrite_typed_reports(
        spark, open_files(spark, args.landing, args.run_date), args.target
    )
    return selected_files.select("site_id", "run_date", "file_name", "object_name")


def salvage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recover the valid records from unreadable files."""
    return salvage_damaged_files(
        spark, open_files(spark, args.landing, args.run_date), args.output, args.kinds
    )


def upsert_claims(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert claims from run dates with new files into the current claims table."""
    return (
        upsert_current_claims(spark, args.landing, args.output, args.redo)
        .groupBy("last_run")
        .count()
    )


def append_denials(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append denials from run dates with new files to the insert-only table."""
    return (
        append_new_denials(spark, args.landing, args.output, args.redo)
        .groupBy("first_run")
        .count()
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Process files as they arrive, resuming from the last checkpoint."""
    files = watch_folder(
        spark, args.landing, args.quiet_seconds, SWEEP_TRIGGERS if args.interval else 1
    )
    STREAM_JOBS[args.job](spark, args.output).start(
        files, interval=args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a data folder."""
    return QUERIES[args.name](spark, args.tables)


def day(text: str) -> date:
    try:
        return as_date(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


def kinds_file(path: str) -> list[ReportKind]:
    try:
        return [
            ReportKind(**rule)
            for rule in json.loads(Path(path).read_text(encoding="utf-8"))
        ]
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(
            f"cannot read report kinds from {path}: {error}"
        ) from None


ARGUMENTS = {
    "landing": {"help": "folder with files at <site_id>/<MMDDYYYY>/<name>"},
    "bases": {
        "nargs": "+",
        "help": "folders with files at <MMDDYYYY>/<name>, or single run folders",
    },
    "folder": {"help": "folder with files at <site_id>/<name>"},
    "tables": {"help": "folder with one <table>.parquet per table"},
    "table": {"choices": EXTRACTS},
    "attempts": {"help": "Parquet log of earlier upload attempts"},
    "log": {"help": "folder of the poll log"},
    "output": {"help": "folder to write to"},
    "target": {"help": "existing folder to publish in"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of %(choices)s"},
    "--run-date": {
        "type": day,
        "metavar": "MMDDYYYY",
        "help": "look at this day's folders only",
    },
    "--start": {
        "type": day,
        "default": HISTORY_START,
        "metavar": "MMDDYYYY",
        "help": "first day to export",
    },
    "--end": {
        "type": day,
        "required": True,
        "metavar": "MMDDYYYY",
        "help": "last day to export",
    },
    "--months": {
        "type": int,
        "default": WindowRule.months,
        "help": "length of a window (%(default)s)",
    },
    "--max-windows": {
        "type": int,
        "default": WindowRule.max_windows,
        "help": "the last one grows (%(default)s)",
    },
    "--as-of": {
        "type": day,
        "default": date.today(),
        "metavar": "MMDDYYYY",
        "help": "history ends the day before",
    },
    "--redo": {
        "type": day,
        "nargs": "+",
        "default": [],
        "metavar": "MMDDYYYY",
        "help": "days to load again",
    },
    "--kinds": {
        "type": kinds_file,
        "default": DEFAULT_KINDS,
        "help": "JSON file with other title rules",
    },
    "--expected": {
        "type": int,
        "default": EXPECTED_FILES,
        "help": "CSV files in a complete run (%(default)s)",
    },
    "--poll-log": {
        "help": "log kept by the poll command; without it the folders are listed twice now"
    },
    "--match-columns": {
        "action": "store_true",
        "help": "merge renamed columns into the known ones",
    },
    "--require-all-kinds": {
        "action": "store_true",
        "help": "write nothing if a run lacks a kind of report",
    },
    "--job": {
        "choices": STREAM_JOBS,
        "default": "clean",
        "help": "what to do with the files (%(default)s)",
    },
    "--interval": {
        "help": "such as '30 seconds'; without it, stop when the files present are done"
    },
    "--quiet-seconds": {
        "type": int,
        "default": 0,
        "help": "take a file only when it has not changed for so long",
    },
    "--save": {
        "help": "store the whole result as Parquet in this new folder instead of showing its first rows"
    },
}
COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame | None], str] = {
    extract: "table tables --start --end --save",
    split_claims: "tables output --start --as-of --months --max-windows --save",
    manifest: "landing --run-date --kinds --save",
    poll: "landing log --run-date --expected --save",
    consolidate: "landing output --run-date --kinds --match-columns --require-all-kinds --save",
    clean_folders: "bases --kinds --save",
    publish_store: "landing target --kinds --save",
    fill_lost: "landing target --kinds --save",
    refresh_landed: "landing target --run-date --kinds --expected --poll-log --save",
    refresh_source: "tables target --start --as-of --save",
    resume: "landing attempts target --kinds --save",
    merge_plain: "folder target --save",
    publish_claims: "landing target --run-date --save",
    rewrite_typed: "landing target --run-date --save",
    salvage: "landing output --run-date --kinds --save",
    upsert_claims: "landing output --redo --save",
    append_denials: "landing output --redo --save",
    watch: "landing output --job --interval --quiet-seconds",
    query: "name tables --save",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="claimloom",
        description="Turn daily billing exports into clean, verified datasets.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in arg_names.split():
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_space(spark):
            result = args.command(spark, args)
            if result is not None:
                _show_or_write(result, args.save)
    except (FileNotFoundError, MissingKindsError, ValueError) as error:
        print(f"claimloom: {error}", file=sys.stderr)
        return 1
    return 0


def _show_or_write(df: DataFrame, folder: str | None) -> None:
    if folder is None:
        df.show(truncate=60)
    else:
        df.write.parquet(folder)
