"""Incremental loads that update tables one run date at a time instead of doing a full refresh."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, struct, when, xxhash64

from claimloom.config import (
    CLAIM_COLUMNS,
    CLAIMS,
    DEFAULT_KINDS,
    DENIAL_DETAILS,
    DENIALS,
    FILE_KEY,
    RUN_KEY,
    ReportKind,
)
from claimloom.functions.values import as_date, compact_date, parse_id
from claimloom.jobs.consolidate import build_cleaned_datasets, get_run_dates
from claimloom.operators.clean import clean_rows_without_dedup
from claimloom.operators.runs import get_latest_runs
from claimloom.operators.skew import salted_join
from claimloom.operators.union import Layout
from claimloom.session import map_concurrently, run_concurrently
from claimloom.sinks.formats import read_dataset
from claimloom.sinks.snapshots import write_run_snapshot
from claimloom.sinks.steps import VersionedTable
from claimloom.sources.files import FileSource
from claimloom.sources.landing import open_files
from claimloom.sources.naming import list_report_files
from claimloom.sources.reports import Reports, inspect_reports
from claimloom.storage.hadoop import HadoopFiles
from claimloom.storage.scratch import materialize

CURRENT_CLAIMS_SCHEMA = "site_id bigint, claim_id bigint, status string, total_charge string, first_run date, last_run date"
DENIAL_KEY_COLUMNS = ("denial_type", *DENIAL_DETAILS)


def store_run_snapshots(
    spark: SparkSession,
    landing: str | FileSource,
    store: str,
    run_date: date | str | None = None,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
) -> dict[ReportKind, DataFrame]:
    """Overwrite the ``store/<dataset>/run_date=<day>`` partition for every landed date, or only for ``run_date``.

    Rows retain their source file's ``modified_at``. Returns, per kind, the run key and ``modified_at`` of
    every row now in the store, including partitions this call did not write.
    """
    keys = (*RUN_KEY, "modified_at")
    partition_keys = ["folder"] if run_date is None else []
    reports = (
        inspect_reports(
            open_files(spark, landing, run_date), kinds, together=partition_keys
        )
        .routed()
        .parsed()
    )
    cleaned = build_cleaned_datasets(reports, kinds, keys)
    run_dates = get_run_dates(reports, run_date)
    empty_df = reports.manifest.select(*keys).limit(0)

    def write_snapshot(kind: ReportKind) -> DataFrame:
        write_run_snapshot(
            cleaned.get(kind, empty_df), f"{store}/{kind.dataset}", *run_dates
        )
        return read_dataset(
            spark, f"{store}/{kind.dataset}", "parquet", empty_df.schema
        )

    return map_concurrently(spark, write_snapshot, kinds)


class DailyLoadTable:
    """A ``VersionedTable`` with one step per load of a run date. Step labels act as checkpoints for resuming.

    A label contains the run date and a checksum of its file names and modification times. A date is reloaded if
    its files have changed since its last load (for example, late-arriving site data) or if it is in ``redo``.
    """

    def __init__(
        self, path: str, source: FileSource, redo: Collection[date | str]
    ) -> None:
        self.steps = VersionedTable(source.spark, path)
        self.finished = self.steps.finished()
        checksum = F.hex(bit_xor(xxhash64(*FILE_KEY, "modified_at")))
        daily_checksums = (
            list_report_files(source.listing())
            .groupBy("run_date")
            .agg(checksum)
            .collect()
        )
        labels = {
            day: f"{digest}-{compact_date(day)}"
            for day, digest in sorted(daily_checksums)
        }
        loaded_labels = set(self.finished.values()) - {
            labels.get(as_date(day)) for day in redo
        }
        self.due = {
            day: label for day, label in labels.items() if label not in loaded_labels
        }
        self.due_files = source.where(
            col("folder").isin(list(map(compact_date, self.due)))
        )

    def add(self, day: date, rows: DataFrame) -> None:
        self.finished[self.steps.append(rows, self.due[day])] = self.due[day]


def upsert_current_claims(
    spark: SparkSession,
    landing: str | FileSource,
    table: str,
    redo: Collection[date | str] = (),
) -> DataFrame:
    """Upsert run dates with new files, oldest first, into a table keyed by site and claim, and return it.

    Each merge writes a new version under ``table/versions``; every export is a full reload, so a merge
    touches nearly all rows anyway. Rows without a valid id are quarantined in ``table/set_aside``. Dates in
    ``redo`` are always reprocessed. Late-arriving data never overwrites rows from a newer run.
    """
    loads = DailyLoadTable(f"{table}/versions", open_files(spark, landing), redo)
    reports = (
        inspect_reports(loads.due_files, together=["folder"])
        .routed(CLAIMS)
        .parsed(CLAIM_COLUMNS)
    )
    staged = _stage_claims(reports)
    side_tables = {
        "set_aside": staged.where(col("claim_id").isNull()).select(
            *RUN_KEY, "unusable.*"
        ),
        "runs": reports.manifest.select(*RUN_KEY),
    }
    _, runs = run_concurrently(
        spark,
        lambda name: _append_new_rows(side_tables[name], f"{table}/{name}"),
        side_tables,
    )

    def read_current() -> DataFrame:
        return loads.steps.read(CURRENT_CLAIMS_SCHEMA, list(loads.finished)[-1:])

    for day in loads.due:
        loads.add(
            day,
            _merge_claims(
                read_current(),
                staged.dropna(subset="claim_id").where(col("run_date") == day),
            ),
        )

    claims = salted_join(
        read_current(), get_latest_runs(runs), ["site_id"], ["claim_id"]
    )
    return claims.withColumn("still_listed", col("last_run") == col("run_date")).drop(
        "run_date"
    )


def _append_new_rows(df: DataFrame, path: str) -> DataFrame:
    """Append the distinct rows that are not already in the table, and return the table."""
    spark = df.sparkSession
    HadoopFiles(spark).make_folder(path)
    df.subtract(read_dataset(spark, path, "parquet", df.schema)).write.mode(
        "append"
    ).parquet(path)
    return read_dataset(spark, path, "parquet", df.schema)


def _stage_claims(reports: Reports) -> DataFrame:
    """Stage all pending claims, partitioned by run date. Only rows without a valid id retain every column."""
    rows = clean_rows_without_dedup(
        reports, Layout(CLAIM_COLUMNS, (*FILE_KEY, "modified_at"))
    )
    claim_id = parse_id(col("claim_id"))
    invalid_row = when(claim_id.isNull(), struct("file_name", *CLAIM_COLUMNS)).alias(
        "unusable"
    )
    projected = rows.select(
        *RUN_KEY,
        "modified_at",
        claim_id.alias("claim_id"),
        "status",
        "total_charge",
        invalid_row,
    )
    return materialize(projected, "claims", ["run_date"])


def _merge_claims(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Deduplicate one day's updates and merge them in a single aggregation, keeping the latest row per claim."""
    incoming = updates.withColumns(
        {"first_run": col("run_date"), "last_run": col("run_date")}
    )
    versions = current.unionByName(
        incoming.select(*current.columns, "modified_at"), allowMissingColumns=True
    )
    merged = versions.groupBy("claim_id", "site_id").agg(
        F.max(struct("last_run", "modified_at", "status", "total_charge")).alias(
            "newest"
        ),
        F.min("first_run").alias("first_run"),
    )
    return merged.select(
        "site_id",
        "claim_id",
        "newest.status",
        "newest.total_charge",
        "first_run",
        "newest.last_run",
    )


def append_new_denials(
    spark: SparkSession,
    landing: str | FileSource,
    table: str,
    redo: Collection[date | str] = (),
) -> DataFrame:
    """Append new denials to the insert-only ``table``, one run date at a time, and return the table.

    Denials have no id, so the natural key is the site plus the text of the denial type and details.
    """
    loads = DailyLoadTable(table, open_files(spark, landing), redo)
    natural_key = ["site_id", *DENIAL_KEY_COLUMNS]
    reports = (
        inspect_reports(loads.due_files).routed(DENIALS).parsed(DENIAL_KEY_COLUMNS)
    )
    rows = clean_rows_without_dedup(reports, Layout(DENIAL_KEY_COLUMNS))
    # Every export repeats the full history, so deduplicating to each denial's first run date greatly shrinks the loads.
    first_seen = rows.groupBy(*natural_key).agg(F.min("run_date").alias("first_run"))
    staged = materialize(first_seen, "denials", ["first_run"])

    def read_existing() -> DataFrame:
        return loads.steps.read(staged.schema, loads.finished)

    for day in loads.due:
        incoming, existing = staged.where(col("first_run") == day), read_existing()
        loads.add(
            day,
            incoming.join(
                existing,
                [incoming[name].eqNullSafe(existing[name]) for name in natural_key],
                "left_anti",
            ),
        )
    return read_existing()
