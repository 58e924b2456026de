"""Streaming jobs that clean and publish report exports as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from claimloom.config import DEFAULT_KINDS, RUN_KEY, ReportKind
from claimloom.jobs.distribute import publish_site_datasets
from claimloom.operators.clean import clean_report_rows
from claimloom.operators.skew import salted_join
from claimloom.operators.union import (
    Layout,
    union_column_names_by_kind,
    with_standard_names,
)
from claimloom.session import run_concurrently
from claimloom.sinks.owned import recover_target
from claimloom.sinks.retry import RetryPolicy
from claimloom.sinks.steps import AppendOnlyTable, KeyedTable
from claimloom.sources.files import FileArchive, ListedFiles, get_small_file_threshold
from claimloom.sources.naming import is_report_file
from claimloom.sources.reports import inspect_reports, skipped_files
from claimloom.storage.distributed import write_raw_content
from claimloom.storage.scratch import materialize
from claimloom.streaming.base import StreamJob
from claimloom.streaming.sources import micro_batch_to_file_source

_FILE_SCHEMA = "site_id bigint, run_date date, file_name string"
_ROUTED_SCHEMA = (
    f"{_FILE_SCHEMA}, folder string, kind string, path string, size_bytes bigint"
)


class ReportFileStream(StreamJob):
    """Clean each new report file once and append its rows, tagged with their source file, to its kind's dataset.

    A file never spans micro-batches, so deduplicating its rows needs no state.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        kinds: Sequence[ReportKind] = DEFAULT_KINDS,
    ) -> None:
        super().__init__(spark, output)
        self.kinds = kinds
        self._datasets = {
            kind: AppendOnlyTable(self.table(kind.dataset), _FILE_SCHEMA)
            for kind in kinds
        }
        self._skipped = AppendOnlyTable(
            self.table("skipped_files"), f"{_FILE_SCHEMA}, reason string"
        )

    def transform(self, files_df: DataFrame) -> DataFrame:
        return files_df.where(is_report_file())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        source = micro_batch_to_file_source(self.spark, batch_df)
        if source.listing().isEmpty():
            return
        reports = inspect_reports(source, self.kinds).parsed()
        columns_by_kind = union_column_names_by_kind(reports.routed().manifest)

        def append_rows(kind: ReportKind | None) -> None:
            if kind is None:
                self._skipped.add(
                    batch_id, skipped_files(reports.manifest).drop("file_id")
                )
            elif kind.name in columns_by_kind:
                layout = Layout.of(
                    self._datasets[kind].schema(before=batch_id)
                ).extended(columns_by_kind[kind.name])
                self._datasets[kind].add(
                    batch_id, clean_report_rows(reports.routed(kind), layout)
                )

        run_concurrently(self.spark, append_rows, [*self.kinds, None])

    def dataset(self, kind: ReportKind) -> DataFrame:
        """Return all rows ingested for a report kind, with the union of all columns seen so far."""
        return with_standard_names(self._datasets[kind].read())

    def skipped_files(self) -> DataFrame:
        return self._skipped.read()


class LatestDatasetStream(StreamJob):
    """Keep ``output/site_id=<id>/<dataset>`` in sync with the site's latest run, regardless of file arrival order.

    A file from a newer run overwrites its dataset, one from the same run adds to it, and one from an older run is
    never parsed. A changed dataset is rebuilt from all files in its run, so replaying a batch is idempotent.
    Files from a watched folder are tracked by path only. Files that arrive as bytes have no path, so they are persisted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        kinds: Sequence[ReportKind] = DEFAULT_KINDS,
        retry: RetryPolicy = RetryPolicy(),
    ) -> None:
        super().__init__(spark, output)
        self.kinds, self.retry = kinds, retry
        self._routed = AppendOnlyTable(self.table("routed_files"), _ROUTED_SCHEMA)
        self._published = KeyedTable(
            self.table("published"),
            "site_id bigint, run_date date, kind string, n_files bigint, n_rows bigint",
            ["site_id", "kind"],
        )

    def transform(self, files_df: DataFrame) -> DataFrame:
        return files_df.where(is_report_file())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        source = micro_batch_to_file_source(self.spark, batch_df)
        if source.listing().isEmpty():
            return
        output = recover_target(self.spark, self.output)
        if isinstance(source, FileArchive):
            written_df = write_raw_content(
                source.files, f"{output}/arrivals", get_small_file_threshold(self.spark)
            )
            source = ListedFiles(materialize(written_df, "arrivals"))
        routed_df = (
            inspect_reports(source, self.kinds)
            .routed()
            .manifest.select(*source.files.columns, "run_date", "kind")
        )
        new_files_df = materialize(routed_df, "routed")
        self._routed.add(batch_id, new_files_df)

        to_rebuild_df = self._datasets_due(new_files_df, batch_id)
        run_dates = to_rebuild_df.agg(collect_set("run_date")).first()[0]
        if not run_dates:
            return
        candidates_df = self._routed.read().where(col("run_date").isin(run_dates))
        files_df = materialize(
            salted_join(
                candidates_df, to_rebuild_df, [*RUN_KEY, "kind"], ["file_name"]
            ),
            "files-due",
        )
        reports = inspect_reports(
            ListedFiles(files_df.drop("run_date", "kind")), self.kinds
        ).stored()
        row_counts_df = publish_site_datasets(reports, output, self.kinds, self.retry)
        file_counts_df = files_df.groupBy(*RUN_KEY, "kind").agg(
            count("*").alias("n_files")
        )
        self._published.upsert(
            batch_id, file_counts_df.join(row_counts_df, ["site_id", "kind"])
        )

    def published(self) -> DataFrame:
        """Return the published run for each site and kind, with its file count and verified row count."""
        return self._published.read()

    def _datasets_due(self, new_files_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the site, kind and run date of each dataset that this batch must rebuild."""
        latest_df = new_files_df.groupBy("site_id", "kind").agg(
            F.max("run_date").alias("run_date")
        )
        published_df = self._published.read(before=batch_id).select(
            "site_id", "kind", col("run_date").alias("current")
        )
        needs_rebuild = col("current").isNull() | (col("run_date") >= col("current"))
        return materialize(
            latest_df.join(published_df, ["site_id", "kind"], "left")
            .where(needs_rebuild)
            .drop("current"),
            "due",
        )
