"""Parse exported files from raw bytes into titles, headers, validation faults and records.

This module produces two kinds of DataFrame:

- A *manifest* has one row per file: its listing metadata, ``banner`` (line 1), ``columns`` and ``fault``.
- *Blocks* have the same columns plus ``records``, the parsed cells of a bounded range of one file's data
  records. A small file is a single block. Each block also has ``block_no`` (0-based), its file's
  ``n_blocks``, its ``first_row`` number (1-based), and an ``is_split`` flag for its file.

Each row carries its own header, so a single scan can handle files with any number of different schemas.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    lit,
    min_by,
    posexplode,
    when,
)

from claimloom.config import DEFAULT_KINDS, RUN_KEY, ReportKind
from claimloom.functions import banners, csv_text
from claimloom.functions.columns import built_once, evaluate_once, let
from claimloom.functions.header_names import column_names
from claimloom.functions.records import cell_positions, pad_record
from claimloom.sources.files import FileSource, ListedFiles, SizeTotals, is_small_file
from claimloom.sources.naming import (
    get_file_key_columns,
    folder_date,
    has_csv_suffix,
    is_report_file,
    with_run_date,
)
from claimloom.sources.splits import read_ranges, split_at_records, sum_preceding_ranges
from claimloom.storage.scratch import materialize

# Reasons a file can be unreadable, in priority order. If several apply, the first is reported.
FAULT_TYPES = ("empty", "encoding", "open_quote", "no_header", "long_row")

# Keep row groups small: each row holds an entire file, and a reader may decode a full row group at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.block.row.count.limit": 64,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def is_readable() -> Column:
    return col("fault").isNull()


def is_routed() -> Column:
    """Return whether a file is routed to a dataset, i.e. it is readable and has a report kind."""
    return is_readable() & col("kind").isNotNull()


class LargeFiles(NamedTuple):
    manifest: DataFrame
    # The byte range of each block.
    blocks: DataFrame


@dataclass(frozen=True, eq=False)
class Reports:
    """A set of inspected files, with access to their ``manifest`` and records.

    As long as files are only filtered, a small file is inspected and parsed in a single pass. A job
    that needs the manifest first should call ``parsed`` if it will use all files, or ``stored`` if it
    will select only a few. In both cases, no file is inspected or parsed twice.
    """

    source: FileSource
    has_banner: bool
    # Small files with their ``raw_content`` or, once parsed, their ``records``; None if they are read by address.
    # Large files in the scan bypass every filter, so materializing it reveals whether any exist.
    scanned: DataFrame | None
    # Lazily inspects the large files; returns None if there are none.
    large: Callable[[], LargeFiles | None]
    stored_manifest: DataFrame | None = None

    @cached_property
    def manifest(self) -> DataFrame:
        if self.stored_manifest is not None:
            return self.stored_manifest
        return self._with_large(self.scanned.drop("raw_content", "records"))

    @property
    def any_split(self) -> bool:
        return self.large() is not None

    def where(self, condition: Column) -> Reports:
        matches_or_large = condition | ~is_small_file(self.source.spark)
        return self._changed(
            lambda df: df.where(
                matches_or_large if "raw_content" in df.columns else condition
            )
        )

    def readable(self) -> Reports:
        return self.where(is_readable())

    def routed(self, kind: ReportKind | None = None) -> Reports:
        """Filter to files routed to any dataset, or to that of ``kind``. Other kinds are not validated."""
        return self.where(
            col("kind").isNotNull() if kind is None else col("kind") == kind.name
        ).readable()

    def with_columns(self, **columns: Column) -> Reports:
        """Add columns computed from each file's own manifest row."""
        return self._changed(lambda df: df.withColumns(columns))

    def stored(self) -> Reports:
        """Materialize the manifest so that it is cheap to reuse and to ``choose`` from."""
        if self.scanned is None or "records" in self.scanned.columns:
            return self
        scanned_df = materialize(self.source.addressed(self.scanned), "manifest")
        self.source.note_sizes(scanned_df)
        return replace(self, scanned=None, stored_manifest=self._with_large(scanned_df))

    def parsed(self, selected_columns: Sequence[str] | None = None) -> Reports:
        """Like ``stored``, but also parse and materialize the records of small, readable files in the same pass.

        If ``selected_columns`` is given, only those columns are kept, so duplicates can no longer be detected.
        """
        records = _parse_records(self.has_banner)
        files_df = evaluate_once(
            self.scanned.withColumn("block_no", lit(0)),
            records=when(is_readable(), records),
        )
        if selected_columns is not None:
            files_df = evaluate_once(
                files_df, positions=cell_positions(selected_columns)
            )
            projected = F.transform(
                "records",
                lambda record: F.transform("positions", lambda pos: get(record, pos)),
            )
            files_df = files_df.withColumns(
                {"records": projected, "columns": lit(list(selected_columns))}
            )
        files_df = files_df.drop("raw_content", "block_no", "positions")
        scanned_df = materialize(
            files_df, "records", ["kind"], **_SMALL_ROW_GROUP_OPTIONS
        )
        self.source.note_sizes(scanned_df)
        return replace(self, scanned=scanned_df)

    def choose(self, manifest_df: DataFrame) -> Reports:
        """Select the files in a manifest derived from this stored or parsed one. Their blocks inherit its columns."""
        manifest_df = materialize(manifest_df, "manifest")
        join_keys = self.source.path_columns
        scanned_df = (
            None
            if self.scanned is None
            else self.scanned.select(*join_keys, "records").join(manifest_df, join_keys)
        )
        return replace(self, scanned=scanned_df, stored_manifest=manifest_df)

    def runs(self) -> DataFrame:
        """Return every run that has a file, ignoring filters applied since. Only the file listing is needed."""
        return list_runs(self.source)

    def blocks(self, together: Sequence[str] = ()) -> DataFrame:
        """Return the files' records, unquoted but otherwise unchanged. See ``FileSource`` for ``together``."""

        def with_records(df: DataFrame) -> DataFrame:
            is_parsed = "records" in df.columns
            return (
                df
                if is_parsed
                else df.withColumn("records", _parse_records(self.has_banner)).drop(
                    "raw_content"
                )
            )

        return _union_by_name(map(with_records, self._contents(together)))

    def record_texts(self, with_header: bool = False) -> DataFrame:
        """Return blocks with ``texts`` (each record's raw text) instead of ``records``. Not valid after ``parsed``."""
        texts = _split_record_texts(self.has_banner, with_header)
        return (
            _union_by_name(self._contents())
            .withColumn("texts", texts)
            .drop("raw_content")
        )

    def read_small(self, together: Sequence[str] = ()) -> DataFrame:
        """Return the manifest rows of the small files, with their raw bytes or parsed records."""
        if self.scanned is None:
            return self.source.read_chosen(self.manifest, together)
        return self.scanned.where(is_small_file(self.source.spark))

    def _contents(self, together: Sequence[str] = ()) -> list[DataFrame]:
        # is_split is a literal in each union branch, so Spark can prune the branch that a filter excludes.
        single_block = {"block_no": 0, "n_blocks": 1, "first_row": 1, "is_split": False}
        dfs = [
            self.read_small(together).withColumns(
                {name: lit(value) for name, value in single_block.items()}
            )
        ]
        if large_files := self.large():
            manifest_df = (
                large_files.manifest
                if self.stored_manifest is None
                else self.stored_manifest
            )
            ranges_df = read_ranges(
                self.source, large_files.blocks.join(manifest_df, "path")
            )
            dfs.append(
                ranges_df.withColumn("is_split", lit(True)).drop("offset", "n_bytes")
            )
        return dfs

    def _with_large(self, scanned_df: DataFrame) -> DataFrame:
        small_df = scanned_df.where(is_small_file(self.source.spark))
        large_files = self.large()
        return (
            _union_by_name([small_df, large_files.manifest])
            if large_files
            else small_df
        )

    def _changed(self, transform: Callable[[DataFrame], DataFrame]) -> Reports:
        def transform_large_files() -> LargeFiles | None:
            large_files = self.large()
            return large_files and large_files._replace(
                manifest=transform(large_files.manifest)
            )

        scanned_df = None if self.scanned is None else transform(self.scanned)
        if self.stored_manifest is None:
            return replace(self, scanned=scanned_df, large=cache(transform_large_files))
        return replace(
            self, scanned=scanned_df, stored_manifest=transform(self.stored_manifest)
        )


def combine_reports(stored_reports: Sequence[Reports]) -> Reports:
    """Union stored reports over disjoint sets of listed files."""
    source = ListedFiles(
        _union_by_name(reports.source.files for reports in stored_reports)
    )
    source.sizes = SizeTotals(
        *map(sum, zip(*(reports.source.sizes for reports in stored_reports)))
    )
    large_file_sets = [
        large_files for reports in stored_reports if (large_files := reports.large())
    ]
    large_files = (
        LargeFiles(*map(_union_by_name, zip(*large_file_sets)))
        if large_file_sets
        else None
    )
    return Reports(
        source,
        stored_reports[0].has_banner,
        None,
        lambda: large_files,
        _union_by_name(reports.manifest for reports in stored_reports),
    )


def list_runs(source: FileSource) -> DataFrame:
    """Return every run for which the source has at least one file, regardless of file name."""
    return with_run_date(
        source.listing().select("site_id", "folder").distinct()
    ).select(*RUN_KEY)


def inspect_files(
    source: FileSource, has_banner: bool = True, together: Sequence[str] = ()
) -> Reports:
    """Determine each file's banner, columns and fault. File bodies are fully validated but not split into cells.

    ``together`` works as in ``FileSource.read_chosen`` and applies until the reports are materialized.
    """
    scanned_df = evaluate_once(
        _with_header_info(source.scan(together), has_banner),
        fault=_detect_fault(has_banner),
    )
    return Reports(
        source,
        has_banner,
        scanned_df,
        cache(partial(_inspect_large_files, source, has_banner)),
    )


def _inspect_large_files(source: FileSource, has_banner: bool) -> LargeFiles | None:
    """Split large files into blocks and validate each block independently against its file's header."""
    if source.large_files is None:
        return None
    blocks_df = split_at_records(source, has_banner)
    first_blocks_df = source.large_files.join(
        blocks_df.where(col("block_no") == 0), "path"
    )
    headers_df = _with_header_info(
        read_ranges(source, first_blocks_df, "n_head_bytes"), has_banner
    )
    headers_df = materialize(
        headers_df.select(*source.large_files.columns, "banner", "columns"),
        "large-heads",
    )

    validated_df = read_ranges(
        source,
        blocks_df.join(headers_df.select("path", "columns"), "path"),
        "n_head_bytes",
    ).select(
        *blocks_df.drop("known_fault", "n_head_bytes").columns,
        coalesce("known_fault", _detect_fault(has_banner)).alias("fault"),
        array_size(_split_record_texts(has_banner, with_header=False)).alias(
            "n_records"
        ),
    )
    validated_df = materialize(
        validated_df.withColumn(
            "first_row", sum_preceding_ranges(col("n_records")) + 1
        ),
        "checked-blocks",
    )
    highest_priority_fault = min_by(
        "fault", array_position(lit(list(FAULT_TYPES)), col("fault"))
    )
    manifest_df = headers_df.join(
        validated_df.groupBy("path").agg(highest_priority_fault.alias("fault")), "path"
    )
    return LargeFiles(
        materialize(manifest_df, "large-manifest"),
        validated_df.drop("fault", "n_records"),
    )


def inspect_reports(
    source: FileSource,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
    *,
    reading: Callable[[Column], Column] = banners.title,
    exact: bool = False,
    any_case: bool = False,
    together: Sequence[str] = (),
) -> Reports:
    """Inspect the report files of all runs and add their ``run_date``, ``title`` and ``kind``.

    ``reading`` extracts the title from the banner. The title must contain a kind's marker, or equal it if
    ``exact`` is set. File names only need to end in ``.csv``, matched case-sensitively unless ``any_case`` is set.
    """
    title = reading(col("banner"))
    derived_columns = {
        "run_date": folder_date(),
        "title": title,
        "kind": banners.classify_report_kind(title, kinds, exact),
    }
    reports = inspect_files(source.where(is_report_file(any_case)), together=together)
    return reports._changed(lambda df: df.withColumns(derived_columns).drop("banner"))


def build_report_manifest(
    source: FileSource, kinds: Sequence[ReportKind] = DEFAULT_KINDS
) -> DataFrame:
    """List each run's CSV files with their size, three parsed title variants and kind. Only line 1 is read."""
    files_df = evaluate_once(
        source.where(is_report_file(any_case=True)).read_first_lines(),
        banner=_extract_banner(),
    )
    files_df = files_df.withColumn("run_date", folder_date())
    banner = col("banner")
    return files_df.select(
        *get_file_key_columns(files_df),
        has_csv_suffix().alias("exact_suffix"),
        "size_bytes",
        banners.title(banner).alias("title"),
        banners.first_cell(banner).alias("first_cell"),
        banners.csv_cell(banner).alias("csv_cell"),
    ).withColumn("kind", banners.classify_report_kind(col("title"), kinds))


def read_numbered_records(reports: Reports) -> DataFrame:
    """Return one row per record of each readable file, with ``cells`` padded to full width. Row 0 is the header."""
    blocks_df = reports.readable().blocks()
    columns = col("columns")
    records = concat(
        array(columns),
        F.transform("records", lambda record: pad_record(record, columns)),
    )
    exploded_df = blocks_df.select(
        *get_file_key_columns(blocks_df),
        "block_no",
        "first_row",
        posexplode(records).alias("at", "cells"),
    )
    row_no = (col("first_row") + col("at") - 1).cast("bigint")
    is_data_or_first_header = (col("at") > 0) | (col("block_no") == 0)
    return exploded_df.where(is_data_or_first_header).select(
        *get_file_key_columns(blocks_df), row_no.alias("row_no"), "cells"
    )


def skipped_files(manifest_df: DataFrame) -> DataFrame:
    """Return the files not routed to any dataset, with their fault or ``unknown_title`` as ``reason``."""
    reason = coalesce("fault", lit("unknown_title"))
    return manifest_df.where(~is_routed()).select(
        *get_file_key_columns(manifest_df), reason.alias("reason")
    )


def _union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def _with_header_info(files_df: DataFrame, has_banner: bool) -> DataFrame:
    """Add ``banner`` and ``columns`` in separate steps, so that title filters run before the expensive parsing."""
    return evaluate_once(
        evaluate_once(files_df, banner=_extract_banner()),
        columns=_parse_column_names(has_banner),
    )


@built_once
def _file_text() -> Column:
    return csv_text.decode_file_text(col("raw_content"))


@built_once
def _extract_banner() -> Column:
    return csv_text.first_line(_file_text())


@built_once
def _parse_column_names(has_banner: bool) -> Column:
    header = csv_text.first_record(_file_text(), has_banner)
    return column_names(
        let(header, lambda record: when(record != "", csv_text.split_cells(record)))
    )


@built_once
def _detect_fault(has_banner: bool) -> Column:
    text, columns = _file_text(), col("columns")
    return (
        when(text == "", "empty")
        .when(~is_valid_utf8(text), "encoding")
        .when(columns.isNull(), "no_header")
        .when(
            csv_text.records_are_well_formed(
                text, has_banner, max_cells=array_size(columns)
            ),
            None,
        )
        .when(csv_text.records_are_well_formed(text, has_banner), "long_row")
        .otherwise("open_quote")
    )


@built_once
def _split_record_texts(has_banner: bool, with_header: bool) -> Column:
    texts = csv_text.split_records(_file_text(), has_banner)
    return (
        texts
        if with_header
        else F.filter(texts, lambda _, position: (position > 0) | (col("block_no") > 0))
    )


@built_once
def _parse_records(has_banner: bool) -> Column:
    return F.transform(
        _split_record_texts(has_banner, with_header=False), csv_text.split_cells
    )
