"""Delivery checks for duplicate or missing exports, volume drops and missed runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_format,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from claimloom.config import (
    CLAIMS,
    DEFAULT_KINDS,
    FILE_KEY,
    HISTORY_START,
    RUN_KEY,
    ReportKind,
)
from claimloom.functions.columns import evaluate_once
from claimloom.functions.values import parse_amount, parse_date
from claimloom.operators.clean import (
    clean_report_rows,
    clean_rows_without_dedup,
    count_cleaned_rows,
)
from claimloom.operators.runs import kind_names, get_latest_runs, filter_reports_by_runs
from claimloom.operators.skew import salted_join
from claimloom.operators.typed import with_claim_ids
from claimloom.operators.union import Layout
from claimloom.operators.windows import WindowRule
from claimloom.sources.digests import compute_file_digests
from claimloom.sources.files import FileSource
from claimloom.sources.naming import (
    file_label,
    is_report_file,
    list_report_files,
    with_run_date,
)
from claimloom.sources.reports import Reports, inspect_reports, list_runs
from claimloom.storage.scratch import materialize


def identical_downloads(source: FileSource) -> DataFrame:
    """Return report files that are byte-identical to an earlier file from the same site. Only digests are shuffled."""
    digests = with_run_date(
        compute_file_digests(source.where(is_report_file() & (col("size_bytes") > 0)))
    )
    hashed = digests.select(
        file_label(digests).alias("file_id"),
        *RUN_KEY,
        "modified_at",
        "size_bytes",
        "digest",
    )
    hashed = materialize(hashed, "digests")
    join_key = ["site_id", "digest"]
    groups = (
        hashed.groupBy(*join_key)
        .agg(
            F.min(struct("modified_at", "file_id", "run_date")).alias("original"),
            count("*").alias("n_files"),
        )
        .where(col("n_files") > 1)
    )
    duplicates = salted_join(hashed, groups, join_key, ["file_id"]).where(
        col("file_id") != col("original.file_id")
    )
    return duplicates.select(
        "file_id",
        *RUN_KEY,
        col("original.file_id").alias("original_file_id"),
        (col("run_date") == col("original.run_date")).alias("same_run"),
        "size_bytes",
    )


def overlapping_files(reports: Reports) -> DataFrame:
    """Return pairs of claims files in the same run that share claim ids, with the Jaccard similarity of their ids.

    To avoid a row-level self-join, claims are counted by the set of files they appear in, and only the
    distinct sets are exploded into pairs. Every pair of files generated this way is in the result.
    """
    labelled = reports.routed(CLAIMS).with_columns(
        file=file_label(reports.source.files)
    )
    rows = clean_rows_without_dedup(labelled, Layout(("claim_id",), (*RUN_KEY, "file")))
    file_sets = (
        with_claim_ids(rows)
        .groupBy("claim_id", *RUN_KEY)
        .agg(sort_array(collect_set("file")).alias("files"))
        .groupBy(*RUN_KEY, "files")
        .count()
    )
    a, b = col("file_a"), col("file_b")
    pairs = (
        file_sets.withColumn("file_a", explode("files"))
        .repartition(a)
        .withColumn("file_b", explode(F.filter("files", lambda other: other >= a)))
        .groupBy(a, b, *RUN_KEY)
        .agg(F.sum("count").alias("n_shared"))
    )
    # Each file is also paired with itself, so its maximum n_shared is its distinct id count.
    n_in_a, n_in_b = (
        F.max("n_shared").over(Window.partitionBy(file)) for file in (a, b)
    )
    return pairs.withColumn(
        "overlap", col("n_shared") / (n_in_a + n_in_b - col("n_shared"))
    ).where(a < b)


def claim_window_coverage(
    reports: Reports, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Count cleaned claim rows per run and export window, and check that they come from exactly one file."""
    rows = clean_report_rows(
        reports.routed(CLAIMS), Layout(("claim_created_date",), FILE_KEY)
    )
    day = col("day")
    per_file = (
        evaluate_once(rows, day=parse_date(col("claim_created_date")))
        .where((day >= lit(rule.start)) & (day < col("run_date")))
        .groupBy(*FILE_KEY, rule.window_start(day).alias("window_start"))
        .count()
    )
    expected = reports.runs().withColumn("window_start", explode(lit(rule.starts)))
    windows = (
        per_file.unionByName(expected, allowMissingColumns=True)
        .groupBy(*RUN_KEY, "window_start")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("n_rows"),
            count("file_name").alias("n_files"),
        )
    )
    status = (
        when(col("n_files") == 0, "empty")
        .when(col("n_files") == 1, "ok")
        .otherwise("repeated")
    )
    return windows.withColumn("verdict", status)


def find_exports_to_retry(
    source: FileSource,
    rule: WindowRule = WindowRule(),
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
) -> DataFrame:
    """Return requests to retry for exports that had rows in an earlier run but have none in the site's latest run.

    The portal may accept a request whose file never arrives or is unreadable. A run counts even if it contains
    only incomplete downloads. Windows that have always been empty are not retried. Date bounds use the
    format expected by the export form.
    """
    reports = inspect_reports(source, kinds).routed().parsed(["claim_created_date"])
    rows = clean_rows_without_dedup(
        reports, Layout(("claim_created_date",), (*RUN_KEY, "kind"))
    )
    day = col("day")
    is_windowed = col("kind") == CLAIMS.name
    start = when(~is_windowed, lit(rule.start)).when(
        day < col("run_date"), rule.window_start(day)
    )
    missing_exports = (
        evaluate_once(
            rows, day=when(is_windowed, parse_date(col("claim_created_date")))
        )
        .groupBy("site_id", "kind", start.alias("start"))
        .agg(F.max("run_date").alias("last_delivered"))
        .join(get_latest_runs(list_runs(source)), "site_id")
        .where(
            (col("last_delivered") < col("run_date")) & (col("start") < col("run_date"))
        )
    )
    next_start = when(
        is_windowed,
        array_min(F.filter(lit(rule.starts), lambda other: other > col("start"))),
    )
    return missing_exports.select(
        *RUN_KEY,
        coalesce(
            *(when(col("kind") == kind.name, kind.report_name) for kind in kinds)
        ).alias("report_name"),
        date_format("start", "MMddyyyy").alias("start_text"),
        date_format(date_sub(least(next_start, "run_date"), 1), "MMddyyyy").alias(
            "end_text"
        ),
        "last_delivered",
    )


def run_volume_change(
    reports: Reports, min_percent: int = 90, kinds: Sequence[ReportKind] = DEFAULT_KINDS
) -> DataFrame:
    """Compare cleaned row counts per run and kind with the site's previous run, flagging volume drops as ``shrunk``."""
    counts = (
        count_cleaned_rows(reports.routed())
        .select(*RUN_KEY, "kind", "n_rows")
        .union(reports.runs().select(*RUN_KEY, explode(kind_names(kinds)), lit(0)))
        .groupBy(*RUN_KEY, "kind")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    curr = col("n_rows")
    prev = col("previous_rows")
    return counts.withColumn(
        "previous_rows",
        lag(curr).over(Window.partitionBy("site_id", "kind").orderBy("run_date")),
    ).withColumns(
        {
            "ratio": try_divide(curr, prev),
            "shrunk": coalesce(curr * 100 < prev * min_percent, lit(False)),
        }
    )


def missed_runs(source: FileSource) -> DataFrame:
    """Return each site's date ranges with no report files, from its first run to the latest run across all sites."""
    runs = list_report_files(source.listing()).select(*RUN_KEY).distinct()
    next_run_date = lead("run_date").over(
        Window.partitionBy("site_id").orderBy("run_date")
    )
    latest_run_date = runs.agg(F.max("run_date")).scalar()
    gaps = runs.withColumn("following", next_run_date).select(
        "site_id",
        date_add("run_date", 1).alias("gap_start"),
        coalesce(date_sub("following", 1), latest_run_date).alias("gap_end"),
    )
    return gaps.withColumn("n_days", datediff("gap_end", "gap_start") + 1).where(
        col("n_days") > 0
    )


def reconcile_export_to_source(
    reports: Reports, claims: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Return claims that differ between each site's latest claims export and the portal's source table."""
    exports = reports.routed(CLAIMS).stored()
    latest_runs = get_latest_runs(exports.manifest)
    rows = clean_rows_without_dedup(
        filter_reports_by_runs(exports, latest_runs),
        Layout(("claim_id", "total_charge")),
    )
    exported = with_claim_ids(rows).select(
        *RUN_KEY,
        "claim_id",
        lit(True).alias("exported"),
        parse_amount(col("total_charge")).alias("export_charge"),
    )
    created = col("claim_created_date")
    source_claims = claims.where(created >= lit(start)).select(
        "site_id", "claim_id", created, "total_charge"
    )
    expected = (
        salted_join(source_claims, latest_runs, ["site_id"], ["claim_id"])
        .where(created < col("run_date"))
        .select(
            *RUN_KEY,
            "claim_id",
            lit(True).alias("expected"),
            col("total_charge").alias("source_charge"),
        )
    )
    merged = (
        exported.unionByName(expected, allowMissingColumns=True)
        .groupBy(*RUN_KEY, "claim_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("exported", "expected", "export_charge", "source_charge")
            )
        )
    )
    mismatch_type = (
        when(col("exported").isNull(), "not_exported")
        .when(col("expected").isNull(), "not_in_source")
        .when(~col("export_charge").eqNullSafe(col("source_charge")), "charge_differs")
    )
    compared = merged.select(
        *RUN_KEY,
        "claim_id",
        mismatch_type.alias("problem"),
        "export_charge",
        "source_charge",
    )
    return compared.where(col("problem").isNotNull())
