"""Publish datasets to per-site and per-practice folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat,
    concat_ws,
    date_format,
    explode,
    lit,
    when,
)

from claimloom.analytics.uploads import is_verified
from claimloom.config import CLAIMS, DEFAULT_KINDS, DENIALS, RUN_KEY, ReportKind
from claimloom.functions.values import MONEY_TYPE
from claimloom.jobs.consolidate import write_skipped_files
from claimloom.operators.runs import (
    get_latest_run_files,
    kind_names,
    get_latest_runs,
    object_name_for_kind,
    filter_reports_by_runs,
    runs_with_all_kinds,
)
from claimloom.operators.skew import salted_join
from claimloom.sinks.files import publish_single_csv
from claimloom.sinks.formats import read_dataset
from claimloom.sinks.owned import (
    describe_datasets,
    recover_target,
    partition_path,
    publish_parts,
    with_receipts,
    write_parts,
)
from claimloom.sinks.retry import RetryPolicy
from claimloom.sources.files import FileSource
from claimloom.sources.landing import open_files
from claimloom.sources.naming import list_report_files, with_run_date
from claimloom.sources.reports import Reports, inspect_reports, is_routed
from claimloom.storage.scratch import materialize


def publish_site_datasets(
    reports: Reports, target: str, kinds: Sequence[ReportKind], retry: RetryPolicy
) -> DataFrame:
    """Overwrite the dataset of each site and kind that has a routed file, and return ``n_rows`` for each."""
    parts = write_parts(reports.routed(), ["site_id"], ["run_date"], kinds)
    publish_parts(parts, lit(target), partition_path("site_id"), retry)
    return parts.groupBy("site_id", "kind").agg(F.sum("n_rows").alias("n_rows"))


def publish_to_store(
    spark: SparkSession,
    landing: str,
    container: str,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Publish each site's latest run that has every kind to ``container/<site_id>/<object_name>``.

    Both URIs may point to any store in the session's Hadoop configuration. The job fails before writing anything
    if tasks cannot reach a store or the container does not exist. Returns each dataset's run, ``object_path``,
    row count and total text length, as read back from the store.
    """
    container = recover_target(spark, container)
    source = open_files(spark, landing)
    reports = inspect_reports(source, kinds).stored()
    write_skipped_files(reports, f"{container}/_reports", source)
    selected = filter_reports_by_runs(
        reports.routed(), get_latest_runs(runs_with_all_kinds(reports.manifest, kinds))
    )
    parts = write_parts(selected, ["site_id"], [], kinds)
    publish_parts(parts, lit(container), col("site_id").cast("string"), retry)

    datasets = parts.select(
        "site_id", concat_ws("/", "site_id", "object_name").alias("object_path")
    ).distinct()
    path = concat(lit(f"{container}/"), "object_path")
    dataset_stats = with_receipts(describe_datasets(datasets, path), path)
    return dataset_stats.select(
        "site_id", "receipt.run_date", "object_path", "n_rows", "n_chars"
    )


def resume_publication(
    spark: SparkSession,
    landing: str | FileSource,
    attempts: DataFrame,
    target: str,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Publish the datasets from each site's latest run that have no verified upload yet.

    A dataset is skipped if ``attempts`` has a verified upload for it or its published copy has a receipt for that run.
    Returns, per site and object, the ``action`` taken (kept, no_input or published) and the published row count.
    """
    target = recover_target(spark, target)
    source = open_files(spark, landing)
    latest_files = get_latest_run_files(
        list_report_files(source.listing().select(source.path_columns))
    )
    reports = inspect_reports(
        source.only(materialize(latest_files, "newest-files")), kinds
    ).stored()

    join_keys = [*RUN_KEY, "object_name"]
    uploaded = (
        with_run_date(attempts)
        .where(is_verified())
        .select(*join_keys, lit(True).alias("uploaded"))
        .distinct()
    )
    is_done = col("uploaded") | (col("receipt.run_date") == col("run_date"))
    action = (
        when(is_done, "kept")
        .when(array_contains("routed", col("kind")), "published")
        .otherwise("no_input")
    )
    plan = (
        reports.manifest.groupBy(*RUN_KEY)
        .agg(collect_set(when(is_routed(), col("kind"))).alias("routed"))
        .withColumn("kind", explode(kind_names(kinds)))
        .withColumn("object_name", object_name_for_kind(kinds))
        .join(uploaded, join_keys, "left")
    )
    plan = with_receipts(
        plan, concat_ws("/", lit(target), partition_path("site_id"), "object_name")
    )
    plan = materialize(
        plan.select(*join_keys, "kind", action.alias("action")), "publication-plan"
    )

    pending = plan.where(col("action") == "published").select("site_id", "kind")
    selected = reports.choose(
        salted_join(reports.manifest, pending, ["site_id", "kind"], ["file_name"])
    )
    result = plan.join(
        publish_site_datasets(selected, target, kinds, retry),
        ["site_id", "kind"],
        "left",
    )
    return result.select(*join_keys, "action", "n_rows")


def publish_by_practice(
    spark: SparkSession,
    landing: str | FileSource,
    target: str,
    site_practices: DataFrame | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Publish the cleaned claims from each site's latest run with a claims file to ``target/practice_id=<id>/``.

    An archive may provide each file's ``practice_id``; otherwise ``site_practices`` maps each ``site_id`` being
    published to its practice. Returns the ``practice_id``, site and run of every row now in the target.
    """
    target = recover_target(spark, target)
    source = open_files(spark, landing)
    if ("practice_id" in source.listing().columns) == (site_practices is not None):
        raise ValueError(
            "exactly one of the files and site_practices must give the practice_id"
        )
    reports = inspect_reports(source).routed(CLAIMS).stored()
    files = get_latest_run_files(reports.manifest)
    if site_practices is not None:
        files = salted_join(files, site_practices, ["site_id"], ["file_name"])
    parts = write_parts(reports.choose(files), ["practice_id"], RUN_KEY, [CLAIMS])
    keys_df = files.select("practice_id", *RUN_KEY)
    if parts.isEmpty():
        return keys_df
    publish_parts(parts, lit(target), partition_path("practice_id"), retry)
    return read_dataset(
        spark,
        target,
        CLAIMS.file_format,
        keys_df.schema,
        f"practice_id=*/{CLAIMS.object_name}",
    )


def publish_denials_files(
    denials: DataFrame, target: str, retry: RetryPolicy = RetryPolicy()
) -> None:
    """Publish each site's denials as the single file ``target/<site_id>/denials_report.csv``."""
    rows = denials.select(
        "site_id",
        "claim_id",
        date_format("denial_day", "MM/dd/yyyy").alias("denial_day"),
        "denial_type",
        col("total_charge").cast(MONEY_TYPE),
        "reason",
    )
    publish_single_csv(rows, target, DENIALS.object_name, "site_id", retry)
