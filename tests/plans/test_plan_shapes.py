"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from claimloom.config import CLAIM_COLUMNS, CLAIMS
from claimloom.operators.clean import clean_report_rows
from claimloom.operators.union import Layout
from claimloom.plans.catalog import QUERIES
from claimloom.plans.inputs import load_landed_reports
from claimloom.sources import files
from claimloom.sources.landing import open_files
from claimloom.sources.reports import inspect_reports
from tests.support.landing import write_landing_folder, claims_file


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("extract_claims", "claim_created_date"),
        ("extract_submissions", "claim_created_date"),
        ("extract_denials", "denial_day"),
        ("adaptive_export_windows", "claim_created_date"),
    ],
)
def test_date_filters_are_pushed_down_to_scan(spark, sample_tables, name, column):
    plan = get_explain_output(QUERIES[name](spark, sample_tables), "formatted")
    assert (
        f"GreaterThanOrEqual({column}," in plan
        and f"LessThanOrEqual({column},2026-01-03)" in plan
    )
    assert "entered_at" not in plan


def test_metadata_only_query_prunes_content_column(spark, sample_tables):
    assert "raw_content" not in get_explain_output(
        QUERIES["missed_runs"](spark, sample_tables), "formatted"
    )


def test_cleaning_large_archive_uses_single_scan_without_shuffle_or_python_udfs(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(files, "BYTES_PER_TASK", 1000)
    plan = get_explain_output(
        clean_report_rows(
            load_landed_reports(spark, sample_tables).routed(CLAIMS),
            Layout(CLAIM_COLUMNS),
        )
    )
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|Arrow", plan)
    assert (
        plan.count("regexp_extract_all") == 3
    ), "the header, the records and their cells are each cut once"
    assert plan.rindex("Scale_data_report") > plan.rindex(
        "long_row"
    ), "other kinds are dropped before they are checked"


@pytest.mark.parametrize(
    "name",
    [
        "claim_lifecycle",
        "consolidate_matched_columns",
        "consolidate_one_day",
        "diff_consecutive_runs",
        "late_claims",
        "publish_by_practice",
        "reconcile_export_to_source",
        "remove_surviving_duplicates",
        "resume_publication",
        "rewrite_typed_reports",
        "upsert_current_claims",
        "validate_merged_parquet",
    ],
)
def test_raw_content_is_scanned_once_and_never_shuffled(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(files, "estimated_bytes", lambda df: 1 << 60)
    session = spark.newSession()
    status_store = spark._jsparkSession.sharedState().statusStore()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.ui.explainMode", "formatted")

    def get_recent_executions() -> dict[int, object]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(80)
        return {
            executions.apply(index).executionId(): executions.apply(index)
            for index in range(executions.size())
        }

    last_execution_id = max(get_recent_executions(), default=-1)
    QUERIES[name](session, awkward_tables).collect()
    plans = "\n\n".join(
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id > last_execution_id
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan|Exchange).*\n(?:Output|Input).*raw_content",
        plans,
        re.MULTILINE,
    )
    assert plan_nodes == ["Scan"]


def test_only_large_file_records_are_shuffled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(files.SMALL_FILE_SETTING, 100)
    landing_dir = write_landing_folder(
        tmp_path,
        {
            "1/01022026/a.csv": claims_file("a"),
            "1/01022026/b.csv": claims_file(*"a" * 99),
        },
    )
    plan = get_explain_output(
        clean_report_rows(
            inspect_reports(open_files(session, landing_dir)).stored().routed(),
            Layout(("a",)),
        )
    )
    assert plan.count("MapInArrow") == 2, "small and large files are each read once"
    assert len(re.findall(r"Exchange hashpartitioning\(.*_share", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "denial_rate_by_payer_month",
        "denial_resubmission",
        "duplicate_billing",
        "missed_runs",
        "orphan_rows",
        "overlapping_files",
        "plan_export_requests",
        "request_gaps_and_overlaps",
        "route_by_header",
        "unsubmitted_backlog",
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(spark, sample_tables, name):
    assert not re.search(
        "Cartesian|NestedLoop", get_explain_output(QUERIES[name](spark, sample_tables))
    )
