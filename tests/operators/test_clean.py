from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from claimloom.operators.clean import (
    clean_table,
    clean_report_rows,
    deduplicate_reports,
    merge_report_rows,
)
from claimloom.operators.typed import scan_typed_csv
from claimloom.operators.union import Layout, select_report_columns, union_column_names
from claimloom.sinks.formats import write_dataset
from claimloom.sources.files import SMALL_FILE_SETTING
from claimloom.sources.reports import inspect_reports
from tests.support import model
from tests.support.compare import assert_rows_equal
from tests.support.landing import claims_file, make_single_run_archive, table

AB_LAYOUT = Layout(("a", "b"), keys=())


def make_routed_reports(spark, *contents):
    return inspect_reports(make_single_run_archive(spark, contents)).routed()


def test_normalizes_nulls_then_deduplicates_then_trims(spark, any_file_size):
    lines = [
        "1,NA",
        "1,",
        "1",
        '"1","null"',
        "2, N/A ",
        "3,x",
        "3,x ",
        "4,  ",
        "007,12.50",
        ",",
        "a,b",
        "a,b",
    ]
    reports = make_routed_reports(
        spark, claims_file("a,b", *lines), claims_file("b,a", "x,3")
    )
    expected = [
        ("1", None),
        ("2", "N/A"),
        *[("3", "x")] * 3,
        ("4", ""),
        ("007", "12.50"),
        (None, None),
        ("a", "b"),
    ]
    assert_rows_equal(clean_report_rows(reports, AB_LAYOUT), expected)


def test_deduplication_compares_columns_outside_layout(spark):
    assert_rows_equal(
        clean_report_rows(
            make_routed_reports(spark, claims_file("a,z", "1,x", "1,y")), AB_LAYOUT
        ),
        [("1", None)] * 2,
    )


def test_merge_preserves_duplicates_and_whitespace(spark):
    assert_rows_equal(
        merge_report_rows(
            make_routed_reports(spark, claims_file("a,b", " 1,NA", " 1,NA")), AB_LAYOUT
        ),
        [(" 1", None)] * 2,
    )


def test_cleaning_matches_python_reference(spark, any_file_size):
    rng = Random(2)
    cell_values = ["", "NA", " NA", "x", "x ", '"x"', '"x,"', '"x\r\n"', "y"]
    contents = [
        claims_file(
            "a,b",
            *(
                ",".join(rng.choices(cell_values, k=rng.randint(1, 2)))
                for _ in range(n_records)
            ),
        )
        for n_records in range(0, 200, 5)
    ]
    expected = [
        (file_id, *row)
        for file_id, text in enumerate(contents)
        for row in model.parse(text).cleaned
    ]
    assert_rows_equal(
        clean_report_rows(
            make_routed_reports(spark, *contents), Layout(("a", "b"), ("file_id",))
        ),
        expected,
    )


def test_heavily_duplicated_record_does_not_skew_block_sizes(spark):
    session = spark.newSession()
    session.conf.set(SMALL_FILE_SETTING, 8000)
    content = claims_file(
        "a", *(f"{i:05}" if i % 2 else "again" for i in range(10_000))
    )
    block_sizes = [
        size
        for (size,) in deduplicate_reports(make_routed_reports(session, content))
        .select(F.size("records"))
        .collect()
    ]
    assert sum(block_sizes) == 5001 and max(block_sizes) < 150


def test_clean_table_normalizes_nulls_then_deduplicates_then_trims(spark):
    rows = [(1, "NA", [" NA"]), (1, None, [" NA"]), (2, " NA", None), (2, "NA ", None)]
    cleaned_df = clean_table(
        table(spark, rows, "id int, `a.b` string, codes array<string>")
    )
    assert_rows_equal(
        cleaned_df, [(1, None, [" NA"]), (2, "NA", None), (2, "NA", None)]
    )


def test_union_orders_columns_by_first_appearance(spark):
    reports = make_routed_reports(
        spark, claims_file("b,a", "1,2"), claims_file("c,a, a,a,")
    )
    assert union_column_names(reports.manifest) == (
        "b",
        "a",
        "c",
        " a",
        "a.1",
        "Unnamed: 4",
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_column_names_differing_only_in_case_stay_distinct_on_write(
    spark, tmp_path, file_format
):
    column_names = ("id", "ID", "site_id", "id (2)", "x.y`z")
    cleaned_df = clean_report_rows(
        make_routed_reports(spark, claims_file(",".join(column_names), "a,b,c,d,e")),
        Layout(column_names, ("site_id",)),
    )
    written_df = write_dataset(cleaned_df, str(tmp_path), file_format)
    assert written_df.columns == [
        "site_id",
        "id (3)",
        "ID",
        "site_id (2)",
        "id (2)",
        "x.y`z",
    ]
    assert_rows_equal(
        select_report_columns(written_df, ["ID", "id (2)", "absent"]),
        [(1, "b", "d", None)],
    )


def test_typed_scan_infers_common_column_types_across_files(spark):
    reports = make_routed_reports(
        spark,
        claims_file("n,x,flag,day", "007,1,true,01/02/2026"),
        claims_file("n,flag", " 8,FALSE"),
    )
    typed_df = scan_typed_csv(reports).drop("site_id", "run_date")
    assert typed_df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("flag", "boolean"),
        ("day", "string"),
    ]
    assert_rows_equal(typed_df, [(7, 1.0, True, "01/02/2026"), (8, None, False, None)])
