from __future__ import annotations

from datetime import timedelta

from claimloom.operators import polls
from tests.support.compare import assert_rows_equal
from tests.support.landing import BASE_TIME, POLL_SCHEMA, table

ABSENT = object()


def poll_log(
    spark,
    sizes_by_site: dict[int, dict[str | None, list]],
    first_poll: int = 1,
    seconds_apart: int = 3,
):
    """Build a poll log from each file's size at each poll, keyed by site and file name. Every row is duplicated."""
    rows = [
        (
            site_id,
            "01022026",
            first_poll + poll_index,
            BASE_TIME + timedelta(seconds=poll_index * seconds_apart),
            file_name,
            size,
        )
        for site_id, sizes_by_file in sizes_by_site.items()
        for file_name, sizes in sizes_by_file.items()
        for poll_index, size in enumerate(sizes)
        if size is not ABSENT
    ]
    return table(spark, rows * 2, POLL_SCHEMA)


def test_quick_and_strict_stability(spark):
    sizes_by_file = {
        "empty": [0, 0, 0, 0],
        "just done": [1, 2, 5, 5],
        "missed once": [5, ABSENT, 5, 5],
        "unreadable": [None] * 4,
        "growing": [5, 5, 5, 6],
        "gone": [5, 5, 5, ABSENT],
    }
    result_df = polls.check_file_stability(poll_log(spark, {1: sizes_by_file})).select(
        "file_name", "stable_quick", "stable_strict"
    )
    expected_stable = [
        ("empty", True, True),
        ("just done", True, False),
        ("missed once", True, False),
    ]
    assert_rows_equal(
        result_df,
        [*expected_stable, ("unreadable", False, False), ("growing", False, False)],
    )


def test_run_is_ready_only_with_expected_number_of_stable_files(spark):
    sizes_by_site = {
        1: {"a.csv": [1, 1], "b.CSV": [2, 2], "c.csv.crdownload": [1, 2]},
        2: {"a.csv": [1, 1], "b.csv": [1, 2]},
        3: {"a.csv": [1], "b.csv": [1]},
        4: {None: [None, None]},
        5: {"a.csv": [1, 1], "b.csv": [1, 1], "c.csv": [1, 1]},
    }
    result_df = polls.check_batch_completeness(
        poll_log(spark, sizes_by_site), expected=2
    ).drop("run_date")
    assert_rows_equal(
        result_df,
        [
            (1, 2, "ready"),
            (2, 2, "unstable"),
            (3, 2, "unstable"),
            (4, 0, "missing"),
            (5, 3, "excess"),
        ],
    )


def test_files_absent_from_first_poll_are_new(spark):
    sizes_by_site = {
        1: {
            "old.csv": [1, ABSENT, 1],
            "new.csv": [ABSENT, None, 4],
            "x.crdownload": [ABSENT, 1, 2],
        },
        2: {None: [None], "first.csv": [ABSENT, 7]},
    }
    result_df = polls.find_new_files(poll_log(spark, sizes_by_site)).select(
        "file_name", "first_poll_no", "first_size"
    )
    assert_rows_equal(result_df, [("new.csv", 2, None), ("first.csv", 2, 7)])


def test_partial_download_is_stalled_after_min_idle_seconds(spark):
    sizes_by_file = {
        "stopped": [1, 4, 4, 4],
        "growing": [1, 1, 2, 3],
        "gone": [1, 1, 1],
        "started over": [100, 900, 0, 100],
        "pausing": [1, 2, 3, 3],
        "missed": [7, ABSENT, None, 7],
    }
    polls_df = poll_log(
        spark,
        {
            1: {f"{name}.crdownload": sizes for name, sizes in sizes_by_file.items()}
            | {"d.csv": [1] * 4}
        },
        1,
        60,
    )
    result_df = polls.find_stalled_downloads(polls_df, min_idle_seconds=120).select(
        "file_name", "size_bytes", "idle_seconds"
    )
    assert_rows_equal(
        result_df, [("stopped.crdownload", 4, 120), ("missed.crdownload", 7, 180)]
    )
    assert polls.find_stalled_downloads(polls_df).isEmpty()


def test_detects_stable_size_across_poll_block_boundaries(spark):
    sizes_by_file = {
        "early": [5, 5, 5, 5, 9, 9],
        "late": [1, 2, 5, 5, 5, 5],
        "gap": [5, 5, ABSENT, 5, 5, 5],
    }
    polls_df = poll_log(
        spark,
        {1: sizes_by_file, 2: {"young": [5, 5]}},
        first_poll=polls.POLLS_PER_BLOCK - 2,
        seconds_apart=1500,
    )
    result_df = polls.classify_downloads(polls.summarize_poll_blocks(polls_df)).drop(
        "site_id", "run_date"
    )
    expected_unfinished = [
        ("late", "timed_out", None, None),
        ("gap", "timed_out", None, None),
        ("young", "waiting", None, None),
    ]
    assert_rows_equal(
        result_df,
        [("early", "finished", polls.POLLS_PER_BLOCK + 1, 5), *expected_unfinished],
    )
