"""Track download progress from repeated listings (polls) of each run's folder.

A poll log has ``site_id``, ``folder``, ``poll_no``, ``polled_at``, ``file_name`` and
``size_bytes``. ``file_name`` is null if the folder was empty, and the log may contain duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    forall,
    get,
    greatest,
    lit,
    make_dt_interval,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from claimloom.config import EXPECTED_FILES, FILE_KEY, PARTIAL_SUFFIX, RUN_KEY
from claimloom.functions.columns import let
from claimloom.operators.skew import salted_join
from claimloom.sources.naming import has_csv_suffix, with_run_date
from claimloom.storage.scratch import materialize

# Consecutive equal-size samples required to consider a file stable, and the timeout for reaching that state.
QUICK_SAMPLES = 2
STRICT_SAMPLES = 4
DOWNLOAD_TIMEOUT_SECONDS = 6000
# A download that has not grown for this long is considered stalled rather than paused.
MIN_IDLE_SECONDS = 300

POLLS_PER_BLOCK = 64


def check_file_stability(polls: DataFrame) -> DataFrame:
    """Return each file in its run's latest poll, with its size and stability over the last two and four polls."""
    return _get_latest_listing(polls).where(col("file_name").isNotNull())


def _get_latest_listing(polls: DataFrame) -> DataFrame:
    samples = with_run_date(polls).select(*FILE_KEY, "poll_no", "size_bytes")
    recency_window = Window.partitionBy(*RUN_KEY).orderBy(desc("poll_no"))
    recent_polls = (
        samples.select(*RUN_KEY, "poll_no")
        .distinct()
        .withColumn("age", row_number().over(recency_window))
        .where(col("age") <= STRICT_SAMPLES)
    )
    recent_samples = salted_join(
        samples, recent_polls, [*RUN_KEY, "poll_no"], ["file_name"]
    )
    size_by_age = (
        F.max(when(col("age") == age + 1, col("size_bytes")))
        for age in range(STRICT_SAMPLES)
    )
    files = recent_samples.groupBy(*FILE_KEY).agg(
        F.min("age").alias("age"), array(*size_by_age).alias("sizes")
    )
    latest_size = col("sizes")[0]

    def is_stable(n_samples: int) -> Column:
        return latest_size.isNotNull() & (
            F.slice("sizes", 1, n_samples) == array_repeat(latest_size, n_samples)
        )

    return files.where(col("age") == 1).select(
        *FILE_KEY,
        latest_size.alias("size_bytes"),
        is_stable(QUICK_SAMPLES).alias("stable_quick"),
        is_stable(STRICT_SAMPLES).alias("stable_strict"),
    )


def file_count_status(n_files: Column, expected: int) -> Column:
    """Return ``missing`` or ``excess`` if the file count differs from ``expected``, otherwise null."""
    return when(n_files < expected, "missing").when(n_files > expected, "excess")


def check_batch_completeness(
    polls: DataFrame, expected: int = EXPECTED_FILES
) -> DataFrame:
    """Return each run's CSV file count at the latest poll and a ``status``: missing, excess, unstable or ready."""
    is_csv = has_csv_suffix(any_case=True)
    runs = (
        _get_latest_listing(polls)
        .groupBy(*RUN_KEY)
        .agg(
            count_if(is_csv).alias("n_files"),
            count_if(is_csv & col("stable_quick")).alias("n_stable"),
        )
    )
    status = (
        file_count_status(col("n_files"), expected)
        .when(col("n_stable") == expected, "ready")
        .otherwise("unstable")
    )
    return runs.select(*RUN_KEY, "n_files", status.alias("status"))


def is_completed_download() -> Column:
    """Check that ``file_name`` is not null and does not have the partial-download suffix."""
    return col("file_name").isNotNull() & ~col("file_name").endswith(PARTIAL_SUFFIX)


def find_new_files(polls: DataFrame) -> DataFrame:
    """Return the first observation of each file absent from its run's first poll, excluding partial downloads."""
    samples = with_run_date(polls)
    baselines = samples.groupBy(*RUN_KEY).agg(F.min("poll_no").alias("baseline"))
    first_seen = (
        samples.where(is_completed_download())
        .groupBy(*FILE_KEY)
        .agg(
            F.min("poll_no").alias("first_poll_no"),
            min_by("polled_at", "poll_no").alias("first_seen_at"),
            min_by("size_bytes", "poll_no").alias("first_size"),
        )
    )
    joined = salted_join(first_seen, baselines, RUN_KEY, ["file_name"])
    return joined.where(col("first_poll_no") > col("baseline")).drop("baseline")


def concat_poll_logs(polls: DataFrame, later_polls: DataFrame) -> DataFrame:
    """Union two poll logs, offsetting ``poll_no`` in ``later_polls`` because its numbering restarts."""
    return polls.unionByName(
        later_polls.withColumn("poll_no", col("poll_no") + lit(1 << 32))
    )


def find_stalled_downloads(
    polls: DataFrame, min_idle_seconds: int = MIN_IDLE_SECONDS
) -> DataFrame:
    """Return downloads that still have the partial suffix at the run's latest poll and have stopped growing.

    Waiting will not complete such a run. Only the latest streak of equal sizes counts: it starts at ``idle_since``
    and must span ``min_idle_seconds``. A poll that missed the file or its size does not break a streak.
    """
    samples = with_run_date(polls)
    partial_samples = samples.where(col("file_name").endswith(PARTIAL_SUFFIX))
    size_sample = when(col("size_bytes").isNotNull(), struct("poll_no", "size_bytes"))
    latest_samples = partial_samples.groupBy(*FILE_KEY).agg(
        F.max("poll_no").alias("poll_no"), F.max(size_sample).alias("last")
    )
    last_polls = samples.groupBy(*RUN_KEY).agg(F.max("poll_no").alias("poll_no"))
    pending_files = salted_join(
        latest_samples, last_polls, [*RUN_KEY, "poll_no"], ["file_name"]
    ).select(*FILE_KEY, "last")

    size_history = salted_join(
        partial_samples.dropna(subset="size_bytes"),
        materialize(pending_files, "partial"),
        FILE_KEY,
        ["poll_no"],
    )
    is_last_size = col("size_bytes") == col("last.size_bytes")
    last_changes = (
        size_history.where(~is_last_size)
        .groupBy(*FILE_KEY)
        .agg(F.max("poll_no").alias("changed_after"))
    )
    streaks = (
        salted_join(
            size_history.where(is_last_size),
            last_changes,
            FILE_KEY,
            ["poll_no"],
            "left",
        )
        .where(col("changed_after").isNull() | (col("poll_no") > col("changed_after")))
        .groupBy(*FILE_KEY, "size_bytes")
        .agg(F.min("polled_at").alias("idle_since"), F.max("polled_at").alias("seen"))
        .withColumn("idle_seconds", (col("seen") - col("idle_since")).cast("bigint"))
    )
    return streaks.where(col("idle_seconds") >= max(min_idle_seconds, 1)).drop("seen")


def summarize_poll_blocks(
    polls: DataFrame, n_samples: int = STRICT_SAMPLES
) -> DataFrame:
    """Summarise each file's polls in blocks of ``POLLS_PER_BLOCK``. Supports batch and streaming input.

    A file is stable at the last of ``n_samples`` consecutive polls with the same size. Each block reports
    its first stable poll (``settled``) and its time range. Blocks overlap the preceding polls, so they can be
    evaluated independently and no group or state entry grows with the polling duration.
    """
    poll_no = col("poll_no").cast("bigint")
    block_ids = sequence(
        floor(poll_no / POLLS_PER_BLOCK),
        floor((poll_no + n_samples - 1) / POLLS_PER_BLOCK),
    )
    grouped = (
        with_run_date(polls)
        .withColumn("block", explode(block_ids))
        .groupBy(*FILE_KEY, "block")
        .agg(
            F.min("polled_at").alias("first_poll_at"),
            F.max("polled_at").alias("last_poll_at"),
            collect_set(
                struct(poll_no.alias("poll_no"), "size_bytes", "polled_at")
            ).alias("samples"),
        )
    )

    def find_first_stable_sample(samples: Column) -> Column:
        def is_stable(sample: Column, index: Column) -> Column:
            streak = F.slice(
                samples, greatest(index + 2 - n_samples, lit(1)), n_samples
            )
            is_consecutive = (
                get(samples, index + 1 - n_samples).poll_no
                == sample.poll_no + 1 - n_samples
            )
            return is_consecutive & forall(
                streak, lambda other: other.size_bytes == sample.size_bytes
            )

        return get(F.filter(samples, is_stable), 0)

    return grouped.withColumn(
        "settled", let(sort_array("samples"), find_first_stable_sample)
    ).drop("samples")


def classify_downloads(
    blocks: DataFrame, timeout_seconds: int = DOWNLOAD_TIMEOUT_SECONDS
) -> DataFrame:
    """Classify each file from ``summarize_poll_blocks`` as ``finished``, ``waiting`` or ``timed_out``.

    A file is finished if it first becomes stable within the timeout, measured from its run's first poll.
    For finished files, the ``poll_no`` and size at that point are also returned.
    """
    deadline = F.min("first_poll_at") + make_dt_interval(secs=lit(timeout_seconds))
    runs = blocks.groupBy(*RUN_KEY).agg(
        deadline.alias("deadline"), F.max("last_poll_at").alias("last_poll_at")
    )
    files = (
        blocks.where(is_completed_download())
        .groupBy(*FILE_KEY)
        .agg(F.min("settled").alias("settled"))
    )
    is_finished = col("settled.polled_at") <= col("deadline")
    outcome = when(is_finished, "finished").when(
        col("last_poll_at") > col("deadline"), "timed_out"
    )
    return salted_join(files, runs, RUN_KEY, ["file_name"]).select(
        *FILE_KEY,
        outcome.otherwise("waiting").alias("outcome"),
        when(is_finished, col("settled.poll_no")).cast("int").alias("poll_no"),
        when(is_finished, col("settled.size_bytes")).alias("size_bytes"),
    )
