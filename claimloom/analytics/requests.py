"""Export request planning and date coverage checks for each run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from claimloom.config import CLAIMS, DEFAULT_KINDS, HISTORY_START, RUN_KEY, ReportKind
from claimloom.functions.values import parse_compact_date
from claimloom.operators.windows import WindowRule, window_bounds
from claimloom.sources.naming import with_run_date


def _parse_requests(requests: DataFrame) -> DataFrame:
    bounds = {
        f"window_{side}": parse_compact_date(col(f"{side}_text"))
        for side in ("start", "end")
    }
    return with_run_date(requests).withColumns(bounds)


def plan_export_requests(
    requests: DataFrame,
    rule: WindowRule = WindowRule(),
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
) -> DataFrame:
    """List each run's required exports (claims by window, other kinds in full) and flag those that need a retry."""
    parsed = _parse_requests(requests)
    join_key = [*RUN_KEY, "report_name", "window_start", "window_end"]
    exports = array(
        *(
            struct(
                lit(kind.report_name).alias("report_name"),
                lit(window.start).alias("window_start"),
                lit(window.end).alias("window_end"),
            )
            for kind in kinds
            for window in (
                rule.windows(date.max) if kind == CLAIMS else [rule.history(date.max)]
            )
        )
    )
    planned = (
        parsed.select(*RUN_KEY)
        .distinct()
        .select(*RUN_KEY, inline(exports))
        .withColumn("window_end", least("window_end", date_sub("run_date", 1)))
        .where(col("window_start") <= col("window_end"))
    )
    requested = parsed.groupBy(*join_key).agg(
        count("*").alias("n_requests"), (count_if("accepted") == 0).alias("redo")
    )
    return planned.join(requested, join_key, "left").fillna(
        {"n_requests": 0, "redo": True}
    )


def request_gaps_and_overlaps(
    requests: DataFrame,
    start: date = HISTORY_START,
    kinds: Sequence[ReportKind] = DEFAULT_KINDS,
) -> DataFrame:
    """Return date ranges that a run's accepted requests miss (``gap``) or cover more than once (``overlap``).

    A sweep line visits only the dates on which coverage changes, regardless of how long the ranges are.
    """
    report_names = [kind.report_name for kind in kinds]
    report_key = [*RUN_KEY, "report_name"]
    parsed = _parse_requests(requests)
    accepted = (
        parsed.where(col("accepted") & col("report_name").isin(report_names))
        .dropna(subset=["window_start", "window_end"])
        .select(
            *report_key,
            greatest("window_start", lit(start)).alias("opens"),
            least(date_add("window_end", 1), "run_date").alias("closes"),
            lit(1).alias("weight"),
        )
    )
    # Add a zero-weight range spanning the full history so every report has start and end boundaries.
    runs = parsed.select(*RUN_KEY).distinct()
    full_range = runs.select(
        *RUN_KEY,
        explode(lit(report_names)),
        lit(start),
        col("run_date").alias("closes"),
        lit(0),
    )
    endpoints = array(
        struct(col("opens").alias("from_day"), col("weight").alias("step")),
        struct(col("closes").alias("from_day"), (-col("weight")).alias("step")),
    )
    deltas = (
        accepted.union(full_range)
        .where(col("opens") < col("closes"))
        .select(*report_key, inline(endpoints))
        .groupBy(*report_key, "from_day")
        .agg(F.sum("step").alias("step"))
    )
    by_day = Window.partitionBy(*report_key).orderBy("from_day")
    coverage = F.sum("step").over(by_day)
    state = (
        when(col("from_day") == col("run_date"), "end")
        .when(coverage == 0, "gap")
        .when(coverage > 1, "overlap")
    )
    intervals = (
        deltas.withColumn("problem", state.otherwise("none"))
        .withColumn("continues", col("problem").eqNullSafe(lag("problem").over(by_day)))
        .where(~col("continues"))
        .select(
            *report_key,
            "from_day",
            date_sub(lead("from_day").over(by_day), 1).alias("to_day"),
            "problem",
        )
    )
    return intervals.where(col("problem").isin("gap", "overlap"))


def adaptive_export_windows(
    claims: DataFrame,
    as_of: date | str,
    rule: WindowRule = WindowRule(),
    n_shares: int = 50,
) -> DataFrame:
    """Bisect each practice's windows until each spans one day or holds at most 1/``n_shares`` of the practice's rows.

    Claims are pre-aggregated by practice and day. Bisection then runs level by level on at most one
    count per day of history, without another shuffle.
    """
    windows = rule.windows(as_of)
    day = col("claim_created_date")
    practice_counts = (
        claims.where(rule.history(as_of).holds(day))
        .groupBy("practice_id", day.alias("day"))
        .agg(count("*").alias("n"))
        .groupBy("practice_id")
        .agg(
            F.sum("n").alias("total"),
            collect_list(struct("day", "n")).alias("days"),
            lit(0).alias("depth"),
        )
    )
    start = col("window_start")
    end = col("window_end")
    n_rows = aggregate("days", lit(0).cast("bigint"), lambda acc, entry: acc + entry.n)
    should_split = (start < end) & (n_rows * n_shares > col("total"))
    midpoint = date_add(start, floor(datediff(end, start) / 2).cast("int"))
    halves = array(
        _window_struct(start, midpoint), _window_struct(date_add(midpoint, 1), end)
    )

    def split_windows(df: DataFrame, bounds: Column, depth: Column) -> DataFrame:
        exploded = df.select(
            "practice_id", "total", "days", depth.alias("depth"), inline(bounds)
        )
        return exploded.withColumn(
            "days", F.filter("days", lambda entry: entry.day.between(start, end))
        )

    splits = split_windows(practice_counts, window_bounds(windows), col("depth"))
    for _ in range((max(window.n_days for window in windows) - 1).bit_length()):
        bounds = when(should_split, halves).otherwise(array(_window_struct(start, end)))
        splits = split_windows(splits, bounds, col("depth") + should_split.cast("int"))
    return splits.select("practice_id", start, end, n_rows.alias("n_rows"), "depth")


def _window_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("window_start"), end.alias("window_end"))
