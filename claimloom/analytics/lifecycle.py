"""Claim lifecycle analytics covering creation, submission, denial and resubmission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from claimloom.config import CLAIMS, DENIALS, RUN_KEY, SUBMISSIONS, ReportKind
from claimloom.functions.values import (
    MONEY_TOTAL_TYPE,
    sum_money,
    parse_amount,
    parse_date,
)
from claimloom.operators.clean import clean_rows_without_dedup
from claimloom.operators.typed import with_claim_ids
from claimloom.operators.union import Layout
from claimloom.operators.windows import DateRange
from claimloom.sources.reports import Reports


def claim_lifecycle(reports: Reports) -> DataFrame:
    """Build one fact row per run and claim, aggregating all three report kinds together to avoid join fan-out."""

    def when_kind(kind: ReportKind, value: Column) -> Column:
        return when(col("kind") == kind.name, value)

    layout = Layout(
        ("claim_id", "total_charge", "submission_date", "denial_day"),
        (*RUN_KEY, "kind"),
    )
    events = with_claim_ids(clean_rows_without_dedup(reports.routed(), layout)).select(
        *RUN_KEY,
        "claim_id",
        (col("kind") == CLAIMS.name).alias("is_claim"),
        when_kind(CLAIMS, parse_amount(col("total_charge"))).alias("charge"),
        when_kind(SUBMISSIONS, parse_date(col("submission_date"))).alias("submitted"),
        when_kind(DENIALS, parse_date(col("denial_day"))).alias("denied"),
    )
    facts = events.groupBy(*RUN_KEY, "claim_id").agg(
        bool_or("is_claim").alias("is_claim"),
        F.max("charge").alias("total_charge"),
        F.min("submitted").alias("first_submitted"),
        F.max("submitted").alias("last_submitted"),
        F.max("denied").alias("last_denied"),
        count_distinct("denied").alias("n_denial_days"),
    )
    last_submitted = col("last_submitted")
    last_denied = col("last_denied")
    stage = (
        when(last_submitted > last_denied, "resubmitted")
        .when(last_denied.isNotNull(), "denied")
        .when(last_submitted.isNotNull(), "submitted")
        .otherwise("unsubmitted")
    )
    return facts.where("is_claim").drop("is_claim").withColumn("stage", stage)


def _with_first_submission(
    claims: DataFrame, submissions: DataFrame, columns: list[str]
) -> DataFrame:
    """Return one row per dated claim with ``first_submitted``. Duplicates combine map-side before a single shuffle."""
    columns = ["claim_created_date", *columns]
    unioned = claims.select("claim_id", *columns).unionByName(
        submissions.select("claim_id", "submission_date"), allowMissingColumns=True
    )
    merged = unioned.groupBy("claim_id").agg(
        F.min("submission_date").alias("first_submitted"),
        *(F.max(name).alias(name) for name in columns),
    )
    return merged.where(col("claim_created_date").isNotNull())


def submission_lag_by_payer(claims: DataFrame, submissions: DataFrame) -> DataFrame:
    """Summarize days from creation to first submission per payer, with exact percentiles from a histogram."""
    lag = datediff("first_submitted", "claim_created_date").alias("lag")
    histogram = (
        _with_first_submission(claims, submissions, ["payer_id"])
        .select("payer_id", lag)
        .where(col("lag") >= 0)
        .groupBy("payer_id", "lag")
        .count()
    )
    payer_window = Window.partitionBy("payer_id")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(payer_window.orderBy("lag")),
            "total": F.sum("count").over(payer_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("total") * percent, col("lag")))

    return cumulative.groupBy("payer_id").agg(
        F.sum("count").alias("n_claims"),
        (F.sum(col("lag") * col("count")) / F.sum("count")).alias("mean_lag"),
        percentile(50).alias("p50_lag"),
        percentile(90).alias("p90_lag"),
        F.max("lag").alias("max_lag"),
    )


def unsubmitted_backlog(
    claims: DataFrame, submissions: DataFrame, period: DateRange
) -> DataFrame:
    """Return the count and charges of claims created but not yet submitted, per practice and day of the period.

    Each claim emits +1 when it enters the backlog and -1 when it leaves, and a running sum per practice
    gives the daily totals. This avoids exploding claims into one row per day in the backlog.
    """
    entry_date = greatest("claim_created_date", lit(period.start))
    exit_date = col("first_submitted")
    backlog_events = array(
        struct(entry_date.alias("backlog_day"), lit(1).alias("step")),
        struct(exit_date.alias("backlog_day"), lit(-1).alias("step")),
    )
    deltas = (
        _with_first_submission(claims, submissions, ["practice_id", "total_charge"])
        .where(exit_date.isNull() | (exit_date > entry_date))
        .select("practice_id", "total_charge", inline(backlog_events))
        .where(period.holds(col("backlog_day")))
    )
    period_dates = explode(sequence(lit(period.start), lit(period.end)))
    date_spine = (
        claims.select("practice_id").distinct().withColumn("backlog_day", period_dates)
    )
    daily_deltas = (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("practice_id", "backlog_day")
        .agg(
            coalesce(F.sum("step"), lit(0)).alias("claims"),
            sum_money(col("step") * col("total_charge")).alias("charge"),
        )
    )
    running_window = Window.partitionBy("practice_id").orderBy("backlog_day")
    return daily_deltas.select(
        "practice_id",
        "backlog_day",
        F.sum("claims").over(running_window).alias("n_waiting"),
        F.sum("charge")
        .over(running_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("waiting_charge"),
    )


def denial_resubmission(denials: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return each claim's denial dates with the next submission date and whether the claim was denied again.

    Both event types are unioned into a timeline with one row per claim and day, which avoids a
    many-to-many join between denials and submissions.
    """
    events = denials.select(
        "claim_id", col("denial_day").alias("day"), lit(True).alias("is_denial")
    ).union(submissions.select("claim_id", "submission_date", lit(False)))
    daily_events = (
        events.dropna()
        .groupBy("claim_id", "day")
        .agg(
            bool_or("is_denial").alias("denied"),
            bool_or(~col("is_denial")).alias("submitted"),
        )
    )
    later_days = (
        Window.partitionBy("claim_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = daily_events.withColumns(
        {
            "resubmitted_on": F.min(when(col("submitted"), col("day"))).over(
                later_days
            ),
            "last_denied": F.max(when(col("denied"), col("day"))).over(later_days),
        }
    )
    return timeline.where("denied").select(
        "claim_id",
        col("day").alias("denial_day"),
        "resubmitted_on",
        datediff("resubmitted_on", "day").alias("days_to_resubmit"),
        (coalesce("last_denied", "day") >= col("resubmitted_on")).alias("denied_again"),
    )


def orphan_rows(
    claims: DataFrame, submissions: DataFrame, denials: DataFrame
) -> DataFrame:
    """Find submissions and denials that have a null or unknown claim id, or that predate the claim's creation."""

    def to_events(df: DataFrame, kind: ReportKind, date_col: str) -> DataFrame:
        return df.select(
            lit(kind.name).alias("kind"),
            "site_id",
            "claim_id",
            col(date_col).alias("day"),
        )

    # Pre-aggregate so the join sees one row per claim, kind and day, however many rows reference the claim.
    event_counts = (
        to_events(submissions, SUBMISSIONS, "submission_date")
        .union(to_events(denials, DENIALS, "denial_day"))
        .groupBy("kind", "site_id", "claim_id", "day")
        .count()
    )
    known_claims = claims.groupBy("site_id", "claim_id").agg(
        F.max("claim_created_date").alias("created")
    )
    orphan_reason = (
        when(col("claim_id").isNull(), "no_claim_id")
        .when(col("known").isNull(), "unknown_claim")
        .when(col("day") < col("created"), "before_creation")
    )
    return (
        event_counts.join(
            known_claims.withColumn("known", lit(True)), ["site_id", "claim_id"], "left"
        )
        .withColumn("problem", orphan_reason)
        .where(col("problem").isNotNull())
        .groupBy("kind", "site_id", "claim_id", "problem")
        .agg(F.sum("count").alias("n_rows"))
    )
