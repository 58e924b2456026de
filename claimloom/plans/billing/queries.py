"""Queries about claims, submissions and denials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.analytics import billing, denials, lifecycle
from claimloom.learning import denial_causes, denial_risk, denial_types
from claimloom.plans.inputs import HISTORY, TRAINING_CUTOFF
from claimloom.sources.tables import read_table, read_tables
from claimloom.storage.scratch import materialize, create_scratch_folder


def denial_rate_by_payer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of claims and charges denied per payer and month.

    A rising rate indicates that a payer has changed its rules.
    """
    return denials.denial_rate_by_payer_month(
        *read_tables(spark, data_dir, "claims", "denials", "payers")
    )


def top_denied_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five procedure codes with the most denied claims for each payer.

    These are the highest-priority targets for coding improvements.
    """
    return denials.top_denied_procedures(read_table(spark, data_dir, "denials"))


def denial_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up denials by payer class, type and level, with subtotals.

    A single table supports both the summary and its drill-down.
    """
    return denials.denial_rollup(*read_tables(spark, data_dir, "denials", "payers"))


def submission_lag_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days until a claim's first submission, per payer.

    Payers deny claims that are submitted too late.
    """
    return lifecycle.submission_lag_by_payer(
        *read_tables(spark, data_dir, "claims", "submissions")
    )


def unsubmitted_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each practice's daily backlog of unsubmitted claims over the full history.

    The backlog represents revenue that has been earned but not yet billed.
    """
    return lifecycle.unsubmitted_backlog(
        *read_tables(spark, data_dir, "claims", "submissions"), HISTORY
    )


def denial_resubmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each denial to the claim's next submission.

    This shows how quickly and effectively denials are followed up.
    """
    return lifecycle.denial_resubmission(
        *read_tables(spark, data_dir, "denials", "submissions")
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submissions and denials with no matching claim.

    Joins to claims silently drop these rows.
    """
    return lifecycle.orphan_rows(
        *read_tables(spark, data_dir, "claims", "submissions", "denials")
    )


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services billed under more than one claim id.

    Payers deny such claims or recoup the payment.
    """
    return billing.duplicate_billing(read_table(spark, data_dir, "claims"))


def rebill_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each claim to the original claim in its rebill chain.

    Counting claim ids overstates the number of services provided.
    """
    return billing.resolve_rebill_chains(read_table(spark, data_dir, "claims"))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each payer, per month and overall.

    Monthly sketches can be merged, unlike exact distinct counts.
    """
    return billing.approx_distinct_patients(read_table(spark, data_dir, "claims"))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each payer's charges.

    A few very large charges make the mean misleading.
    """
    return billing.approx_charge_quantiles(read_table(spark, data_dir, "claims"))


def denial_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a risk model on older claims, then return newer claims with their outcome and predicted risk.

    Staff can review the riskiest claims before submission.
    """
    tables = read_tables(spark, data_dir, "claims", "submissions", "denials")
    claims = materialize(denial_risk.build_labelled_claims(*tables), "labelled-claims")
    is_training = col("claim_created_date") < lit(TRAINING_CUTOFF)
    model_path = f"{create_scratch_folder(spark, 'model')}/risk"
    denial_risk.train_risk_model(claims.where(is_training), model_path)
    return denial_risk.score_claims(claims.where(~is_training), model_path).select(
        "claim_id", "denied", "risk"
    )


def denial_type_from_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the denial type of each newer reason, using older denials as training data.

    Denials are routed to teams by type, but some arrive without one.
    """
    return denial_types.denial_type_from_reason(
        read_table(spark, data_dir, "denials"), TRAINING_CUTOFF
    )


def group_denial_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each denial reason with its root cause and that cause's rank.

    A single cause can appear under hundreds of spelling variants.
    """
    return denial_causes.group_denial_reasons(read_table(spark, data_dir, "denials"))
