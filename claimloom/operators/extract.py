"""Extract the claims, submissions and denials exports directly from the portal's tables.

Bounds are inclusive and given as dates or MMDDYYYY strings; invalid or reversed bounds raise
``ValueError``. Values are returned unchanged and duplicate rows are preserved.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimloom.config import DENIAL_DETAILS
from claimloom.operators.windows import DateRange

ALL_TYPES = "All"


def filter_by_date_range(
    df: DataFrame, date_column: str, start: date | str, end: date | str
) -> DataFrame:
    """Return the rows whose ``date_column``, cast to a date, falls within the range."""
    return df.where(DateRange.parse(start, end).holds(col(date_column).cast("date")))


def extract_claims(
    claims: DataFrame,
    start: date | str,
    end: date | str,
    date_column: str = "claim_created_date",
) -> DataFrame:
    """Return the claims created within the date range."""
    return filter_by_date_range(claims, date_column, start, end)


def extract_submissions(
    submissions: DataFrame,
    start: date | str,
    end: date | str,
    date_column: str = "claim_created_date",
) -> DataFrame:
    """Return the submissions for claims created within the date range, regardless of submission date."""
    return filter_by_date_range(submissions, date_column, start, end)


def extract_denials(
    denials: DataFrame,
    start: date | str,
    end: date | str,
    date_column: str = "denial_day",
    denial_type: str = ALL_TYPES,
    details: Collection[str] = DENIAL_DETAILS,
) -> DataFrame:
    """Return the denials within the date range, optionally filtered by type, dropping unrequested detail columns."""
    unknown_fields = set(details) - set(DENIAL_DETAILS)
    if unknown_fields:
        raise ValueError(
            f"unknown detail fields {sorted(unknown_fields)}; choose from {DENIAL_DETAILS}"
        )
    filtered_df = filter_by_date_range(denials, date_column, start, end)
    if denial_type != ALL_TYPES:
        filtered_df = filtered_df.where(col("denial_type") == denial_type)
    return filtered_df.drop(*(name for name in DENIAL_DETAILS if name not in details))
