"""Strict parsers for IDs, dates and amounts. Malformed cells parse to null."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    current_timestamp,
    lit,
    make_dt_interval,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def parse_id(cell: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint."""
    return when(cell.rlike(r"\A[0-9]{1,18}\z"), cell).try_cast("bigint")


def parse_amount(cell: Column) -> Column:
    """Parse a monetary amount with an optional minus sign, up to 16 integer digits and up to two decimal places."""
    return when(cell.rlike(r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"), cell).try_cast(
        MONEY_TYPE
    )


def parse_date(cell: Column) -> Column:
    """Parse a valid MM/DD/YYYY date, the format used in report cells."""
    return _parse_month_day_year(cell, "/")


def parse_compact_date(text: Column) -> Column:
    """Parse a valid MMDDYYYY date, the format used in folder names and export forms."""
    return _parse_month_day_year(text, "")


def _parse_month_day_year(text: Column, separator: str) -> Column:
    sep_length = len(separator)
    matches_format = text.rlike(
        rf"\A[0-9]{{2}}{separator}[0-9]{{2}}{separator}(?!0000)[0-9]{{4}}\z"
    )
    iso_date = concat_ws(
        "-",
        text.substr(5 + 2 * sep_length, 4),
        text.substr(1, 2),
        text.substr(3 + sep_length, 2),
    )
    return when(matches_format, iso_date).try_cast("date")


def sum_money(amount: Column) -> Column:
    """Aggregate function: sum the amounts, treating nulls as zero."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def utc_now() -> Column:
    """Return the query or micro-batch time as a UTC ``timestamp_ntz``, matching listed file modification times."""
    since_epoch = make_dt_interval(secs=current_timestamp().cast("decimal(18,6)"))
    return lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def as_date(value: date | str) -> date:
    """Convert a date or MMDDYYYY string to a date. Any other value raises ``ValueError``."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    if not isinstance(value, str) or not re.fullmatch("[0-9]{8}", value):
        raise ValueError(f"{value!r} is not a date written MMDDYYYY")
    try:
        return date(int(value[4:]), int(value[:2]), int(value[2:4]))
    except ValueError as error:
        raise ValueError(f"{value!r} is not a date: {error}") from None


def compact_date(day: date) -> str:
    """Format the date as MMDDYYYY."""
    return f"{day.month:02}{day.day:02}{day.year:04}"
