"""Three ways to parse a report's name from its banner (the first line of the file)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, when

from claimloom.config import ReportKind
from claimloom.functions.csv_text import parse_first_cell
from claimloom.functions.text import strip


def title(banner: Column) -> Column:
    """Extract the text after the last colon of the first comma-separated field: ``REPORT NAME : x,,`` gives ``x``."""
    return strip(substring_index(substring_index(banner, ",", 1), ":", -1))


def first_cell(banner: Column) -> Column:
    """Return the stripped line up to its first comma, treating quotes and colons as literal characters."""
    return substring_index(strip(banner), ",", 1)


def csv_cell(banner: Column) -> Column:
    """Parse the line's first cell using CSV quoting rules and strip its whitespace."""
    return strip(parse_first_cell(banner))


def classify_report_kind(
    report_name: Column, kinds: Sequence[ReportKind], exact: bool = False
) -> Column:
    """Return the first of ``kinds`` whose marker the name contains (or equals, if ``exact``), or null if none."""
    matches = (
        when(
            (
                report_name == kind.title_marker
                if exact
                else report_name.contains(kind.title_marker)
            ),
            kind.name,
        )
        for kind in kinds
    )
    return coalesce(*matches, lit(None).cast("string"))
