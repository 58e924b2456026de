"""Date ranges and rules for splitting history into windows that are exported separately."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from claimloom.config import HISTORY_START
from claimloom.functions.values import as_date

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"the range from {self.start} to {self.end} is reversed")

    @classmethod
    def parse(cls, start: date | str, end: date | str) -> DateRange:
        return cls(as_date(start), as_date(end))

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1

    def holds(self, day: Column) -> Column:
        return day.between(lit(self.start), lit(self.end))


@dataclass(frozen=True)
class WindowRule:
    """Contiguous windows of ``months`` months from ``start``. The last of ``max_windows`` is open-ended."""

    start: date = HISTORY_START
    months: int = 6
    max_windows: int = 6

    def __post_init__(self) -> None:
        if self.months < 1 or self.max_windows < 1:
            raise ValueError(
                "a window spans at least one month, and there is at least one window"
            )

    @classmethod
    def covering(cls, start: date, as_of: date, months: int = 6) -> WindowRule:
        """Create a rule with enough windows to reach ``as_of`` without any exceeding ``months``."""
        n_months = (as_of.year - start.year) * 12 + as_of.month - start.month
        return cls(start, months, n_months // max(months, 1) + 1)

    @property
    def starts(self) -> list[date]:
        return [
            _add_months(self.start, index * self.months)
            for index in range(self.max_windows)
        ]

    def history(self, as_of: date | str) -> DateRange:
        """Return the date range exported by a run on ``as_of``, which ends on the previous day."""
        return DateRange(self.start, as_date(as_of) - ONE_DAY)

    def windows(self, as_of: date | str) -> list[DateRange]:
        """Return the export windows for a run on ``as_of``."""
        last_day = self.history(as_of).end
        starts = [start for start in self.starts if start <= last_day]
        ends = [next_start - ONE_DAY for next_start in starts[1:]] + [last_day]
        return [DateRange(start, end) for start, end in zip(starts, ends)]

    def window_start(self, day: Column) -> Column:
        """Return the start of the window containing ``day``, or null if it precedes the first window."""
        return coalesce(
            *(when(day >= lit(start), lit(start)) for start in reversed(self.starts))
        )


def window_bounds(windows: list[DateRange]) -> Column:
    """Return the windows as an array of ``window_start`` and ``window_end`` structs, ready to explode."""
    return array(
        *(
            struct(lit(w.start).alias("window_start"), lit(w.end).alias("window_end"))
            for w in windows
        )
    )


def split_by_date_window(
    df: DataFrame, date_column: str, as_of: date | str, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Filter to the history before ``as_of`` and add ``window_start``. The date filter is pushed down to the scan."""
    day = col(date_column)
    return df.where(rule.history(as_of).holds(day)).withColumn(
        "window_start", rule.window_start(day)
    )


def _add_months(day: date, months: int) -> date:
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )
