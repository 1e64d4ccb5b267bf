"""The fiscal calendar: monthly periods equal to calendar months.

A period is identified by the month of a posting date. Its key is the
month's 1-based position in the calendar, so keys follow the order of
(fiscal_year, fiscal_period) and need no lookup: a line's period key is
arithmetic on its date, and a date filter on the calendar's bounds reaches
the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FiscalCalendar:
    """Months of ``first_year`` through ``last_year``, both included."""

    first_year: int = 2022
    last_year: int = 2025

    def __post_init__(self) -> None:
        if self.last_year < self.first_year:
            raise ValueError("the calendar's last year precedes its first year")

    @property
    def start(self) -> dt.date:
        return dt.date(self.first_year, 1, 1)

    @property
    def end(self) -> dt.date:
        return dt.date(self.last_year, 12, 31)

    @property
    def months(self) -> int:
        return 12 * (self.last_year - self.first_year + 1)

    def contains(self, day: Column) -> Column:
        """True for dates inside the calendar; NULL dates are outside (false or NULL)."""
        return day.between(F.lit(self.start), F.lit(self.end))

    def period_key(self, day: Column) -> Column:
        """1-based position of the date's month in the calendar; NULL outside it."""
        key = (F.year(day) - F.lit(self.first_year)) * 12 + F.month(day)
        return F.when(self.contains(day), key.cast("bigint"))


def fiscal_year(day: Column) -> Column:
    """The year as text, '2024'."""
    return F.year(day).cast("string")


def fiscal_period(day: Column) -> Column:
    """The month as a three-digit period, '003'."""
    return F.format_string("%03d", F.month(day))


def month_name(day: Column) -> Column:
    """The English month name, 'March'."""
    return F.date_format(day, "MMMM")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
