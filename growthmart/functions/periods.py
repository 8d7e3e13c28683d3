"""Calendar month helpers and the dashboard's year and month filters."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from growthmart.schemas import MEASUREMENT_DATE


@dataclass(frozen=True)
class Period:
    """A year and month filter. The two fields are independent, and ``None`` matches all values."""

    year: int | None = None
    month: int | None = None

    def __post_init__(self) -> None:
        if self.month is not None and not 1 <= self.month <= 12:
            raise ValueError(f"month must be from 1 to 12, not {self.month}")

    def holds(self, date_col: str = MEASUREMENT_DATE) -> Column:
        """Check whether a date is in the period, using a range predicate where possible to enable file skipping."""
        if self.year is None:
            return lit(True) if self.month is None else F.month(date_col) == self.month
        first_month = self.month or 1
        last_month = self.month or 12
        _, last_day = calendar.monthrange(self.year, last_month)
        return col(date_col).between(
            date(self.year, first_month, 1), date(self.year, last_month, last_day)
        )

    def months(self) -> list[str] | None:
        """Return the first day of each month in the period as an ISO date string, or ``None`` if no year is set."""
        if self.year is None:
            return None
        return [
            date(self.year, month, 1).isoformat()
            for month in ([self.month] if self.month else range(1, 13))
        ]


ALL_TIME = Period()

# The dashboard's default year and month, and its saved reporting date range (inclusive).
DEFAULT_YEAR = 2022
DEFAULT_MONTH = 10
REPORTING_SPAN = (date(2018, 1, 1), date(2023, 8, 31))


def date_literal(value: date | None) -> Column:
    """Build a date literal via an ISO string, since ``lit`` fails on mistyped years with fewer than four digits."""
    return lit(value and value.isoformat()).cast("date")


def month_start(date_col: str = MEASUREMENT_DATE) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: str | Column) -> Column:
    """Convert a date to a sequential month index, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
