"""Inclusive date ranges."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_compact_date(day: date) -> str:
    """Format a date as ``yyyyMMdd``, the format in which the ledger stores dates."""
    return day.isoformat().replace("-", "")


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"period starts on {self.start}, after its end on {self.end}"
            )

    def __str__(self) -> str:
        return f"{'' if self.start == date.min else self.start}:{self.end}"

    @classmethod
    def day(cls, day: date) -> Period:
        """Return the period covering a single day."""
        return cls(day, day)

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Return the period covering one calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def through(cls, end: date) -> Period:
        """Return the period covering all dates up to and including ``end``."""
        return cls(date.min, end)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read ``2014-08``, ``2014-03-01``, ``2014-07-01:2014-08-31`` or ``:2014-08-31``."""
        if ":" in text:
            start, end = text.split(":", 1)
            return cls(
                date.fromisoformat(start) if start else date.min,
                date.fromisoformat(end),
            )
        if text.count("-") == 1:
            return cls.month(*map(int, text.split("-")))
        return cls.day(date.fromisoformat(text))

    @property
    def n_days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    def reaching_back(self, days: int) -> Period:
        """Return this period with its start moved ``days`` earlier."""
        return Period(
            max(self.start, date.min + timedelta(days)) - timedelta(days), self.end
        )

    def spanning(self, other: Period) -> Period:
        """Return the shortest period that covers this one and ``other``."""
        return Period(min(self.start, other.start), max(self.end, other.end))

    def contains(self, column: str = "report_date") -> Column:
        """Return a predicate for whether a date column falls within the period."""
        return expr(f"{column} >= DATE'{self.start}' AND {column} <= DATE'{self.end}'")

    def require_month(self) -> None:
        """Raise ``ValueError`` unless the period is exactly one calendar month."""
        if self != Period.month(self.start.year, self.start.month):
            raise ValueError(f"{self} is not one calendar month")
