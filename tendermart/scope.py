"""Default report scope: lookback windows and the companies to report on."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_DAY = date(2026, 3, 15)
FOCUS_STIR = "900000002"
PEER_STIRS = ("900000003", "900000001")
PIVOT_PEER_STIRS = ("900000001", "900000003")
BIG_TENDER_COST = 500_000_000


def today() -> date:
    return datetime.now(UTC).date()


def add_months(day: date, months: int) -> date:
    """Shift a date by whole months, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def filter_by_date_range(
    deals: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Filter deals from ``start`` (inclusive) to ``end`` (exclusive), dropping null dates.

    If deals are partitioned by month, partitions outside the range are pruned.
    """
    conditions = [f"deal_date >= DATE '{start}'"]
    if end:
        conditions.append(f"deal_date < DATE '{end}'")
    if "deal_month" in deals.columns:
        conditions.append(f"deal_month >= '{start.isoformat()[:7]}'")
        if end:
            conditions.append(f"deal_month <= '{end.isoformat()[:7]}'")
    return deals.filter(" AND ".join(conditions))


@dataclass(frozen=True)
class Lookback:
    """An open-ended window from ``months`` before the report date; includes future-dated deals."""

    report_day: date = REPORT_DAY
    months: int = 12

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError(f"a lookback needs at least one month, not {self.months}")

    @property
    def first_day(self) -> date:
        return add_months(self.report_day, -self.months)

    @property
    def whole_months(self) -> tuple[date, date]:
        """The start (inclusive) and end (exclusive) dates of the complete calendar months."""
        end = self.report_day.replace(day=1)
        return add_months(end, -self.months), end

    def covers(self) -> Column:
        """Return a predicate for deals in the lookback window; null if the deal date is null."""
        return F.expr(f"deal_date >= DATE '{self.first_day}'")

    def recent(self, deals: DataFrame) -> DataFrame:
        return filter_by_date_range(deals, self.first_day)

    def now(self) -> Lookback:
        """Return the current lookback window; streaming jobs call this before each micro-batch."""
        return self


@dataclass(frozen=True)
class RollingLookback(Lookback):
    """A lookback window whose report date advances with the current date."""

    def now(self) -> Lookback:
        return Lookback(max(self.report_day, today()), self.months)


LAST_YEAR = Lookback(months=12)
LAST_HALF_YEAR = Lookback(months=6)
LAST_THREE_YEARS = Lookback(months=36)
LAST_FOUR_YEARS = Lookback(months=48)
