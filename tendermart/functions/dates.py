"""Date and time helpers. Timestamps are truncated in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MONTH = "none"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_micros(timestamp_col: str, interval_micros: int) -> str:
    return f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {interval_micros}))"


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    epoch_days_sql = (
        f"{_floor_micros(timestamp_col, _MICROS_PER_DAY)} DIV {_MICROS_PER_DAY}"
    )
    return F.expr(f"date_from_unix_date(CAST({epoch_days_sql} AS INT))")


def truncate_to_utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return F.expr(f"timestamp_micros({_floor_micros(timestamp_col, _MICROS_PER_HOUR)})")


def parse_iso_date(text: Column | str) -> Column:
    """Parse the part before any 'T' as a date; null unless it is exactly a valid yyyy-MM-dd."""
    return F.regexp_extract(text, r"\A((?!0000)\d{4}-\d\d-\d\d)(?:T|\z)", 1).try_cast(
        "date"
    )


def format_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM, or return ``UNKNOWN_MONTH`` if it is null."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit(UNKNOWN_MONTH))


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the formatted month."""
    return F.trunc(date_col, "month")
