"""Report metrics computed from deals and ratings.

Monetary values stay decimal until rounding, so ties are exact and round away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"
# Wide enough for the discount between any two storable prices.
DISCOUNT_TYPE = "decimal(23,2)"
UNKNOWN_REGION = "Не определён"

_DISCOUNT_SQL = "(start_cost - deal_cost) * 100 / start_cost"

# (power of ten, decimal places, suffix) for each unit used to format amounts, largest first.
_MONEY_UNITS = ((12, 2, "трлн"), (9, 1, "млрд"), (6, 0, "млн"))
_CURRENCY = "UZS"
_MISSING_AMOUNT_LABEL = "—"


def discount() -> Column:
    """Return a deal's unrounded discount percentage; null unless the start cost is positive."""
    return F.expr(f"IF(start_cost > 0, {_DISCOUNT_SQL}, NULL)")


def discount_or_zero() -> Column:
    """Like ``discount``, but return 0 for a deal without a positive start cost."""
    return F.expr(f"IF(start_cost > 0, {_DISCOUNT_SQL}, 0)")


def discount_pct() -> Column:
    """Return the discount displayed per deal: ``discount_or_zero`` rounded to two decimals."""
    return F.round(discount_or_zero(), 2).cast(DISCOUNT_TYPE)


def round_to_double(value: Column | str, decimals: int) -> Column:
    """Round a decimal exactly, then cast it to double."""
    return F.round(value, decimals).cast("double")


def whole(value: Column | str) -> Column:
    """Round an amount to the nearest integer; a plain cast would truncate it."""
    return F.round(value, 0).cast("bigint")


def exact_mean(value: Column | str) -> Column:
    """Compute the mean of a decimal column with higher precision than ``avg``."""
    return F.try_divide(F.sum(value), F.count(value))


def avg_discount() -> Column:
    """Compute the mean ``discount``, rounded to two decimals."""
    return round_to_double(F.avg(discount()), 2)


def or_zero(total: Column | str) -> Column:
    """Coalesce a null monetary total to 0 and cast it to ``MONEY_TOTAL_TYPE``."""
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def region_label(region: Column | str = "region") -> Column:
    """Return the region's display name, or ``UNKNOWN_REGION`` if it is null."""
    return F.coalesce(region, F.lit(UNKNOWN_REGION))


def format_money(amount: str) -> Column:
    """Format an amount column as a string such as '2.50 трлн UZS'.

    The unit is chosen before rounding, which uses half-even (banker's) rounding.
    """
    when_clauses = " ".join(
        f"WHEN abs({amount}) >= {10**power} THEN "
        f"format_number(bround(CAST({amount} AS {MONEY_TOTAL_TYPE}), {decimals - power}) / {10**power},"
        f" {decimals}) || ' {unit} {_CURRENCY}'"
        for power, decimals, unit in _MONEY_UNITS
    )
    return F.expr(
        f"CASE WHEN {amount} IS NULL THEN '{_MISSING_AMOUNT_LABEL}' {when_clauses} "
        f"ELSE format_number(bround({amount}, 0), 0) || ' {_CURRENCY}' END"
    )
