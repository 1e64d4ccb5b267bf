"""Exact money arithmetic on Spark decimals.

Amounts are DECIMAL(18,2); their sums are DECIMAL(28,2). Spark rounds
decimals half up, so a cent tie such as 2.675 becomes 2.68.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerspark.schemas import MARGIN, MONEY, MONEY_SUM, PERCENT


CENT = Decimal("0.01")


def zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def to_cents(amount: Column) -> Column:
    """Rounds half up to two places as a ledger amount."""
    return F.round(amount, 2).cast(MONEY)


def total(amount: Column) -> Column:
    """Exact sum of amounts; NULLs are skipped and an all-NULL group gives NULL."""
    return F.sum(amount).cast(MONEY_SUM)


def total_where(condition: Column, amount: Column) -> Column:
    """Exact sum of the amounts where ``condition`` holds, 0.00 when there is none."""
    return F.coalesce(F.sum(F.when(condition, amount)), zero()).cast(MONEY_SUM)


def as_total(value: Column) -> Column:
    return value.cast(MONEY_SUM)


def _rounded_ratio(part: Column, whole: Column, scale: int) -> Column:
    """part / whole rounded half away from zero to a whole number of 1/scale, and divided by scale.

    Subtracting the remainder makes the division exact, so nothing is rounded twice.
    """
    doubled, size = F.abs(whole) * 2, F.abs(part) * (2 * scale) + F.abs(whole)
    units = F.round((size - size % doubled) / doubled, 0)
    return F.when((part < 0) != (whole < 0), -units).otherwise(units) / scale


def margin_percent(net: Column, revenue: Column, as_type: DecimalType = MARGIN) -> Column:
    """net / revenue x 100 rounded half up to one place; 0.0 unless revenue is positive.

    A margin too large for ``as_type`` becomes NULL instead of failing the
    query. WIDE_MARGIN holds every margin.
    """
    ratio = _rounded_ratio(net * 100, revenue, 10)
    return F.when(revenue > 0, ratio.try_cast(as_type)).otherwise(F.lit(0).cast(as_type))


def share_percent(part: Column, whole: Column) -> Column:
    """part / whole x 100 rounded half up to two places; NULL when the whole is 0."""
    return F.when(whole != 0, _rounded_ratio(part * 100, whole, 100).try_cast(PERCENT))


def share_down(amount: Column, weight: Column, whole: Column) -> Column:
    """amount x weight / whole, rounded down to whole cents, for values of zero or more.

    Exact as long as amount x weight stays below 10^34; a larger product
    raises an error, or gives NULL where ANSI mode is off.
    """
    product, cent = as_total(amount) * as_total(weight), as_total(whole) * F.lit(CENT)
    return as_total(((product - product % cent) / cent).cast("decimal(28,0)") * F.lit(CENT))
