"""Exact rounding of ratios, computed in integers so every engine agrees.

Floating-point ``round`` differs between engines at exact halves (1.005 can
become 1.0 or 1.01).  Rates and money here are ratios of integers, so they are
rounded with integer division and only converted to double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Money is carried as a decimal with cents, wide enough for sums at any scale.
MONEY = DecimalType(38, 2)


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (both operands are non-negative here)."""
    return F.call_function("div", a, b)


def round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer; ``den`` must be > 0.

    For integers a and b > 0 this is sign(a) x ((2|a| + b) div 2b).
    """
    a = num.cast("long")
    b = den.cast("long")
    q = _div(F.abs(a) * 2 + b, b * 2)
    return F.when(a < 0, -q).otherwise(q)


def round_ratio(num: Column, den: Column, places: int = 1) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` are integer columns; the result is null when ``den`` is
    0 or null.  The value never shows as negative zero.
    """
    scale = 10**places
    units = round_half_away(num.cast("long") * scale, den)
    value = units.cast("double") / float(scale) if places else units.cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(value)


def to_cents(amount: Column) -> Column:
    """Amount rounded half away from zero to cents, as an exact decimal.

    A value that no decimal can hold (NaN, infinite) becomes null, so it is
    skipped like a missing amount instead of failing the job.
    """
    return amount.try_cast(MONEY)


def cents(money: Column) -> Column:
    """Whole cents of a decimal money column, as bigint."""
    return (money * 100).cast("long")
