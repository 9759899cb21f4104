"""Calendar arithmetic on date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of ``d`` (a date, not a timestamp)."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def month_shift(d: Column | str, months: int | Column) -> Column:
    """Move ``d`` back ``months`` calendar months, keeping its day of month.

    A day that does not exist in the target month overflows into the next
    month instead of being clamped, so 2025-12-31 minus 6 months is
    2025-07-01 and 2025-05-31 minus 3 months is 2025-03-03.  This is the
    first day of the target month plus (day - 1) days.
    """
    d = F.col(d) if isinstance(d, str) else d
    n = months if isinstance(months, Column) else F.lit(months)
    return F.date_add(F.add_months(F.trunc(d, "month"), -n), F.dayofmonth(d) - 1)


def month_diff(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` as a bigint.

    Only the year and month count: (year difference) x 12 + (month difference).
    """
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("long")
