"""Column expressions shared by the operators: calendar arithmetic and exact rounding."""

from custscope.functions.dates import month_diff, month_shift, month_start
from custscope.functions.rounding import round_ratio, to_cents

__all__ = ["month_diff", "month_shift", "month_start", "round_ratio", "to_cents"]
