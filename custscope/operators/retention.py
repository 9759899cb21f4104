"""Cohort retention: what share of each signup-month cohort is active n months later.

The cohort is the signup month, never the first active month.  A customer is
retained at offset n when it has any timeline row in the calendar month n
months after its cohort month, so customers may lapse and return.  The grid is
dense: every kept cohort gets offsets 0 to 12, and months without anyone (also
months beyond the data) read 0.

Only the distinct (customer, month) pairs are joined to the hub, so a heavy
customer contributes at most one row per month.  The grid itself has at most
13 rows per cohort and is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custscope.functions.dates import month_diff, month_start
from custscope.functions.rounding import round_half_away

#: Last month offset of the grid and the smallest cohort that is kept.
MAX_OFFSET = 12
MIN_COHORT_SIZE = 5


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating null as an ordinary value, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_r_" + k))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])


def cohort_assignment(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each hub customer with ``cohort_month``, the first day of its signup month."""
    return customers.select(
        "customer_id", *by, month_start("signup_date").alias("cohort_month")
    )


def cohort_sizes(cohorts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hub customers per cohort, never-active ones included; the null cohort is one group."""
    return cohorts.groupBy(*by, "cohort_month").agg(F.count("*").cast("long").alias("cohort_size"))


def offsets(max_offset: int = MAX_OFFSET) -> Column:
    """Month offsets 0 to ``max_offset``, to explode."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_offset).cast("long")))


def cohort_spine(sizes: DataFrame, max_offset: int = MAX_OFFSET, by: Sequence[str] = ()) -> DataFrame:
    """Every cohort of ``sizes`` crossed with offsets 0 to ``max_offset``."""
    return sizes.select(*by, "cohort_month", "cohort_size", offsets(max_offset).alias("month_offset"))


def retained_customers(
    cohorts: DataFrame, monthly: DataFrame, max_offset: int = MAX_OFFSET, by: Sequence[str] = ()
) -> DataFrame:
    """Distinct cohort customers active exactly n calendar months after the cohort month.

    Pairs without anyone are absent.  ``monthly`` holds distinct
    ``(customer_id, activity_month)`` pairs, so each customer counts once per
    offset and a plain count is the distinct count.
    """
    j = cohorts.where(F.col("cohort_month").isNotNull()).join(monthly, "customer_id")
    j = j.select(*by, "cohort_month", month_diff("activity_month", "cohort_month").alias("month_offset"))
    j = j.where(F.col("month_offset").between(0, max_offset))
    return j.groupBy(*by, "cohort_month", "month_offset").agg(
        F.count("*").cast("long").alias("retained_customers")
    )


def retention_grid(
    sizes: DataFrame,
    retained: DataFrame,
    max_offset: int = MAX_OFFSET,
    min_size: int = MIN_COHORT_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Zero-filled grid of kept cohorts with retention and month-over-month point change.

    ``retention_pct`` = 100 x retained / size and the change is the unrounded
    rate minus the previous offset's rounded rate, both rounded exactly half
    away from zero to one decimal.
    """
    kept = sizes.where(F.col("cohort_month").isNotNull() & (F.col("cohort_size") >= min_size))
    spine = cohort_spine(kept, max_offset, by)
    keys = [*by, "cohort_month", "month_offset"]
    grid = _null_safe_join(spine, retained, keys, "left") if by else spine.join(retained, keys, "left")
    k = F.coalesce(F.col("retained_customers"), F.lit(0).cast("long"))
    n = F.col("cohort_size")
    tenths = round_half_away(k * 1000, n)
    prev = F.lag(tenths).over(Window.partitionBy(*by, "cohort_month").orderBy("month_offset"))
    change_tenths = round_half_away(k * 1000 - n * prev, n)
    return grid.select(
        *by,
        "cohort_month",
        "cohort_size",
        "month_offset",
        k.alias("retained_customers"),
        (tenths.cast("double") / 10.0).alias("retention_pct"),
        (change_tenths.cast("double") / 10.0).alias("pct_point_change_vs_prev_month"),
    )


def cohort_retention(
    customers: DataFrame,
    monthly: DataFrame,
    max_offset: int = MAX_OFFSET,
    min_size: int = MIN_COHORT_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """The retention grid of hub ``customers`` given distinct monthly activity pairs."""
    cohorts = cohort_assignment(customers, by)
    sizes = cohort_sizes(cohorts, by)
    retained = retained_customers(cohorts, monthly, max_offset, by)
    return retention_grid(sizes, retained, max_offset, min_size, by)


def retention_order(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort a grid by cohort month and offset."""
    return df.orderBy(*by, "cohort_month", "month_offset")


def cohort_revenue_retention(
    customers: DataFrame,
    frame: DataFrame,
    max_offset: int = MAX_OFFSET,
    min_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Spend of each kept signup cohort in each of the 13 calendar months from signup.

    ``revenue`` sums the cohort customers' purchase amounts (rounded to cents,
    refunds with their sign) dated in the month ``month_offset`` months after
    the cohort month; ``purchasers`` counts cohort customers with a purchase
    row that month.  ``revenue_per_customer`` divides by the cohort size
    (2 decimals) and ``revenue_retention_pct`` relates the month to the signup
    month (1 decimal, null when the signup month's revenue is not positive).
    Rounding is exact, half away from zero.  Spend is summed per customer and
    month before meeting the hub, so a heavy buyer is one row per month.
    """
    cohorts = cohort_assignment(customers).where(F.col("cohort_month").isNotNull())
    sizes = cohort_sizes(cohorts).where(F.col("cohort_size") >= min_size)
    spend = (
        frame.where(F.col("source") == "transaction")
        .groupBy("customer_id", month_start("activity_date").alias("month"))
        .agg(F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"))
    )
    per = spend.join(cohorts, "customer_id").select(
        "cohort_month", month_diff("month", "cohort_month").alias("month_offset"), "spend"
    )
    per = per.where(F.col("month_offset").between(0, max_offset)).groupBy("cohort_month", "month_offset").agg(
        F.sum("spend").alias("_revenue"), F.count("*").cast("long").alias("purchasers")
    )
    grid = cohort_spine(sizes, max_offset).join(per, ["cohort_month", "month_offset"], "left")
    cents = (F.coalesce(F.col("_revenue"), F.lit(0)) * 100).cast("long")
    first = F.first(cents).over(Window.partitionBy("cohort_month").orderBy("month_offset"))
    retention = F.when(first > 0, round_half_away(cents * 1000, first).cast("double") / 10.0)
    return grid.select(
        "cohort_month",
        "cohort_size",
        "month_offset",
        F.coalesce(F.col("purchasers"), F.lit(0).cast("long")).alias("purchasers"),
        (cents.cast("double") / 100.0).alias("revenue"),
        (round_half_away(cents, F.col("cohort_size")).cast("double") / 100.0).alias("revenue_per_customer"),
        retention.alias("revenue_retention_pct"),
    )
