"""Churn tiers at every month end, computed for all month ends in one pass.

Scoring each month end separately would rescan the timeline once per month.
Instead the timeline is summed once per customer and month, split by the
windows of the (at most seven) month ends that a month's days can fall into.
A month end then adds up its customer's months before it, and the last
activity by then is a running maximum over them, so history before the signup
month still counts.  Rows per customer are bounded by the number of months,
however heavy the customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custscope.functions.dates import month_shift, month_start
from custscope.functions.rounding import round_ratio
from custscope.operators import churn
from custscope.operators.activity import CHURN_PERIOD_MONTHS, VALUE_WINDOW_MONTHS
from custscope.sources.storage import dealt


def _window_counts() -> dict[str, tuple[int, Column]]:
    """Per column: how many months before a month end it counts, and a month's rows in that month end's window.

    Windows begin and end within a month, so a month has a count of its own for each distance.
    """
    day, counts = F.col("activity_date"), {}
    for back in range(VALUE_WINDOW_MONTHS + 1):
        end = F.last_day(F.add_months("month", back))
        six, three = month_shift(end, VALUE_WINDOW_MONTHS), month_shift(end, CHURN_PERIOD_MONTHS)
        # A shifted date can overflow into the next month, but no further.
        if back <= CHURN_PERIOD_MONTHS:
            counts[f"last_{back}"] = back, day.between(three, end)
        if back >= CHURN_PERIOD_MONTHS - 1:
            counts[f"prior_{back}"] = back, day.between(six, three)
    return {name: (back, F.sum(F.when(inside, F.col("n_rows")))) for name, (back, inside) in counts.items()}


def churn_tier_history(customers: DataFrame, frame: DataFrame, first_date: Column, ref_date: Column) -> DataFrame:
    """Churn tier of every signed-up hub customer at each month end.

    Month ends run from the month of ``first_date`` to the month of
    ``ref_date``; a customer appears from the month end on or after its
    signup date.  Each row equals the churn scoring as of that month end.
    Returns ``as_of_date, customer_id, churn_risk_tier, recency_days,
    activity_change_pct``.
    """
    first_month, last_month = F.trunc(first_date, "month"), F.trunc(ref_date, "month")
    counts = _window_counts()
    days = frame.where(F.col("customer_id").isNotNull()).select(
        "customer_id", month_start("activity_date").alias("month"), "activity_date", "n_rows"
    )
    active = dealt(days, "customer_id", "month", counted=frame).groupBy("customer_id", "month").agg(
        F.max("activity_date").alias("_active"), *[count.alias(name) for name, (_, count) in counts.items()]
    )

    signed = customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", F.greatest(month_start("signup_date"), first_month).alias("month"), last_month.alias("_until")
    )
    # Signups after the month of T get no rows (a reversed sequence would be an error).
    signed = signed.where(F.col("month") <= F.col("_until"))
    months = F.explode(F.sequence("month", F.coalesce("_until", "month"), F.expr("INTERVAL 1 MONTH")))
    # A customer's months are only listed where its activity already is.
    listed = signed.select(months).union(frame.select("activity_date"))
    both = dealt(active.unionByName(signed, allowMissingColumns=True), "customer_id", counted=listed)
    both = both.withColumn("month", months).withColumn("_at", F.year("month") * 12 + F.month("month"))

    by_month = Window.partitionBy("customer_id").orderBy("_at")
    period = lambda kind: sum(
        F.coalesce(F.sum(name).over(by_month.rangeBetween(-back, -back)), F.lit(0))
        for name, (back, _) in counts.items()
        if name.startswith(kind)
    )
    rows = both.select(
        "customer_id",
        F.last_day("month").alias("as_of_date"),
        "_until",
        F.max("_active").over(by_month.rangeBetween(Window.unboundedPreceding, 0)).alias("_last"),
        period("last").cast("long").alias("last_3mo_activity"),
        period("prior").cast("long").alias("prior_3mo_activity"),
    ).where(F.col("_until").isNotNull())
    scored = rows.select(
        "as_of_date",
        "customer_id",
        F.datediff(F.col("as_of_date"), F.col("_last")).cast("long").alias("recency_days"),
        "last_3mo_activity",
        "prior_3mo_activity",
    )
    scored = churn.with_activity_change(scored)
    return scored.select(
        "as_of_date",
        "customer_id",
        churn.churn_tier(F.col("recency_days"), F.col("activity_change_pct")).alias("churn_risk_tier"),
        "recency_days",
        "activity_change_pct",
    )


def tier_transitions(history: DataFrame) -> DataFrame:
    """Customers per (month end, tier at the previous month end, tier now)."""
    w = Window.partitionBy("customer_id").orderBy("as_of_date")
    prev_date = F.lag("as_of_date").over(w)
    prev_tier = F.lag("churn_risk_tier").over(w)
    moved = history.select(
        "as_of_date",
        prev_date.alias("_prev_date"),
        prev_tier.alias("from_tier"),
        F.col("churn_risk_tier").alias("to_tier"),
    ).where(F.col("_prev_date") == F.last_day(F.add_months("as_of_date", -1)))
    return moved.groupBy("as_of_date", "from_tier", "to_tier").agg(F.count("*").cast("long").alias("customers"))


def churn_backtest(history: DataFrame, frame: DataFrame, ref_date: Column, days: int = 90) -> DataFrame:
    """How many customers of each tier went silent in the ``days`` after each month end.

    Month ends with less than that time up to ``ref_date`` are left out, as are
    customers never active by then.  The history holds every month from signup
    to T, so the next activity after a month end is the least first activity
    date of the customer's later months.
    Returns ``as_of_date, churn_risk_tier, customers, lost_customers, lost_pct,
    lift``, the last being the tier's lost share over that of all tiers.
    """
    dated = frame.select("customer_id", F.last_day("activity_date").alias("as_of_date"), "activity_date")
    first = dealt(dated, "customer_id", "as_of_date", counted=frame).groupBy("customer_id", "as_of_date").agg(
        F.min("activity_date").alias("_first")
    )
    later = Window.partitionBy("customer_id").orderBy("as_of_date").rowsBetween(1, Window.unboundedFollowing)
    seen = history.join(first, ["customer_id", "as_of_date"], "left").withColumn("_next", F.min("_first").over(later))
    judged = seen.where(F.col("recency_days").isNotNull() & (F.date_add("as_of_date", days) <= ref_date))
    stayed = F.coalesce(F.col("_next") <= F.date_add("as_of_date", days), F.lit(False))
    tiers = judged.groupBy("as_of_date", "churn_risk_tier").agg(
        F.count("*").alias("customers"), F.count_if(~stayed).alias("lost_customers")
    )
    month = Window.partitionBy("as_of_date")
    share = F.col("lost_customers") / F.col("customers")
    overall = F.sum("lost_customers").over(month) / F.sum("customers").over(month)
    return tiers.select(
        "*",
        round_ratio(F.col("lost_customers") * 100, F.col("customers"), places=1).alias("lost_pct"),
        F.when(overall > 0, share / overall).alias("lift"),
    )
