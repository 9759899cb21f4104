"""Per-customer features from one shared aggregate of the activity frame.

Recency, six-month frequency and spend, source diversity and the two churn
periods are all computed in a single grouped aggregation keyed by
``customer_id``.  The reference date T enters as a scalar subquery, so the
window bounds are constants at run time and the aggregation is one shuffle
with map-side partial aggregation; a very heavy customer reaches the shuffle
as one partial row per map task.

Distinct months and distinct sources are counted as bitmasks (``bit_or`` of
one bit per month offset or source tag, then ``bit_count``): the window holds
at most seven calendar months and there are five tags, so the aggregation
buffer is a few fixed-width columns and stays in Spark's generated hash
aggregate instead of collecting sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custscope.functions.dates import month_diff, month_start
from custscope.functions.rounding import MONEY
from custscope.operators.activity import SOURCE_TAGS, window_bounds


def source_bit(source: Column) -> Column:
    """One bit per timeline tag (bit i for the i-th tag of ``SOURCE_TAGS``)."""
    index = F.array_position(F.array(*[F.lit(t) for t in SOURCE_TAGS]), source)
    return F.when(index > 0, F.call_function("shiftleft", F.lit(1).cast("long"), (index - 1).cast("int")))


def month_bit(d: Column, window_start: Column) -> Column:
    """One bit per calendar month from the month of ``window_start``; a window of over 63 months is an error."""
    offset = month_diff(month_start(d), month_start(window_start))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
    return F.when(offset > 62, F.raise_error(F.lit("activity more than 62 months after the window start")).cast("long")).when(
        offset >= 0, bit
    )


def customer_features(frame: DataFrame, ref_date: Column) -> DataFrame:
    """All per-customer aggregates of an activity frame against reference date ``ref_date``.

    One row per ``customer_id`` value of the frame, null as one value.
    Returns ``customer_id, first_activity_date, last_activity_date, recency_days,
    n_rows, frequency_months, monetary_6mo`` (decimal, null without purchases in
    the window), ``source_diversity, last_3mo_activity, prior_3mo_activity``.
    """
    b = window_bounds(ref_date)
    t, six, three = b["ref_date"], b["six_month_start"], b["three_month_start"]
    d = F.col("activity_date")
    in_value_window = d >= six
    agg = frame.groupBy("customer_id").agg(
        F.min(d).alias("first_activity_date"),
        F.max(d).alias("last_activity_date"),
        F.sum("n_rows").alias("n_rows"),
        F.bit_or(F.when(in_value_window, month_bit(d, six))).alias("_months"),
        F.sum(F.when(in_value_window & (F.col("source") == "transaction"), F.col("spend"))).alias(
            "monetary_6mo"
        ),
        F.bit_or(source_bit(F.col("source"))).alias("_sources"),
        F.sum(F.when(d.between(three, t), F.col("n_rows")).otherwise(0)).alias("last_3mo_activity"),
        F.sum(F.when(d.between(six, three), F.col("n_rows")).otherwise(0)).alias("prior_3mo_activity"),
    )
    return agg.select(
        "customer_id",
        "first_activity_date",
        "last_activity_date",
        F.datediff(t, F.col("last_activity_date")).cast("long").alias("recency_days"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.coalesce(F.bit_count("_months"), F.lit(0)).cast("long").alias("frequency_months"),
        F.col("monetary_6mo").cast(MONEY).alias("monetary_6mo"),
        F.coalesce(F.bit_count("_sources"), F.lit(0)).cast("long").alias("source_diversity"),
        F.col("last_3mo_activity").cast("long").alias("last_3mo_activity"),
        F.col("prior_3mo_activity").cast("long").alias("prior_3mo_activity"),
    )


def recency(frame: DataFrame, ref_date: Column) -> DataFrame:
    """Last activity date per customer id and whole days from it to T."""
    last = frame.groupBy("customer_id").agg(F.max("activity_date").alias("last_activity_date"))
    return last.select(
        "customer_id",
        "last_activity_date",
        F.datediff(ref_date, F.col("last_activity_date")).cast("long").alias("recency_days"),
    )


def frequency(frame: DataFrame, ref_date: Column) -> DataFrame:
    """Distinct active calendar months per customer on or after T minus six months.

    Customers without rows in the window get no row.
    """
    six = window_bounds(ref_date)["six_month_start"]
    months = (
        frame.where(F.col("activity_date") >= six)
        .select("customer_id", month_start("activity_date").alias("m"))
        .distinct()
    )
    return months.groupBy("customer_id").agg(F.count("*").alias("frequency_months"))


def monetary(frame: DataFrame, ref_date: Column) -> DataFrame:
    """Spend per customer on transactions dated on or after T minus six months.

    Amounts are rounded to cents before the exact sum; refunds keep their sign,
    null amounts are skipped and the sum is null when all are null.
    """
    six = window_bounds(ref_date)["six_month_start"]
    rows = frame.where((F.col("source") == "transaction") & (F.col("activity_date") >= six))
    return rows.groupBy("customer_id").agg(F.sum("spend").cast("double").alias("monetary_6mo"))


def source_diversity(frame: DataFrame) -> DataFrame:
    """Distinct source tags each customer id ever used (1 to 5)."""
    return frame.groupBy("customer_id").agg(
        F.bit_count(F.bit_or(source_bit(F.col("source")))).cast("long").alias("source_diversity")
    )


def hub_features(customers: DataFrame, features: DataFrame) -> DataFrame:
    """Attach per-customer features to every hub customer, ids matched exactly.

    Missing frequency, spend, diversity and period counts become 0; recency
    stays null for customers without activity.
    """
    hub = customers.select("customer_id")
    j = hub.join(features, "customer_id", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "customer_id",
        "first_activity_date",
        "last_activity_date",
        "recency_days",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("frequency_months", zero).alias("frequency_months"),
        F.coalesce("monetary_6mo", F.lit(0).cast(MONEY)).alias("monetary_6mo"),
        F.coalesce("source_diversity", zero).alias("source_diversity"),
        F.coalesce("last_3mo_activity", zero).alias("last_3mo_activity"),
        F.coalesce("prior_3mo_activity", zero).alias("prior_3mo_activity"),
    )


def rfm_features(hub: DataFrame) -> DataFrame:
    """The four RFM inputs of hub features, spend as double."""
    return hub.select(
        "customer_id",
        "recency_days",
        "frequency_months",
        F.col("monetary_6mo").cast("double").alias("monetary_6mo"),
        "source_diversity",
    )


def period_activity(hub: DataFrame) -> DataFrame:
    """Recency and the two churn-period row counts of hub features."""
    return hub.select("customer_id", "recency_days", "last_3mo_activity", "prior_3mo_activity")
