"""The activity timeline and the aggregates every score starts from.

The timeline is a bag of ``(customer_id, activity_date, source)`` rows, one per
input row of the five activity sources.  Ids are kept exactly as stored: a
padded or upper-case copy of a hub id is another customer, and a null id is
one value of its own.  Nothing is deduplicated, because the churn periods
count rows.

Scores are computed from an *activity frame*: the timeline with a row weight
``n_rows`` and the purchase amount ``spend`` in exact cents.  Built from the
sources, every row has weight 1; built from the daily rollup, a row stands for
all rows of one customer, day and source.  Both give the same scores, which is
what lets the incremental refresh rescore from its rollup.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custscope.functions.dates import month_shift, month_start
from custscope.functions.rounding import MONEY, to_cents
from custscope.sources.schemas import ACTIVITY_SOURCES
from custscope.sources.storage import dealt

#: Timeline tags in source order.
SOURCE_TAGS = tuple(tag for tag, _, _ in ACTIVITY_SOURCES)

#: Months back from the reference date to the start of the frequency and spend window.
VALUE_WINDOW_MONTHS = 6
#: Months back from the reference date to the start of the last churn period.
CHURN_PERIOD_MONTHS = 3


def _source_rows(df: DataFrame, tag: str, date_col: str, with_spend: bool) -> DataFrame:
    cols: list[Column] = [
        F.col("customer_id"),
        F.to_date(F.col(date_col)).alias("activity_date"),
        F.lit(tag).alias("source"),
    ]
    if with_spend:
        spend = to_cents(F.col("amount")) if tag == "transaction" else F.lit(None).cast(MONEY)
        cols += [F.lit(1).cast("long").alias("n_rows"), spend.alias("spend")]
    return df.select(*cols)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def unified_activity(activity: Mapping[str, DataFrame]) -> DataFrame:
    """Fold the five activity tables into one timeline, keeping every input row.

    ``activity`` maps table names (``transactions``, ``product_events``,
    ``web_sessions``, ``social_engagement``, ``support_interactions``) to
    DataFrames.  Returns ``customer_id, activity_date, source``.
    """
    return _union(
        [_source_rows(activity[table], tag, col, False) for tag, table, col in ACTIVITY_SOURCES]
    )


def activity_frame(activity: Mapping[str, DataFrame]) -> DataFrame:
    """The timeline with weight ``n_rows`` = 1 and ``spend``, the amount rounded to cents.

    ``spend`` is null for rows of other sources and for null amounts.
    """
    return _union(
        [_source_rows(activity[table], tag, col, True) for tag, table, col in ACTIVITY_SOURCES]
    )


def daily_rollup(frame: DataFrame) -> DataFrame:
    """Sum an activity frame per ``(customer_id, activity_date, source)``.

    ``n_rows`` adds up the rows of the group and ``spend`` their exact amounts,
    0 when none remain.  Many rows are dealt by customer and day, so those of a
    heavy customer are spread over the days.
    """
    return dealt(frame, "customer_id", "activity_date").groupBy("customer_id", "activity_date", "source").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.coalesce(F.sum("spend"), F.lit(0).cast(MONEY)).cast(MONEY).alias("spend"),
    )


def daily_rows(frame: DataFrame) -> DataFrame:
    """Rows ``n`` per ``customer_id, month, activity_date``; a customer's days of one month lie together."""
    days = frame.select("customer_id", month_start("activity_date").alias("month"), "activity_date", "n_rows")
    return dealt(days, "customer_id", "month", counted=frame).groupBy("customer_id", "month", "activity_date").agg(F.sum("n_rows").alias("n"))


def rollup_output(rollup: DataFrame) -> DataFrame:
    """A rollup with ``spend`` as a double, as published."""
    return rollup.select(
        "customer_id", "activity_date", "source", "n_rows", F.col("spend").cast("double").alias("spend")
    )


def monthly_activity(timeline: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, activity_month)`` pairs of a timeline or activity frame."""
    return timeline.select("customer_id", month_start("activity_date").alias("activity_month")).distinct()


def reference_date_value(timeline: DataFrame) -> Column:
    """T, the latest activity date over the whole timeline, as a scalar-subquery column.

    Unknown and null customers count.  Spark runs the subquery once per plan
    and uses the value like a literal; it is null for an empty timeline.
    """
    return timeline.select(F.max("activity_date")).scalar()


def date_range_values(timeline: DataFrame) -> tuple[Column, Column]:
    """Earliest and latest activity date of the timeline from one scalar subquery (one scan)."""
    span = timeline.select(F.struct(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"))).scalar()
    return span.getField("lo"), span.getField("hi")


def window_bounds(ref_date: Column) -> dict[str, Column]:
    """Window starts derived from T, each shifted from T directly (never twice)."""
    return {
        "ref_date": ref_date,
        "six_month_start": month_shift(ref_date, VALUE_WINDOW_MONTHS),
        "three_month_start": month_shift(ref_date, CHURN_PERIOD_MONTHS),
    }


def reference_date(timeline: DataFrame) -> DataFrame:
    """One row: ``ref_date`` and the six- and three-month window starts."""
    t = timeline.agg(F.max("activity_date").alias("ref_date"))
    b = window_bounds(F.col("ref_date"))
    return t.select(*(v.alias(k) for k, v in b.items()))


def shifted_dates(timeline: DataFrame, months: tuple[int, ...] = (3, 6)) -> DataFrame:
    """Each distinct activity date moved back by each month count, with overflow."""
    dates = timeline.select("activity_date").distinct()
    shifts = F.explode(F.array(*(F.lit(m).cast("long") for m in months)))
    return dates.select("activity_date", shifts.alias("months")).select(
        "activity_date", "months", month_shift(F.col("activity_date"), F.col("months")).alias("shifted")
    )


def as_of_frame(frame: DataFrame, as_of: Column) -> DataFrame:
    """Drop activity dated after ``as_of``, as the scores stood on that day."""
    return frame.where(F.col("activity_date") <= as_of)
