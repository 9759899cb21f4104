"""Sessions of events, and silences between active days.

Both are built from pieces that can be merged, so that streams can keep them up to
date: a late event joins or extends sessions, a late day withdraws alerts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custscope.sources.storage import dealt

#: Minutes without an event after which a session has ended.
GAP_MINUTES = 30
#: Days of silence that are reported.
SILENCES = (45, 90)


def merged_sessions(pieces: DataFrame, gap_minutes: int = GAP_MINUTES, stored: bool = False) -> DataFrame:
    """Join each customer's ``session_start, session_end, n_events`` that lie at most the gap apart.

    Pieces of one day are joined first.  What is left of a day is at most one
    session per gap, however many events a customer has, so that no customer's
    events ever gather in one task.  Pieces that are ``stored``, and so can be
    counted without making them again, are dealt to tasks by their number.
    """
    dated = pieces.withColumn("day", F.to_date("session_start"))
    by_day = _joined(dealt(dated, "customer_id", "day", counted=pieces) if stored else dated, ["customer_id", "day"], gap_minutes)
    return _joined(by_day, ["customer_id"], gap_minutes)


def _joined(pieces: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    spans = pieces.groupBy(*keys, "session_start").agg(F.max("session_end").alias("session_end"), F.sum("n_events").alias("n_events"))
    before = Window.partitionBy(*keys).orderBy("session_start")
    reached = F.max("session_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > reached + F.expr(f"interval {gap_minutes} minutes"), F.lit(True))
    numbered = spans.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(before))
    return (
        numbered.groupBy(*keys, "number")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_events").alias("n_events"))
        .select("customer_id", "session_start", "session_end", "n_events")
    )


def event_pieces(events: DataFrame) -> DataFrame:
    """Distinct events as sessions of their own, those of a customer at the same time as one."""
    same_time = events.groupBy("customer_id", "event_timestamp").agg(F.count("*").alias("n_events"))
    return same_time.select("customer_id", F.col("event_timestamp").alias("session_start"), F.col("event_timestamp").alias("session_end"), "n_events")


def silence_alerts(customers: DataFrame, days: DataFrame, thresholds: Sequence[int] = SILENCES) -> DataFrame:
    """One row per hub customer, silence and threshold that it exceeded.

    ``days`` holds each ``customer_id, activity_date`` once, unknown customers
    included, whose latest date is today.  A silence exceeds a threshold on the
    first day that is more days away from the last activity, if that day has come and
    brought no activity either.
    """
    today = days.select(F.max("activity_date")).scalar()
    following = F.lead("activity_date").over(Window.partitionBy("customer_id").orderBy("activity_date"))
    dated = days.where("customer_id is not null and activity_date is not null").withColumn("next", following)
    limits = F.explode(F.array(*[F.lit(n).cast("long") for n in thresholds]))
    alerts = dated.withColumn("threshold_days", limits).withColumn("alert_date", F.date_add("activity_date", F.col("threshold_days").cast("int") + 1))
    silent = (F.col("alert_date") <= today) & (F.col("next").isNull() | (F.col("next") > F.col("alert_date")))
    hub = customers.select("customer_id").distinct()
    return alerts.where(silent).join(hub, "customer_id", "left_semi").select(
        "customer_id", "threshold_days", F.col("activity_date").alias("last_activity_date"), "alert_date"
    )
