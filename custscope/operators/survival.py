"""Remaining-lifetime horizons per RFM segment, fitted from observed activity.

The lifetime value assumes a fixed horizon per segment.  Here the horizon is
estimated from what customers did during the last twelve months, under a
constant monthly churn rate per segment (exponential survival, with customers
who are still active counted as censored):

* Customers active by the past date A are segmented among themselves with the
  scores that stood on that day.  Those silent for over 90 days by then have
  already left and are not observed.
* A customer has churned when silent for over 90 days at the reference date T.
  Follow-up runs from A to the day on which that became true, or to T.
* The horizon is the follow-up of all observed customers divided by the number
  of churned ones, the maximum-likelihood estimate of the mean lifetime.  It is
  never capped; without churn it is unknown and null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custscope.functions.dates import month_shift
from custscope.functions.rounding import MONEY
from custscope.operators import value
from custscope.operators.hazards import Hazards

#: Days without activity after which a customer counts as gone.
SILENT_DAYS = 90
#: How far before T the customers are segmented, in calendar months.
LOOKBACK_MONTHS = 12
#: Mean length of a month in days.
MONTH_DAYS = 365 / 12


def past_date(ref_date: Column) -> Column:
    """The date on which follow-up starts."""
    return month_shift(ref_date, LOOKBACK_MONTHS)


def lifetimes(past: DataFrame, current: DataFrame, ref_date: Column, keep: Sequence[str] = ("rfm_segment",)) -> DataFrame:
    """``customer_id``, the columns ``keep``, ``churned`` and ``follow_up_days`` of every observed customer.

    ``past`` has ``customer_id, recency_days`` and the columns ``keep`` as of the past
    date; ``current`` has ``customer_id, last_activity_date, recency_days`` at T.
    """
    churned = F.col("recency_days") > SILENT_DAYS
    end = F.when(churned, F.date_add("last_activity_date", SILENT_DAYS + 1)).otherwise(ref_date)
    now = current.select("customer_id", churned.alias("churned"), end.alias("_end"))
    observed = past.where(F.col("recency_days") <= SILENT_DAYS).select("customer_id", *keep)
    return observed.join(now, "customer_id").select(
        "customer_id", *keep, "churned", F.datediff("_end", past_date(ref_date)).alias("follow_up_days")
    )


def fitted_horizons(past: DataFrame, current: DataFrame, ref_date: Column) -> DataFrame:
    """One row per segment: its fitted and assumed horizon, and today's LTV under each.

    ``past`` and ``current`` are segmented customers as of the past date and at
    T, with the columns that :func:`lifetimes` needs; ``current`` also has
    ``monetary_6mo``.
    """
    life = lifetimes(past, current, ref_date).groupBy("rfm_segment").agg(
        F.count("*").alias("observed_customers"),
        F.count_if("churned").alias("churned_customers"),
        (F.sum("follow_up_days") / MONTH_DAYS).alias("follow_up_months"),
    )
    spend = current.groupBy("rfm_segment").agg(F.sum("monetary_6mo").cast(MONEY).cast("double").alias("_spend"))
    segments = current.sparkSession.createDataFrame(
        list(value.HORIZON_MONTHS.items()), "rfm_segment string, assumed_horizon bigint"
    )
    out = segments.join(life, "rfm_segment", "left").join(spend, "rfm_segment", "left")
    out = out.fillna(0, ["observed_customers", "churned_customers", "follow_up_months", "_spend"])
    churned = F.col("churned_customers")
    out = out.withColumn("fitted_horizon", F.when(churned > 0, F.col("follow_up_months") / churned))
    return out.select(
        "rfm_segment",
        "observed_customers",
        "churned_customers",
        "follow_up_months",
        "fitted_horizon",
        "assumed_horizon",
        (F.col("_spend") * F.col("assumed_horizon") / 6).alias("assumed_ltv"),
        (F.col("_spend") * F.col("fitted_horizon") / 6).alias("fitted_ltv"),
    )


#: What a customer's own lifetime is predicted from.
BEHAVIOUR = ("recency_days", "frequency_months", "monetary_6mo", "source_diversity")


def customer_values(current: DataFrame, model: Hazards, horizon: int) -> DataFrame:
    """``customer_id, expected_months, expected_ltv`` of every customer in the ``horizon`` days ahead.

    The months are those that the model expects the customer to stay, and the value is
    today's monthly spend over them.  Both are 0 for customers who have already left.
    """
    stays = F.coalesce(F.col("recency_days") <= SILENT_DAYS, F.lit(False))
    months = F.when(stays, model.expected_days(horizon) / MONTH_DAYS).otherwise(0.0)
    valued = current.select("customer_id", "monetary_6mo", months.alias("expected_months"))
    spend = F.col("monetary_6mo").cast("double")
    return valued.select("customer_id", "expected_months", (F.col("expected_months") * spend / 6).alias("expected_ltv"))
