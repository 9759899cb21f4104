"""The three lifecycle results composed from the operators.

Each function takes the hub and an activity frame (the timeline with row
weights, see :func:`custscope.operators.activity.activity_frame`) and returns
a lazy DataFrame.  The reference date T is the latest activity date of the
whole frame unless ``as_of`` fixes it; with ``as_of`` later activity is dropped
first, so the scores are those that stood on that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custscope.operators import activity, churn, features, retention, value


def reference(frame: DataFrame, as_of: dt.date | Column | None = None) -> tuple[DataFrame, Column]:
    """The frame to score and its reference date T."""
    if as_of is None:
        return frame, activity.reference_date_value(frame)
    t = (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("date")
    return activity.as_of_frame(frame, t), t


def hub_feature_table(customers: DataFrame, frame: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """One feature row per hub customer from one shared aggregate."""
    scored, t = reference(frame, as_of)
    return features.hub_features(customers, features.customer_features(scored, t))


def segmented(hub: DataFrame, distributed: bool = True) -> DataFrame:
    """Hub features with RFM scores and segment."""
    return value.with_segment(value.rfm_scores(hub, distributed))


def ltv_scores(
    customers: DataFrame,
    frame: DataFrame,
    as_of: dt.date | Column | None = None,
    distributed: bool = True,
    horizons: dict[str, int] | None = None,
) -> DataFrame:
    """RFM scores, segment and estimated lifetime value for every hub customer."""
    hub = hub_feature_table(customers, frame, as_of)
    return value.ltv_table(segmented(hub, distributed), horizons)


def churn_risk_scores(customers: DataFrame, frame: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Churn periods, change and tier for every hub customer."""
    return churn.churn_table(hub_feature_table(customers, frame, as_of))


def cohort_retention(customers: DataFrame, frame: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The cohort retention grid over the whole frame."""
    return retention.cohort_retention(customers, activity.monthly_activity(frame), by=by)


def scored_customers(
    customers: DataFrame, frame: DataFrame, as_of: dt.date | Column | None = None, distributed: bool = True
) -> DataFrame:
    """Hub features with LTV and churn columns together, from one reference date."""
    hub = hub_feature_table(customers, frame, as_of)
    seg = segmented(hub, distributed)
    out = churn.with_activity_change(seg)
    return out.select(
        "*",
        value.estimated_ltv(F.col("monetary_6mo"), F.col("rfm_segment")).alias("estimated_ltv_inr"),
        F.col("monetary_6mo").cast("double").alias("monetary_6mo_inr"),
        churn.churn_tier(F.col("recency_days"), F.col("activity_change_pct")).alias("churn_risk_tier"),
    )
