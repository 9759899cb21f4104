"""Monthly tier history equals scoring as of each month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from custscope.operators import activity, history
from custscope.plans import lifecycle
from custscope.sources.tables import load_sources
from tests.helpers import assert_same_bag


def test_history_equals_as_of_scoring(spark, data_root):
    src = load_sources(spark, str(data_root / "sf0.001"))
    frame = activity.activity_frame(src.activity())
    first = frame.select(F.min("activity_date")).scalar()
    hist = history.churn_tier_history(src.crm_customers, frame, first, activity.reference_date_value(frame)).cache()
    for month_end in (dt.date(2024, 2, 29), dt.date(2024, 12, 31), dt.date(2025, 5, 31)):
        got = hist.where(F.col("as_of_date") == F.lit(month_end)).drop("as_of_date")
        signed = src.crm_customers.where(F.col("signup_date") <= F.lit(month_end))
        exp = lifecycle.churn_risk_scores(signed, frame, as_of=month_end).select(
            "customer_id", "churn_risk_tier", "recency_days", "activity_change_pct"
        )
        assert_same_bag(got, exp.toPandas())


def test_transitions_count_every_consecutive_pair(spark, data_root):
    src = load_sources(spark, str(data_root / "sf0.001"))
    frame = activity.activity_frame(src.activity())
    first = frame.select(F.min("activity_date")).scalar()
    hist = history.churn_tier_history(src.crm_customers, frame, first, activity.reference_date_value(frame))
    moves = history.tier_transitions(hist)
    months = hist.select("as_of_date").distinct().count()
    per_customer = hist.groupBy("customer_id").count().agg(F.sum(F.col("count") - 1)).first()[0]
    assert moves.agg(F.sum("customers")).first()[0] == per_customer
    assert moves.select("as_of_date").distinct().count() == months - 1
