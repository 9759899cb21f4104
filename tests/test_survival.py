"""Fitted horizons of made-up customers, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custscope.operators.survival import MONTH_DAYS, fitted_horizons

T = dt.date(2025, 12, 31)


def test_horizons_by_hand(spark):
    # Follow-up starts on 2024-12-31.  c3 was silent for over 90 days by then and is not observed.
    past = [("c1", "Loyal", 10), ("c2", "Loyal", 90), ("c3", "Loyal", 91), ("c4", "Champion", 0)]
    now = [
        ("c1", "Loyal", 5, dt.date(2025, 12, 26), 60.0),
        ("c2", "Lost", 456, dt.date(2024, 10, 1), 0.0),
        ("c3", "Lost", 500, dt.date(2024, 8, 18), 0.0),
        ("c4", "Champion", 90, dt.date(2025, 10, 2), 120.0),
        ("c5", "Loyal", 1, dt.date(2025, 12, 30), 30.0),
    ]
    got = fitted_horizons(
        spark.createDataFrame(past, "customer_id string, rfm_segment string, recency_days bigint"),
        spark.createDataFrame(
            now, "customer_id string, rfm_segment string, recency_days bigint, last_activity_date date, monetary_6mo double"
        ),
        F.lit(T),
    )
    rows = {r["rfm_segment"]: r for r in got.collect()}
    assert len(rows) == 5
    loyal, champion, lost = rows["Loyal"], rows["Champion"], rows["Lost"]
    # c1 is followed for 365 days, c2 until 91 days after its last activity: one churned customer.
    assert (loyal["observed_customers"], loyal["churned_customers"]) == (2, 1)
    assert loyal["fitted_horizon"] == pytest.approx((365 + 0) / MONTH_DAYS)
    assert loyal["assumed_ltv"] == pytest.approx(90 * 12 / 6)
    assert loyal["fitted_ltv"] == pytest.approx(90 * 12 / 6)
    assert champion["observed_customers"] == 1 and champion["fitted_horizon"] is None and champion["fitted_ltv"] is None
    assert (lost["observed_customers"], lost["follow_up_months"], lost["assumed_ltv"]) == (0, 0.0, 0.0)
