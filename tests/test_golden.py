"""The three lifecycle results on the hand-built golden case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custscope.operators import activity
from custscope.plans import lifecycle
from tests.golden import EXPECTED_CHURN, EXPECTED_GRID, EXPECTED_LTV, golden_sources

D = dt.date


@pytest.fixture(scope="module")
def src(spark):
    return golden_sources(spark)


def _frame(src):
    return activity.activity_frame(src.activity())


def test_timeline_keeps_every_row(src):
    timeline = activity.unified_activity(src.activity())
    assert timeline.count() == 33
    assert activity.monthly_activity(timeline).count() == 31


def test_reference_date_and_window_starts(src):
    row = activity.reference_date(activity.unified_activity(src.activity())).first()
    assert (row["ref_date"], row["six_month_start"], row["three_month_start"]) == (
        D(2025, 12, 31),
        D(2025, 7, 1),
        D(2025, 10, 1),
    )


@pytest.mark.parametrize("distributed", [True, False])
def test_ltv_scores(src, distributed):
    rows = lifecycle.ltv_scores(src.crm_customers, _frame(src), distributed=distributed).collect()
    got = {r["customer_id"]: tuple(r)[1:] for r in rows}
    assert got == EXPECTED_LTV


def test_churn_risk_scores(src):
    rows = lifecycle.churn_risk_scores(src.crm_customers, _frame(src)).collect()
    got = {r["customer_id"]: tuple(r)[1:] for r in rows}
    assert got == EXPECTED_CHURN


def test_cohort_retention_grid(src):
    grid = lifecycle.cohort_retention(src.crm_customers, _frame(src)).orderBy("month_offset").collect()
    assert {r["cohort_month"] for r in grid} == {D(2024, 11, 1)}, "the June cohort has 4 customers and is dropped"
    assert all(r["cohort_size"] == 6 for r in grid)
    got = [(r["month_offset"], r["retained_customers"], r["retention_pct"], r["pct_point_change_vs_prev_month"]) for r in grid]
    assert got == EXPECTED_GRID


def test_orphan_activity_moves_reference_date(spark):
    """A later row of an unknown customer sets T, so every known recency grows by 5 days."""
    late = golden_sources(spark, extra_events=[("c99", D(2026, 1, 5))])
    rows = lifecycle.ltv_scores(late.crm_customers, _frame(late)).collect()
    got = {r["customer_id"]: r["recency_days"] for r in rows}
    assert got == {c: (None if v[0] is None else v[0] + 5) for c, v in EXPECTED_LTV.items()}


def test_hub_without_activity(spark, src):
    empty = {k: v.limit(0) for k, v in src.activity().items()}
    frame = activity.activity_frame(empty)
    ltv = lifecycle.ltv_scores(src.crm_customers, frame).collect()
    churn = lifecycle.churn_risk_scores(src.crm_customers, frame).collect()
    assert len(ltv) == len(churn) == 10
    assert all(r["recency_days"] is None and r["estimated_ltv_inr"] == 0.0 for r in ltv)
    assert all(r["churn_risk_tier"] == "HEALTHY" for r in churn)


def test_young_cohort_reads_zero_for_future_months(spark):
    from custscope.sources.schemas import SCHEMAS

    hub = spark.createDataFrame(
        [(f"y{i}", D(2025, 12, 3), "smb", "West", "partner") for i in range(5)], SCHEMAS["crm_customers"]
    )
    monthly = spark.createDataFrame([("y0", D(2025, 12, 1))], "customer_id string, activity_month date")
    from custscope.operators.retention import cohort_retention

    grid = cohort_retention(hub, monthly).orderBy("month_offset").collect()
    assert len(grid) == 13
    assert grid[0]["retention_pct"] == 20.0
    assert [r["retention_pct"] for r in grid[1:]] == [0.0] * 12


def test_seven_month_window(spark):
    """With T on the 15th, the six-month window touches seven calendar months."""
    from custscope.operators.features import frequency

    rows = [("a", D(2025, m, 15), "event", 1, None) for m in range(6, 13)]
    frame = spark.createDataFrame(rows, "customer_id string, activity_date date, source string, n_rows bigint, spend decimal(38,2)")
    got = frequency(frame, F.lit(D(2025, 12, 15))).first()["frequency_months"]
    assert got == 7


def test_threshold_uses_rounded_change(spark):
    from custscope.operators.churn import churn_table

    periods = spark.createDataFrame([("x", 10, 80, 123)], "customer_id string, recency_days bigint, last_3mo_activity bigint, prior_3mo_activity bigint")
    row = churn_table(periods).first()
    assert (row["activity_change_pct"], row["churn_risk_tier"]) == (-35.0, "AT_RISK")


def test_as_of_reference_date_equals_current_scoring(spark, data_root):
    from custscope.sources.tables import load_sources
    from tests.helpers import assert_same_bag

    src = load_sources(spark, str(data_root / "odd"))
    frame = _frame(src)
    t = activity.reference_date(activity.unified_activity(src.activity())).first()["ref_date"]
    assert_same_bag(
        lifecycle.ltv_scores(src.crm_customers, frame, as_of=t),
        lifecycle.ltv_scores(src.crm_customers, frame).toPandas(),
    )
    assert_same_bag(
        lifecycle.churn_risk_scores(src.crm_customers, frame, as_of=t),
        lifecycle.churn_risk_scores(src.crm_customers, frame).toPandas(),
    )
