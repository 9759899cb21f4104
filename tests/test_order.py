"""The three published results come back in their documented order."""

from __future__ import annotations

from custscope.operators.churn import TIERS
from custscope.plans import jobs


def test_retention_is_ordered_by_cohort_and_offset(spark, data_root):
    rows = jobs.cohort_retention_job(spark, str(data_root / "sf0.001")).collect()
    keys = [(r["cohort_month"], r["month_offset"]) for r in rows]
    assert keys == sorted(keys) and len(keys) == len(set(keys))


def test_ltv_is_ordered_by_value_then_id(spark, data_root):
    rows = jobs.ltv_scores_job(spark, str(data_root / "sf0.001")).collect()
    keys = [(-r["estimated_ltv_inr"], r["customer_id"]) for r in rows]
    assert keys == sorted(keys)


def test_churn_is_ordered_by_tier_recency_and_id(spark, data_root):
    rows = jobs.churn_risk_scores_job(spark, str(data_root / "sf0.001")).collect()

    def key(r):
        recency = r["recency_days"]
        return (TIERS.index(r["churn_risk_tier"]), recency is None, -(recency or 0), r["customer_id"])

    keys = [key(r) for r in rows]
    assert keys == sorted(keys)
