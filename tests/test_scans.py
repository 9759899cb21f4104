"""Typed scans keep every delivered row and bind the declared schema."""

from __future__ import annotations

import pytest

from custscope.plans import jobs
from custscope.sources.schemas import SCHEMAS

SCANS = {
    "scan_customers": "crm_customers",
    "scan_transactions": "transactions",
    "scan_events": "product_events",
    "scan_web_sessions": "web_sessions",
    "scan_social": "social_engagement",
    "scan_support": "support_interactions",
}


@pytest.mark.parametrize("job, table", sorted(SCANS.items()))
def test_scan_is_typed_and_whole(spark, data_root, job, table):
    folder = data_root / "odd"
    df = getattr(jobs, f"{job}_job")(spark, str(folder))
    assert df.schema == SCHEMAS[table]
    assert df.count() == spark.read.parquet(str(folder / f"{table}.parquet")).count()


def test_overall_and_unsplit_variants(spark, data_root):
    from custscope.operators import reports
    from custscope.plans import lifecycle

    src = jobs.load_sources(spark, str(data_root / "sf0.001"))
    frame = jobs._frame(src)
    ltv = lifecycle.ltv_scores(src.crm_customers, frame)
    top = reports.top_customers(ltv, 5, per=None).collect()
    best = ltv.orderBy(ltv.estimated_ltv_inr.desc(), ltv.customer_id).limit(5).collect()
    assert [r["customer_id"] for r in top] == [r["customer_id"] for r in best]
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    churn = lifecycle.churn_risk_scores(src.crm_customers, frame)
    tiers = reports.tier_summary(churn, src.crm_customers, attribute=None).collect()
    assert sum(r["customers"] for r in tiers) == src.crm_customers.count()
    assert all(r["customers"] == r["tier_customers"] for r in tiers)
