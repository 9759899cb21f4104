"""Physical plans: pruned scans, no Python in the hot path."""

from __future__ import annotations

from custscope.operators import activity
from custscope.plans import lifecycle
from custscope.sources.tables import load_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_churn_plan_reads_only_needed_columns(spark, data_root):
    src = load_sources(spark, str(data_root / "sf0.001"))
    plan = _plan(lifecycle.churn_risk_scores(src.crm_customers, activity.activity_frame(src.activity())))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<customer_id:string,transaction_date:date>" in plan
    assert "ReadSchema: struct<customer_id:string,event_timestamp:timestamp_ntz>" in plan
    assert "ReadSchema: struct<customer_id:string>" in plan


def test_features_are_one_aggregate_per_customer(spark, data_root):
    src = load_sources(spark, str(data_root / "sf0.001"))
    frame = activity.activity_frame(src.activity())
    hub = lifecycle.hub_feature_table(src.crm_customers, frame)
    plan = _plan(hub)
    assert "partial_" in plan, "aggregation is split into partial and final steps"
    assert plan.count("Exchange hashpartitioning(customer_id") <= 2
