"""Groupings of many rows are dealt to tasks by their number, with the same results."""

from __future__ import annotations

import pytest

from custscope.operators import activity, curation, history
from custscope.sources import storage
from custscope.sources.tables import load_sources


def _history(src):
    frame = activity.activity_frame(src.activity())
    return history.churn_tier_history(src.crm_customers, frame, *activity.date_range_values(frame))


def _backtest(src):
    frame = activity.activity_frame(src.activity())
    return history.churn_backtest(_history(src), frame, activity.reference_date_value(frame))


def _curated(src):
    rows = curation.identified_rows(src.activity())
    return curation.merged_rows(curation.with_hub_id(rows, src.crm_customers), counted=rows)


def test_tasks_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 100)
    assert storage.dealt(spark.range(5000), "id").rdd.getNumPartitions() == 50
    few = spark.range(100)
    assert storage.dealt(few, "id") is few


def test_a_customers_months_are_dealt_once(spark, data_root, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 300)
    moves = history.tier_transitions(_history(load_sources(spark, str(data_root / "sf0.001"))))
    plan = moves._jdf.queryExecution().executedPlan().toString().splitlines()
    by_customer = [line for line in plan if "Exchange hashpartitioning(customer_id" in line]
    assert by_customer and all("REPARTITION_BY_NUM" in line for line in by_customer)
