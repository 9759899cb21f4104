"""Streaming jobs equal their batch counterparts after stops, restarts and late files."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from custscope.operators import activity, features, sessions
from custscope.plans import lifecycle
from custscope.sources.schemas import ACTIVITY_SOURCES
from custscope.sources.storage import finished_folders
from custscope.sources.tables import load_sources
from custscope.streaming import incremental, refresh
from tests.helpers import assert_same_bag

PARTS = 3


class Stop(RuntimeError):
    """Simulated crash of a streaming job."""


@pytest.fixture(scope="module")
def delivered(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def split_files(spark, delivered, scratch):
    """Each activity table split into PARTS files, staged for delivery one part at a time."""
    stage = scratch / "stream-stage"
    src = load_sources(spark, delivered)
    for _, table, _ in ACTIVITY_SOURCES:
        df = src.activity()[table]
        part = F.pmod(F.hash(*df.columns), F.lit(PARTS))
        for k in range(PARTS):
            df.where(part == k).coalesce(1).write.parquet(str(stage / table / f"p{k}"))
    return stage


def deliver(stage: Path, root: Path, parts: range) -> None:
    """Make parts of every table arrive in the stream folders."""
    for _, table, _ in ACTIVITY_SOURCES:
        (root / table).mkdir(parents=True, exist_ok=True)
        for k in parts:
            for f in (stage / table / f"p{k}").glob("part-*.parquet"):
                shutil.copy(f, root / table / f"{k}-{f.name}")


def batch_frame(spark, delivered):
    return activity.activity_frame(load_sources(spark, delivered).activity())


def test_rollup_survives_a_stop_and_takes_late_files(spark, delivered, split_files, scratch):
    root = scratch / "stream-rollup"
    deliver(split_files, root / "in", range(0, 2))
    inputs = incremental.table_folder_inputs(str(root / "in"))
    target, ckpt = str(root / "rollup"), str(root / "ckpt")
    calls = []

    def crash_once(batch_id: int) -> None:
        calls.append(batch_id)
        if len(calls) == 1:
            raise Stop("stopped after writing the first batch")

    with pytest.raises(Exception):
        incremental.incremental_activity(spark, inputs, target, ckpt, max_files_per_trigger=2, after_batch=crash_once)
    incremental.incremental_activity(spark, inputs, target, ckpt, max_files_per_trigger=2)
    deliver(split_files, root / "in", range(2, PARTS))
    incremental.incremental_activity(spark, inputs, target, ckpt, max_files_per_trigger=2)

    got = activity.rollup_output(incremental.read_rollup(spark, target))
    expected = activity.rollup_output(activity.daily_rollup(batch_frame(spark, delivered)))
    assert_same_bag(got, expected.toPandas())


def test_streaming_recency_equals_batch(spark, delivered, split_files, scratch):
    root = scratch / "stream-recency"
    deliver(split_files, root / "in", range(0, 1))
    inputs = incremental.table_folder_inputs(str(root / "in"))
    target, ckpt = str(root / "out"), str(root / "ckpt")
    incremental.streaming_recency(spark, inputs, target, ckpt, max_files_per_trigger=3)
    deliver(split_files, root / "in", range(1, PARTS))
    incremental.streaming_recency(spark, inputs, target, ckpt, max_files_per_trigger=3)

    frame = batch_frame(spark, delivered).where(F.col("customer_id").isNotNull())
    expected = frame.groupBy("customer_id").agg(
        F.min("activity_date").alias("first_activity_date"),
        F.max("activity_date").alias("last_activity_date"),
        F.count("*").alias("n_rows"),
    )
    assert_same_bag(incremental.read_recency(spark, target), expected.toPandas())


def test_streaming_monthly_activity_writes_each_pair_once(spark, delivered, split_files, scratch):
    root = scratch / "stream-monthly"
    deliver(split_files, root / "in", range(0, 2))
    inputs = incremental.table_folder_inputs(str(root / "in"))
    target, ckpt = str(root / "out"), str(root / "ckpt")
    incremental.streaming_monthly_activity(spark, inputs, target, ckpt, max_files_per_trigger=1)
    deliver(split_files, root / "in", range(2, PARTS))
    incremental.streaming_monthly_activity(spark, inputs, target, ckpt, max_files_per_trigger=1)

    got = incremental.read_monthly(spark, target)
    expected = activity.monthly_activity(batch_frame(spark, delivered))
    assert got.count() == got.distinct().count()
    assert_same_bag(got, expected.toPandas())


def test_incremental_refresh_equals_batch_results(spark, delivered, split_files, scratch):
    root = scratch / "stream-refresh"
    deliver(split_files, root / "in", range(0, PARTS))
    inputs = incremental.table_folder_inputs(str(root / "in"))
    customers = load_sources(spark, delivered).crm_customers
    calls = []

    def crash_once(batch_id: int) -> None:
        calls.append(batch_id)
        if len(calls) == 2:
            raise Stop("stopped after the second batch")

    args = (spark, customers, inputs, str(root / "rollup"), str(root / "ckpt"))
    with pytest.raises(Exception):
        refresh.incremental_refresh(*args, max_files_per_trigger=1, after_batch=crash_once)
    refresh.incremental_refresh(*args, max_files_per_trigger=1, compact_every=2)

    frame = batch_frame(spark, delivered)
    expected = {
        "cohort_retention_results": lifecycle.cohort_retention(customers, frame),
        "ltv_scores": lifecycle.ltv_scores(customers, frame),
        "churn_risk_scores": lifecycle.churn_risk_scores(customers, frame),
    }
    for name, df in expected.items():
        assert_same_bag(spark.table(name), df.toPandas())


def test_rollup_frame_scores_like_the_timeline(spark, delivered):
    frame = batch_frame(spark, delivered)
    rolled = activity.daily_rollup(frame)
    t = activity.reference_date_value(frame)
    a = features.customer_features(frame, t)
    b = features.customer_features(rolled, t)
    assert_same_bag(a, b.toPandas())


def test_compaction_keeps_results(spark, delivered, split_files, scratch):
    root = scratch / "stream-compact"
    deliver(split_files, root / "in", range(0, PARTS))
    inputs = incremental.table_folder_inputs(str(root / "in"))
    frame = batch_frame(spark, delivered)

    target = str(root / "rollup")
    incremental.incremental_activity(spark, inputs, target, str(root / "c1"), max_files_per_trigger=1, compact_every=2)
    assert finished_folders(spark, f"{target}/{incremental.COMPACTED}/*")
    got = activity.rollup_output(incremental.read_rollup(spark, target))
    assert_same_bag(got, activity.rollup_output(activity.daily_rollup(frame)).toPandas())

    target = str(root / "recency")
    incremental.streaming_recency(spark, inputs, target, str(root / "c2"), max_files_per_trigger=1, compact_every=2)
    expected = frame.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("activity_date").alias("first_activity_date"),
        F.max("activity_date").alias("last_activity_date"),
        F.count("*").alias("n_rows"),
    )
    assert_same_bag(incremental.read_recency(spark, target), expected.toPandas())

    target = str(root / "monthly")
    incremental.streaming_monthly_activity(spark, inputs, target, str(root / "c3"), max_files_per_trigger=1, compact_every=2)
    assert_same_bag(incremental.read_monthly(spark, target), activity.monthly_activity(frame).toPandas())


def test_refresh_with_nothing_arrived(spark, delivered, scratch):
    root = scratch / "stream-empty"
    for _, table, _ in ACTIVITY_SOURCES:
        (root / "in" / table).mkdir(parents=True, exist_ok=True)
    customers = load_sources(spark, delivered).crm_customers
    counts = refresh.incremental_refresh(
        spark, customers, incremental.table_folder_inputs(str(root / "in")), str(root / "rollup"), str(root / "ckpt")
    )
    n = customers.count()
    assert counts["ltv_scores"] == spark.table("ltv_scores").count() == n
    churn = spark.table("churn_risk_scores")
    assert churn.where(F.col("churn_risk_tier") != "HEALTHY").count() == 0
    assert incremental.read_rollup(spark, str(root / "rollup")).count() == 0


def test_sessions_and_silences_take_late_files(spark, delivered, split_files, scratch):
    root = scratch / "stream-sessions"
    inputs = incremental.table_folder_inputs(str(root / "in"))
    for parts in (range(0, 1), range(1, PARTS)):
        deliver(split_files, root / "in", parts)
        events = (spark, inputs["product_events"], str(root / "sessions"), str(root / "c1"))
        incremental.streaming_sessions(*events, max_files_per_trigger=1, compact_every=2)
        incremental.streaming_active_days(spark, inputs, str(root / "days"), str(root / "c2"))
    source = load_sources(spark, delivered)
    once = source.product_events.where("customer_id is not null").select("customer_id", "event_id", "event_timestamp").distinct()
    expected = sessions.merged_sessions(sessions.event_pieces(once))
    assert_same_bag(incremental.read_sessions(spark, str(root / "sessions")), expected.toPandas())
    days = batch_frame(spark, delivered).select("customer_id", "activity_date").distinct()
    alerts = sessions.silence_alerts(source.crm_customers, days)
    streamed = sessions.silence_alerts(source.crm_customers, incremental.read_active_days(spark, str(root / "days")))
    assert_same_bag(streamed, alerts.toPandas())


def test_only_customers_that_a_batch_concerns_are_scored_again(spark):
    day = lambda text: dt.date.fromisoformat(text)
    schema = "customer_id string, activity_date date, source string, n_rows bigint, spend decimal(38,2)"
    old = [("quiet", day("2025-05-20"), "event", 1, None), ("edge", day("2025-03-10"), "event", 2, None), ("busy", day("2025-06-01"), "event", 1, None)]
    arrived = spark.createDataFrame([("busy", day("2025-06-15"), "event", 3, None), (None, day("2025-01-05"), "social", 1, None)], schema)
    before = spark.createDataFrame(old, schema)
    every = before.union(arrived)
    state = refresh.customer_state(before, F.lit(day("2025-06-01")))
    today = F.lit(day("2025-06-15"))
    again = refresh.customers_to_score(state, every, arrived, today)
    assert {r.customer_id for r in again.collect()} == {"busy", "edge", None}
    merged = refresh.customer_state(every.join(again, "customer_id", "left_semi"), today).unionByName(refresh.carried_over(state, again, today))
    assert_same_bag(merged.drop("active_months"), refresh.customer_state(every, today).drop("active_months").toPandas())
