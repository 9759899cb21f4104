"""Checkpointed refresh runs: fresh runs, failures and resuming."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from custscope.operators import activity
from custscope.plans import lifecycle, refresh
from custscope.sources import writer
from custscope.sources.tables import load_sources
from tests.helpers import assert_same_bag


class Stop(RuntimeError):
    """Simulated failure of a refresh step."""


@pytest.fixture(scope="module")
def src(spark, data_root):
    return load_sources(spark, str(data_root / "sf0.001"))


def test_fresh_run_records_every_step(spark, src, scratch):
    root = str(scratch / "refresh-fresh")
    rows = refresh.lifecycle_refresh(spark, src, root).orderBy("started_at").collect()
    assert [r["step_name"] for r in rows] == list(refresh.STEP_NAMES)
    assert {r["status"] for r in rows} == {"COMPLETED"}
    assert len({r["run_id"] for r in rows}) == 1
    assert rows[0]["row_count"] is None
    frame = refresh._frame(src)
    assert rows[2]["row_count"] == src.crm_customers.count()
    assert_same_bag(
        spark.table("churn_risk_scores"),
        lifecycle.churn_risk_scores(src.crm_customers, frame).toPandas(),
    )
    assert spark.table(refresh.TIMELINE_VIEW).count() == frame.count()


def test_resume_skips_completed_steps(spark, src, scratch):
    root = str(scratch / "refresh-resume")
    broken = dict(refresh.STEPS)

    def fail(spark_, src_, root_):
        raise Stop("ltv step failed")

    broken["ltv_scoring"] = fail
    with pytest.raises(Stop):
        refresh.lifecycle_refresh(spark, src, root, steps=broken)
    state = {r["step_name"]: r["status"] for r in refresh.checkpoint_rows(spark, root).collect()}
    assert state == {"unification": "COMPLETED", "cohort_retention": "COMPLETED", "ltv_scoring": "FAILED"}
    failed_run = refresh.run_to_resume(spark, root)

    out = refresh.resume_refresh(spark, src, root).orderBy("step_name").collect()
    assert {r["run_id"] for r in out} == {failed_run}
    skipped = {r["step_name"]: r["skipped"] for r in out}
    assert skipped == {"unification": True, "cohort_retention": True, "ltv_scoring": False, "churn_risk_score": False}
    assert all(r["status"] == "COMPLETED" for r in out)
    frame = refresh._frame(src)
    assert_same_bag(
        spark.table("ltv_scores"), lifecycle.ltv_scores(src.crm_customers, frame).toPandas()
    )
    # Nothing is left to resume: the next call is a fresh run.
    again = refresh.resume_refresh(spark, src, root).collect()
    assert not any(r["skipped"] for r in again) and {r["run_id"] for r in again} != {failed_run}


def test_runs_at_the_same_time_keep_all_their_events(spark, scratch):
    root = str(scratch / "refresh-together")
    with ThreadPoolExecutor(8) as pool:
        runs = [pool.submit(refresh.run_steps, spark, None, root, f"run-{i}", steps={"nothing": lambda *_: i}) for i in range(16)]
        assert [len(run.result()) for run in runs] == [1] * 16
    assert [refresh.events(spark, root, f"run-{i}").count() for i in range(16)] == [4] * 16
    assert refresh.checkpoint_rows(spark, root).where("status = 'COMPLETED'").count() == 16


def test_failed_write_keeps_previous_contents(spark, src):
    df = lifecycle.churn_risk_scores(src.crm_customers, refresh._frame(src))
    rows = writer.materialize(df, "table_of_a_failed_write")
    with pytest.raises(Exception):
        writer.materialize(df.withColumn("boom", F.raise_error(F.lit("disk full"))), "table_of_a_failed_write")
    assert spark.table("table_of_a_failed_write").count() == rows


def test_drill_recovers_in_a_new_session(spark, src, scratch, data_root):
    root = str(scratch / "drill")
    events = refresh.recovery_drill(spark, str(data_root / "sf0.001"), root).orderBy("event_no").collect()
    step = lambda kind, *names: [(kind, name) for name in names]
    done = lambda name: [("step_started", name), ("step_completed", name)]
    first = [("pipeline_started", None), *done("unification"), *done("cohort_retention"), ("step_started", "ltv_scoring"), ("step_failed", "ltv_scoring")]
    second = [("resume_started", None), ("pipeline_started", None), *step("step_skipped", "unification", "cohort_retention")]
    second += [*done("ltv_scoring"), *done("churn_risk_score"), ("pipeline_completed", None)]
    assert [(e.event_type, e.step_name) for e in events] == first + second
    assert [e.event_no for e in events] == list(range(1, 17)) and len({e.run_id for e in events}) == 1
    assert [e.logged_at for e in events] == sorted(e.logged_at for e in events)
    assert [e.error_message for e in events if e.error_message] == ["simulated failure"]
    third = spark.newSession()
    frame = refresh._frame(src)
    tables = {
        "cohort_retention_results": lifecycle.cohort_retention(src.crm_customers, frame),
        "ltv_scores": lifecycle.ltv_scores(src.crm_customers, frame),
        "churn_risk_scores": lifecycle.churn_risk_scores(src.crm_customers, frame),
        refresh.TIMELINE_VIEW: activity.unified_activity(src.activity()),
        refresh.MONTHLY_VIEW: activity.monthly_activity(frame),
    }
    for name, expected in tables.items():
        assert_same_bag(third.sql(f"SELECT * FROM {name}"), expected.toPandas())
    counts = {e.step_name: e.row_count for e in events if e.row_count is not None}
    assert counts == {s: tables[t].count() for s, t in zip(refresh.STEP_NAMES[1:], tables)}
