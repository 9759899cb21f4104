"""Loads and writes: typed appends, exact round trips, new locations."""

from __future__ import annotations

from pyspark.sql import functions as F

from custscope.operators import activity
from custscope.plans import jobs
from custscope.sources import loading, writer
from custscope.sources.schemas import SCHEMAS
from custscope.sources.tables import load_sources, load_tables


def _same_bag(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loading_twice_gives_equal_tables(spark, data_root, scratch):
    folder = str(data_root / "odd")
    first, second = str(scratch / "load-a"), str(scratch / "load-b")
    a = {r["table_name"]: r["row_count"] for r in loading.bulk_load(spark, folder, first).collect()}
    b = {r["table_name"]: r["row_count"] for r in loading.bulk_load(spark, folder, second).collect()}
    assert a == b and set(a) == set(SCHEMAS)
    delivered = load_tables(spark, folder, SCHEMAS)
    for name in SCHEMAS:
        x, y = loading.read_loaded(spark, first, name), loading.read_loaded(spark, second, name)
        assert x.schema == y.schema == SCHEMAS[name]
        assert a[name] == delivered[name].count()
        assert _same_bag(x, y) and _same_bag(x, delivered[name])


def test_materialized_timeline_reads_back_as_the_timeline(spark, data_root):
    src = load_sources(spark, str(data_root / "odd"))
    timeline = activity.unified_activity(src.activity())
    first, rows = writer.publish(timeline, "timeline_to_replace")
    back = spark.table("timeline_to_replace")
    assert rows == timeline.count() == back.count()
    assert _same_bag(back, timeline)
    # A second replacement is a new version; whoever reads the first still can.
    events = timeline.where(F.col("source") == "event")
    assert writer.materialize(events, "timeline_to_replace") == spark.newSession().table("timeline_to_replace").count() < rows
    assert spark.table(first).count() == rows


def test_upsert_job_writes_a_new_location(spark, data_root):
    folder = str(data_root / "odd")
    merged = jobs.keyed_upsert_job(spark, folder)
    paths = merged.inputFiles()
    assert paths and not any("crm_customers.parquet" in p for p in paths)
    assert merged.count() == merged.select("customer_id").distinct().count()
