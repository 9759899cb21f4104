"""No input is lost: tables as folders, old files, empty first batches; results readable by name."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from custscope.operators import ranking, reports
from custscope.plans import jobs, refresh
from custscope.sources.schemas import ACTIVITY_SOURCES
from custscope.sources.tables import load_sources
from custscope.streaming import incremental
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def folders(spark, data_root, scratch):
    """The smallest tables with each activity table as a folder of part files."""
    out = scratch / "as-folders"
    out.mkdir()
    shutil.copy(data_root / "sf0.001" / "crm_customers.parquet", out)
    for _, table, _ in ACTIVITY_SOURCES:
        source = spark.read.parquet(str(data_root / "sf0.001" / f"{table}.parquet"))
        source.repartition(2).write.parquet(str(out / f"{table}.parquet"))
    return out


@pytest.mark.parametrize("name", ["incremental_activity", "streaming_recency", "streaming_monthly_activity"])
def test_streams_read_tables_stored_as_folders(spark, data_root, folders, name):
    job = getattr(jobs, f"{name}_job")
    expected = job(spark, str(data_root / "sf0.001")).toPandas()
    assert len(expected) and rows_of(job(spark, str(folders)).toPandas()) == rows_of(expected)


def test_a_file_much_older_than_those_seen_is_counted(spark, data_root, scratch):
    root = scratch / "arriving"
    for _, table, _ in ACTIVITY_SOURCES:
        (root / table).mkdir(parents=True)
    source = data_root / "sf0.001" / "transactions.parquet"
    shutil.copy(source, root / "transactions" / "a.parquet")
    target, state = str(scratch / "arriving-out"), str(scratch / "arriving-state")
    inputs = incremental.table_folder_inputs(str(root))
    incremental.incremental_activity(spark, inputs, target, state)
    late = root / "transactions" / "b.parquet"
    shutil.copy(source, late)
    os.utime(late, (late.stat().st_mtime - 10 * 86400,) * 2)
    incremental.incremental_activity(spark, inputs, target, state)
    total = incremental.read_rollup(spark, target).agg(F.sum("n_rows")).first()[0]
    assert total == 2 * spark.read.parquet(str(source)).count()


def test_an_empty_first_compaction_loses_nothing(spark, scratch):
    target, schema = str(scratch / "empty-first"), "customer_id string, activity_month date"
    keep = lambda parts: parts.drop("batch_id")
    incremental.write_part(spark.createDataFrame([], schema), target, 0)
    incremental.compact(spark, target, schema, keep, 0)
    incremental.write_part(spark.sql("SELECT 'c' AS customer_id, DATE '2025-01-01' AS activity_month"), target, 1)
    assert incremental.read_parts(spark, target, schema).count() == 1
    incremental.compact(spark, target, schema, keep, 1)
    assert incremental.read_parts(spark, target, schema).count() == 1


def test_results_and_views_can_be_read_by_name(spark, data_root, scratch):
    folder, root = str(data_root / "sf0.001"), str(scratch / "named")
    rows = jobs.ltv_scores_job(spark, folder).count()
    assert spark.sql("SELECT count(*) FROM ltv_scores").first()[0] == rows

    def stop(*_):
        raise RuntimeError("x" * 3000)

    src = load_sources(spark, folder)
    with pytest.raises(RuntimeError):
        refresh.lifecycle_refresh(spark, src, root, {**refresh.STEPS, "cohort_retention": stop})
    failed = refresh.checkpoint_rows(spark, root).where("status = 'FAILED'").first()
    assert len(failed["error_message"]) == 3000
    spark.catalog.dropTempView(refresh.TIMELINE_VIEW)
    result = {r["step_name"]: r["skipped"] for r in refresh.resume_refresh(spark, src, root).collect()}
    assert result["unification"] and not result["cohort_retention"]
    assert spark.table(refresh.TIMELINE_VIEW).count() and spark.table(refresh.MONTHLY_VIEW).count()


def test_tiles_tell_small_differences_apart(spark):
    df = spark.createDataFrame([(str(i), (5 - i) / 1000) for i in range(5)], "customer_id string, v double")
    exact = ranking.window_ntile(df, "v", "tile")
    assert rows_of(ranking.ntile_columns(df, [("v", "tile", True)]).toPandas()) == rows_of(exact.toPandas())


def test_report_totals_do_not_depend_on_partitions(spark):
    rows = [("Champion", 0.1 * i, 1e7 / (i + 1)) for i in range(500)]
    df = spark.createDataFrame(rows, "rfm_segment string, estimated_ltv_inr double, monetary_6mo_inr double")
    totals = {tuple(reports.segment_summary(df.repartition(n)).first()) for n in (1, 2, 3, 5, 7)}
    assert len(totals) == 1
