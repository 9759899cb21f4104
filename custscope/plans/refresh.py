"""Checkpointed refresh of the timeline views and the three result tables.

A run executes four steps in order: ``unification`` (registers the timeline
and its monthly form as views), then ``cohort_retention``, ``ltv_scoring`` and
``churn_risk_score``, which publish the result tables.  Before and after
each step a checkpoint row is appended to a ledger (``RUNNING``, then
``COMPLETED`` with the written row count or ``FAILED`` with the error); the
current state of a step is its newest ledger row.  A failing step stops the
run.  Result tables are replaced only when complete, so a stop inside a write
leaves the previous contents readable.  Views and tables are named in the catalog,
where later sessions find them.  Every event of a run is printed to standard error
and stored, see :func:`events`.

:func:`resume_refresh` finds the newest step that is not ``COMPLETED``,
reuses its run id, skips the run's completed steps and runs the rest.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from custscope.operators import activity
from custscope.plans import lifecycle
from custscope.sources import writer
from custscope.sources.schemas import ACTIVITY_SOURCES
from custscope.sources.storage import new_run_id, path_exists
from custscope.sources.tables import Sources, load_sources, table_path

RUNNING, COMPLETED, FAILED = "RUNNING", "COMPLETED", "FAILED"
STEP_NAMES = ("unification", "cohort_retention", "ltv_scoring", "churn_risk_score")
TIMELINE_VIEW, MONTHLY_VIEW = "customer_activity_unified", "customer_monthly_activity"

LEDGER_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("step_name", StringType(), False),
        StructField("status", StringType(), False),
        StructField("row_count", LongType(), True),
        StructField("error_message", StringType(), True),
        StructField("started_at", TimestampType(), False),
        StructField("completed_at", TimestampType(), True),
        StructField("recorded_at", TimestampType(), False),
    ]
)

RUN_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("step_name", StringType(), False),
        StructField("status", StringType(), False),
        StructField("row_count", LongType(), True),
        StructField("started_at", TimestampType(), False),
        StructField("completed_at", TimestampType(), True),
    ]
)

RESUME_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("step_name", StringType(), False),
        StructField("skipped", BooleanType(), False),
        StructField("status", StringType(), False),
        StructField("row_count", LongType(), True),
    ]
)

EVENT_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("event_type", StringType(), False),
        StructField("step_name", StringType(), True),
        StructField("row_count", LongType(), True),
        StructField("error_message", StringType(), True),
        StructField("logged_at", TimestampType(), False),
    ]
)

#: A step reads the sources and returns the rows it wrote (None when it writes no table).
Step = Callable[[SparkSession, Sources, str], "int | None"]


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _unification(spark: SparkSession, src: Sources, root: str) -> int | None:
    if src.folder is None:  # tables of this session only
        timeline = activity.unified_activity(src.activity())
        timeline.createOrReplaceTempView(TIMELINE_VIEW)
        activity.monthly_activity(timeline).createOrReplaceTempView(MONTHLY_VIEW)
        return None
    rows = [
        f"SELECT customer_id, CAST({date} AS DATE) AS activity_date, '{tag}' AS source FROM parquet.`{table_path(src.folder, table)}`"
        for tag, table, date in ACTIVITY_SOURCES
    ]
    writer.name_in_catalog(spark, TIMELINE_VIEW, " UNION ALL ".join(rows))
    month = "CAST(date_trunc('MONTH', activity_date) AS DATE)"
    writer.name_in_catalog(spark, MONTHLY_VIEW, f"SELECT DISTINCT customer_id, {month} AS activity_month FROM {TIMELINE_VIEW}")
    return None


def _frame(src: Sources) -> DataFrame:
    return activity.activity_frame(src.activity())


def _retention(spark: SparkSession, src: Sources, root: str) -> int:
    return writer.materialize(lifecycle.cohort_retention(src.crm_customers, _frame(src)), "cohort_retention_results")


def _ltv(spark: SparkSession, src: Sources, root: str) -> int:
    return writer.materialize(lifecycle.ltv_scores(src.crm_customers, _frame(src)), "ltv_scores")


def _churn(spark: SparkSession, src: Sources, root: str) -> int:
    return writer.materialize(lifecycle.churn_risk_scores(src.crm_customers, _frame(src)), "churn_risk_scores")


#: The four steps in run order.
STEPS: dict[str, Step] = {
    "unification": _unification,
    "cohort_retention": _retention,
    "ltv_scoring": _ltv,
    "churn_risk_score": _churn,
}


def _ledger_path(root: str) -> str:
    return f"{root.rstrip('/')}/_refresh_checkpoints"


def _append(spark: SparkSession, path: str, row: tuple, schema: StructType) -> None:
    """Add a row in a folder of its own, as runs that write to one folder at the same time clear each other's unfinished files."""
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{path}/{new_run_id()}")


def _appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows added under ``path``."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def _record(spark: SparkSession, root: str, row: tuple) -> None:
    _append(spark, _ledger_path(root), row, LEDGER_SCHEMA)


def _events_path(root: str) -> str:
    return f"{root.rstrip('/')}/_refresh_events"


def _log(
    spark: SparkSession, root: str, run_id: str, event: str, step: str | None = None, rows: int | None = None, error: str | None = None
) -> None:
    """Print an event and store it, as it happens."""
    row = (run_id, event, step, rows, error, _now())
    print(json.dumps(dict(zip(EVENT_SCHEMA.fieldNames(), row)), default=str), file=sys.stderr, flush=True)
    _append(spark, _events_path(root), row, EVENT_SCHEMA)


def events(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The stored events of a run and its resumptions, numbered from 1 in the order in which they happened."""
    stored = _appended(spark, _events_path(root), EVENT_SCHEMA).where(F.col("run_id") == run_id)
    in_order = F.row_number().over(Window.partitionBy("run_id").orderBy("logged_at")).cast("long")
    return stored.select(in_order.alias("event_no"), *EVENT_SCHEMA.fieldNames())


def checkpoint_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every (run, step): its newest ledger row."""
    if path_exists(spark, _ledger_path(root)) is False:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    try:
        ledger = _appended(spark, _ledger_path(root), LEDGER_SCHEMA)
        ledger.limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise
    latest = ledger.groupBy("run_id", "step_name").agg(
        F.max_by(F.struct(*[c for c in LEDGER_SCHEMA.fieldNames() if c not in ("run_id", "step_name")]), "recorded_at").alias("s")
    )
    return latest.select("run_id", "step_name", "s.*")


def run_steps(
    spark: SparkSession,
    src: Sources,
    root: str,
    run_id: str,
    skip: Mapping[str, int | None] | None = None,
    steps: Mapping[str, Step] | None = None,
) -> list[dict]:
    """Run the steps of ``run_id`` in order, skipping those in ``skip``; return one record per step."""
    steps = steps or STEPS
    skip = skip or {}
    out = []
    _log(spark, root, run_id, "pipeline_started")
    for name, step in steps.items():
        if name in skip:
            _log(spark, root, run_id, "step_skipped", name)
            out.append({"run_id": run_id, "step_name": name, "skipped": True, "status": COMPLETED, "row_count": skip[name]})
            continue
        started = _now()
        _record(spark, root, (run_id, name, RUNNING, None, None, started, None, started))
        _log(spark, root, run_id, "step_started", name)
        try:
            rows = step(spark, src, root)
        except Exception as exc:
            failed = _now()
            _record(spark, root, (run_id, name, FAILED, None, str(exc), started, failed, failed))
            _log(spark, root, run_id, "step_failed", name, error=str(exc))
            raise
        done = _now()
        _record(spark, root, (run_id, name, COMPLETED, rows, None, started, done, done))
        _log(spark, root, run_id, "step_completed", name, rows)
        out.append(
            {"run_id": run_id, "step_name": name, "skipped": False, "status": COMPLETED, "row_count": rows,
             "started_at": started, "completed_at": done}
        )
    _log(spark, root, run_id, "pipeline_completed")
    return out


def lifecycle_refresh(
    spark: SparkSession, src: Sources, root: str, steps: Mapping[str, Step] | None = None
) -> DataFrame:
    """A fresh run of the four steps; returns the run's checkpoint rows."""
    run_id = new_run_id()
    run_steps(spark, src, root, run_id, steps=steps)
    rows = checkpoint_rows(spark, root).where(F.col("run_id") == run_id)
    return rows.select(*RUN_SCHEMA.fieldNames())


def run_to_resume(spark: SparkSession, root: str) -> str | None:
    """Run id of the newest-started step that is not COMPLETED, or None."""
    open_rows = checkpoint_rows(spark, root).where(F.col("status") != COMPLETED)
    newest = open_rows.orderBy(F.col("started_at").desc(), F.col("recorded_at").desc()).select("run_id").first()
    return newest["run_id"] if newest else None


def resume_refresh(
    spark: SparkSession, src: Sources, root: str, steps: Mapping[str, Step] | None = None
) -> DataFrame:
    """Resume the stopped run (or start a fresh one); returns one row per step."""
    run_id = run_to_resume(spark, root)
    skip: dict[str, int | None] = {}
    if run_id is None:
        run_id = new_run_id()
    else:
        done = checkpoint_rows(spark, root).where((F.col("run_id") == run_id) & (F.col("status") == COMPLETED))
        skip = {r["step_name"]: r["row_count"] for r in done.select("step_name", "row_count").collect()}
        _log(spark, root, run_id, "resume_started")
    if "unification" in skip and not spark.catalog.tableExists(TIMELINE_VIEW):
        _unification(spark, src, root)  # the catalog did not outlive the stopped session
    records = run_steps(spark, src, root, run_id, skip=skip, steps=steps)
    return spark.createDataFrame(
        [(r["run_id"], r["step_name"], r["skipped"], r["status"], r["row_count"]) for r in records], RESUME_SCHEMA
    )


def recovery_drill(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Let one step of a fresh run fail, resume it in a new session, and return the events of both.

    ``root`` holds the checkpoints and events of the drill; a new folder keeps it
    apart from real runs.  The result tables end as after an uninterrupted run.
    """

    def fail(*_: object) -> None:
        raise RuntimeError("simulated failure")

    try:
        lifecycle_refresh(spark, load_sources(spark, folder), root, {**STEPS, "ltv_scoring": fail})
    except RuntimeError as failure:
        if str(failure) != "simulated failure":
            raise
    run_id = run_to_resume(spark, root)
    later = spark.newSession()
    resume_refresh(later, load_sources(later, folder), root)
    return events(spark, root, run_id)
