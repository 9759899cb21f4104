"""Keep the three result tables current as activity files arrive.

The activity streams are folded into the daily rollup.  Beside it lies one row of
features per customer, which every micro-batch brings up to date: only customers
with new rows, or with activity on days that the moving windows gain or lose, are
aggregated again; the others are carried over.  The retention grid, LTV scores and
churn tiers follow from the features and are published as new table versions.
Readers keep seeing the previous complete versions until the new ones are.  The
tables equal the batch results over the same input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custscope.functions.dates import month_start
from custscope.operators import activity, churn, features, retention, value
from custscope.plans import lifecycle
from custscope.sources import writer
from custscope.sources.storage import finished_folders, new_run_id
from custscope.streaming.incremental import ROLLUP_SCHEMA, StreamInput, incremental_activity, read_part, read_parts, sum_rollup

RESULT_TABLES = ("cohort_retention_results", "ltv_scores", "churn_risk_scores")
FEATURES = "features"


def customer_state(frame: DataFrame, ref_date: Column) -> DataFrame:
    """Features of every known customer id, its active months and the reference date that they hold for."""
    frame = frame.where("customer_id is not null")
    months = frame.groupBy("customer_id").agg(F.collect_set(month_start("activity_date")).alias("active_months"))
    return features.customer_features(frame, ref_date).join(months, "customer_id").withColumn("ref_date", ref_date)


def carried_over(state: DataFrame, again: DataFrame, ref_date: Column) -> DataFrame:
    """The state of customers who are not in ``again``, moved on to ``ref_date``."""
    others = state.join(again, "customer_id", "left_anti")
    recency = F.datediff(ref_date, F.col("last_activity_date")).cast("long")
    return others.withColumn("recency_days", recency).withColumn("ref_date", ref_date)


def customers_to_score(state: DataFrame, every: DataFrame, arrived: DataFrame, ref_date: Column) -> DataFrame:
    """Customers with rows that have ``arrived``, or on days that enter or leave a window since the date of ``state``."""
    before = activity.window_bounds(state.select(F.max("ref_date")).scalar())
    after = activity.window_bounds(ref_date)
    day = F.col("activity_date")
    # A start can also move back, where a month lacks the day of the reference date.
    moved = [
        (before[start] != after[start]) & day.between(F.least(before[start], after[start]), F.greatest(before[start], after[start]))
        for start in ("six_month_start", "three_month_start")
    ]
    return every.where(moved[0] | moved[1]).select("customer_id").union(arrived.select("customer_id")).distinct()


def update_state(spark: SparkSession, rollup_target: str, batch_id: int) -> DataFrame:
    """Bring the customers' features up to date with a batch; the new state as written."""
    folder = f"{rollup_target.rstrip('/')}/{FEATURES}"
    earlier = [path for path in finished_folders(spark, f"{folder}/*") if int(path.rsplit("/", 1)[-1].split("-")[0]) < batch_id]
    every = read_parts(spark, rollup_target, ROLLUP_SCHEMA)
    ref_date = every.select(F.max("activity_date")).scalar()
    if earlier:
        state = spark.read.parquet(earlier[-1])
        again = customers_to_score(state, every, read_part(spark, rollup_target, batch_id, ROLLUP_SCHEMA), ref_date)
        scored = customer_state(sum_rollup(every.join(again, "customer_id", "left_semi"), counted=every), ref_date)
        state = scored.unionByName(carried_over(state, again, ref_date))
    else:
        state = customer_state(sum_rollup(every), ref_date)
    path = f"{folder}/{batch_id:012}-{new_run_id()}"
    state.write.parquet(path)
    return spark.read.schema(state.schema).parquet(path)


def publish_results(customers: DataFrame, state: DataFrame) -> dict[str, int]:
    """Score all customers from their features and publish the three result tables; rows per table."""
    hub = features.hub_features(customers, state)
    months = state.select("customer_id", F.explode("active_months").alias("activity_month"))
    tables = {
        "cohort_retention_results": retention.cohort_retention(customers, months),
        "ltv_scores": value.ltv_table(lifecycle.segmented(hub)),
        "churn_risk_scores": churn.churn_table(hub),
    }
    return {name: writer.materialize(df, name) for name, df in tables.items()}


def incremental_refresh(
    spark: SparkSession,
    customers: DataFrame,
    inputs: Mapping[str, StreamInput],
    rollup_target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    after_batch: Callable[[int], None] | None = None,
    once: bool = True,
    compact_every: int | None = None,
) -> dict[str, int]:
    """Fold arrived files into the rollup and republish the result tables after each batch; their latest row counts.

    With ``compact_every``, the rollup is compacted every N batches, so that it is
    read from one compacted folder plus the newest parts.
    """
    counts: dict[str, int] = {}

    def rescore(batch_id: int) -> None:
        counts.update(publish_results(customers, update_state(spark, rollup_target, batch_id)))
        if after_batch:
            after_batch(batch_id)

    incremental_activity(spark, inputs, rollup_target, checkpoint, max_files_per_trigger, rescore, once, compact_every)
    if not counts:  # nothing new has arrived
        every = sum_rollup(read_parts(spark, rollup_target, ROLLUP_SCHEMA))
        counts.update(publish_results(customers, customer_state(every, activity.reference_date_value(every))))
    return counts
