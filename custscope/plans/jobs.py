"""Runnable jobs: each reads the delivered tables from a folder and returns a DataFrame.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs that publish a result table write it under the session's warehouse
folder (see :mod:`custscope.sources.writer`) and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custscope.functions.dates import month_diff, month_start
from custscope.operators import (
    activity,
    approx,
    churn,
    curation,
    features,
    forecast,
    hazards,
    history,
    journeys,
    purchases,
    quality,
    reports,
    retention,
    sessions,
    survival,
    upsert,
    value,
)
from custscope.plans import lifecycle, refresh
from custscope.sources import loading, tables, writer
from custscope.sources.schemas import SCHEMAS
from custscope.sources.storage import checkpointed, new_run_id, run_folder, warehouse_root
from custscope.streaming import incremental
from custscope.streaming import refresh as stream_refresh
from custscope.sources.tables import Sources, load_sources, load_tables

#: Names of the three published result tables.
RETENTION_TABLE, LTV_TABLE, CHURN_TABLE = "cohort_retention_results", "ltv_scores", "churn_risk_scores"
#: Name of the materialized timeline.
TIMELINE_TABLE = "customer_activity_unified"
#: Name of the hub with its changes applied.
MERGED_HUB_TABLE = "crm_customers_merged"


def _frame(src: Sources) -> DataFrame:
    return activity.activity_frame(src.activity())


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as table ``name`` and return the contents just committed."""
    version, _ = writer.publish(df, name)
    return spark.table(version)


# --- typed scans ----------------------------------------------------------------


def scan_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The customer hub read with its declared schema."""
    return tables.scan_customers(spark, tables.table_path(folder, "crm_customers"))


def scan_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases read with their declared schema."""
    return tables.scan_transactions(spark, tables.table_path(folder, "transactions"))


def scan_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product events read with their declared schema."""
    return tables.scan_events(spark, tables.table_path(folder, "product_events"))


def scan_web_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Web sessions read with their declared schema."""
    return tables.scan_web_sessions(spark, tables.table_path(folder, "web_sessions"))


def scan_social_job(spark: SparkSession, folder: str) -> DataFrame:
    """Social engagement read with its declared schema."""
    return tables.scan_social(spark, tables.table_path(folder, "social_engagement"))


def scan_support_job(spark: SparkSession, folder: str) -> DataFrame:
    """Support contacts read with their declared schema."""
    return tables.scan_support(spark, tables.table_path(folder, "support_interactions"))


def activity_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the timeline and monthly views; return the monthly view as SQL reads it."""
    unified_activity_job(spark, folder)
    return spark.sql("SELECT customer_id, activity_month FROM customer_monthly_activity")


# --- timeline -----------------------------------------------------------------


def unified_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline: one (customer_id, activity_date, source) row per activity row.

    Also registers it and its monthly form as the temporary views
    ``customer_activity_unified`` and ``customer_monthly_activity``.
    """
    src = load_sources(spark, folder)
    timeline = activity.unified_activity(src.activity())
    timeline.createOrReplaceTempView("customer_activity_unified")
    activity.monthly_activity(timeline).createOrReplaceTempView("customer_monthly_activity")
    return timeline


def monthly_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (customer_id, activity_month) pairs of the timeline."""
    src = load_sources(spark, folder)
    return activity.monthly_activity(activity.unified_activity(src.activity()))


def reference_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """The reference date T and the window starts derived from it."""
    src = load_sources(spark, folder)
    return activity.reference_date(activity.unified_activity(src.activity()))


def month_shift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct activity date moved back 3 and 6 months, with day overflow."""
    src = load_sources(spark, folder)
    return activity.shifted_dates(activity.unified_activity(src.activity()))


def daily_activity_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline rows and exact spend per customer, day and source."""
    src = load_sources(spark, folder)
    return activity.rollup_output(activity.daily_rollup(_frame(src)))


# --- features -----------------------------------------------------------------


def recency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Last activity date per customer id and days from it to T."""
    frame = _frame(load_sources(spark, folder))
    return features.recency(frame, activity.reference_date_value(frame))


def frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active months per customer id in the six-month window."""
    frame = _frame(load_sources(spark, folder))
    return features.frequency(frame, activity.reference_date_value(frame))


def monetary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month transaction spend per customer id."""
    frame = _frame(load_sources(spark, folder))
    return features.monetary(frame, activity.reference_date_value(frame))


def source_diversity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sources per customer id over all time."""
    return features.source_diversity(_frame(load_sources(spark, folder)))


def rfm_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency, spend and diversity for every hub customer."""
    src = load_sources(spark, folder)
    return features.rfm_features(lifecycle.hub_feature_table(src.crm_customers, _frame(src)))


def rfm_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quintile scores and their total for every hub customer."""
    src = load_sources(spark, folder)
    hub = lifecycle.hub_feature_table(src.crm_customers, _frame(src))
    s = value.rfm_scores(hub)
    return s.select(
        "customer_id",
        "recency_days",
        "frequency_months",
        F.col("monetary_6mo").cast("double").alias("monetary_6mo"),
        "source_diversity",
        "r_score",
        "f_score",
        "m_score",
        "rfm_total",
    )


def rfm_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM segment of every hub customer."""
    src = load_sources(spark, folder)
    seg = lifecycle.segmented(lifecycle.hub_feature_table(src.crm_customers, _frame(src)))
    return seg.select("customer_id", "r_score", "f_score", "m_score", "rfm_total", "rfm_segment")


def period_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in the last and prior three-month periods for every hub customer."""
    src = load_sources(spark, folder)
    return features.period_activity(lifecycle.hub_feature_table(src.crm_customers, _frame(src)))


def activity_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change between the two three-month periods for every hub customer."""
    src = load_sources(spark, folder)
    hub = lifecycle.hub_feature_table(src.crm_customers, _frame(src))
    return churn.with_activity_change(features.period_activity(hub))


# --- the three results ----------------------------------------------------------


def cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort retention grid, written as table cohort_retention_results."""
    src = load_sources(spark, folder)
    grid = lifecycle.cohort_retention(src.crm_customers, _frame(src))
    return retention.retention_order(_publish(spark, grid, RETENTION_TABLE))


def ltv_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores, segments and estimated LTV, written as table ltv_scores."""
    src = load_sources(spark, folder)
    ltv = lifecycle.ltv_scores(src.crm_customers, _frame(src))
    return value.ltv_order(_publish(spark, ltv, LTV_TABLE))


def churn_risk_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Churn-risk tiers, written as table churn_risk_scores."""
    src = load_sources(spark, folder)
    scores = lifecycle.churn_risk_scores(src.crm_customers, _frame(src))
    return churn.churn_order(_publish(spark, scores, CHURN_TABLE))


# --- cohorts --------------------------------------------------------------------


def cohort_assignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Signup-month cohort of every hub customer."""
    return retention.cohort_assignment(load_sources(spark, folder).crm_customers)


def cohort_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hub customers per signup-month cohort."""
    hub = load_sources(spark, folder).crm_customers
    return retention.cohort_sizes(retention.cohort_assignment(hub))


def cohort_spine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every cohort crossed with month offsets 0 to 12."""
    hub = load_sources(spark, folder).crm_customers
    spine = retention.cohort_spine(retention.cohort_sizes(retention.cohort_assignment(hub)))
    return spine.select("cohort_month", "month_offset")


def retained_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cohort customers active n months after signup, n = 0..12."""
    src = load_sources(spark, folder)
    cohorts = retention.cohort_assignment(src.crm_customers)
    return retention.retained_customers(cohorts, activity.monthly_activity(_frame(src)))


# --- checks -----------------------------------------------------------------------


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row in the six source tables."""
    return quality.duplicate_keys(load_sources(spark, folder).tables())


def null_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per required column of the six source tables."""
    return quality.null_violations(load_sources(spark, folder).tables())


def orphan_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows whose customer id is not in the hub."""
    src = load_sources(spark, folder)
    return quality.orphan_rows(src.activity(), src.crm_customers)


def domain_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside the documented lists and ranges, per column."""
    return quality.domain_violations(load_sources(spark, folder).tables())


def data_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key, null, orphan and domain problems per source table."""
    return quality.data_quality_report(load_sources(spark, folder).tables())


def quarantine_invalid_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split activity tables into valid and quarantined rows; write both; count per reason.

    Each table is written once to a fresh folder under the warehouse,
    partitioned by ``status`` (``valid`` or ``quarantined``); rows carry their
    ``table_name`` and quarantined ones their ``reason``.  Counts are observed on that same write, so they
    describe exactly the rows written.
    """
    src = load_sources(spark, folder)
    root = f"{warehouse_root(spark)}/quarantine/{new_run_id()}"
    counts = []
    for table, df in src.activity().items():
        rows = quality.classify_rows(table, quality.with_row_identity(df), src.crm_customers)
        reason = F.coalesce(F.col("reason"), F.lit("valid"))
        obs = Observation(f"quarantine_{table}")
        observed = rows.observe(
            obs, *[F.count_if(reason == r).alias(r) for r in quality.QUARANTINE_REASONS]
        )
        status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
        observed.withColumn("status", status).write.partitionBy("status").parquet(f"{root}/{table}")
        counts += [(table, r, int(n)) for r, n in obs.get.items() if n]
    return spark.createDataFrame(counts, "table_name string, reason string, n_rows bigint")


# --- reports ----------------------------------------------------------------------


def never_active_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hub customers with no activity under exactly their id."""
    src = load_sources(spark, folder)
    return reports.never_active_customers(src.crm_customers, _frame(src))


def pre_signup_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hub customers with activity before their signup date."""
    src = load_sources(spark, folder)
    return reports.pre_signup_activity(src.crm_customers, _frame(src))


def source_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, ids, orphan rows and date range per activity source."""
    src = load_sources(spark, folder)
    return reports.source_profile(src.crm_customers, _frame(src))


def monthly_active_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hub customers and their rows per calendar month."""
    src = load_sources(spark, folder)
    return reports.monthly_active_customers(src.crm_customers, _frame(src))


def monthly_source_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids per calendar month and source."""
    return reports.monthly_source_activity(_frame(load_sources(spark, folder)))


def source_combinations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hub customers per combination of sources used."""
    src = load_sources(spark, folder)
    return reports.source_combinations(src.crm_customers, _frame(src))


def tenure_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each signed-up customer's months from signup to T, flagged active or not."""
    src = load_sources(spark, folder)
    frame = _frame(src)
    return reports.tenure_panel(
        src.crm_customers, activity.monthly_activity(frame), activity.reference_date_value(frame)
    )


def activity_rate_by_tenure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers active at each month of tenure."""
    return reports.activity_rate_by_tenure(tenure_panel_job(spark, folder))


def _scored(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> tuple[Sources, DataFrame]:
    src = load_sources(spark, folder)
    return src, lifecycle.scored_customers(src.crm_customers, _frame(src), as_of)


def top_customers_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten highest estimated LTVs in each RFM segment."""
    src = load_sources(spark, folder)
    return reports.top_customers(lifecycle.ltv_scores(src.crm_customers, _frame(src)), k)


def segment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, LTV and spend per RFM segment."""
    src = load_sources(spark, folder)
    return reports.segment_summary(lifecycle.ltv_scores(src.crm_customers, _frame(src)))


def tier_summary_job(spark: SparkSession, folder: str, attribute: str = "segment") -> DataFrame:
    """Customers per churn tier split by one hub attribute."""
    src = load_sources(spark, folder)
    scores = lifecycle.churn_risk_scores(src.crm_customers, _frame(src))
    return reports.tier_summary(scores, src.crm_customers, attribute)


def customer_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per hub customer."""
    src, scored = _scored(spark, folder)
    return reports.customer_overview(src.crm_customers, scored)


def segment_tier_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per (RFM segment, churn tier)."""
    return reports.segment_tier_matrix(_scored(spark, folder)[1])


def ltv_at_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """LTV and spend held by each churn tier."""
    return reports.ltv_at_risk(_scored(spark, folder)[1])


def rfm_cell_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and spend per RFM score cell."""
    src = load_sources(spark, folder)
    return reports.rfm_cell_counts(lifecycle.ltv_scores(src.crm_customers, _frame(src)))


def ltv_by_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    """LTV and champions per signup-month cohort."""
    src = load_sources(spark, folder)
    return reports.ltv_by_cohort(src.crm_customers, lifecycle.ltv_scores(src.crm_customers, _frame(src)))


def churn_watchlist_job(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The most valuable CRITICAL and AT_RISK customers."""
    return reports.churn_watchlist(_scored(spark, folder)[1], k)


def cohort_retention_by_attribute_job(spark: SparkSession, folder: str, attribute: str = "segment") -> DataFrame:
    """The retention grid computed separately per value of one hub attribute."""
    src = load_sources(spark, folder)
    a = reports.check_attribute(attribute)
    hub = src.crm_customers.withColumn("attribute_value", F.col(a))
    grid = lifecycle.cohort_retention(hub, _frame(src), by=("attribute_value",))
    return retention.retention_order(grid, ("attribute_value",))


def average_retention_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-weighted retention per month offset over months the data can show."""
    src = load_sources(spark, folder)
    frame = _frame(src)
    grid = lifecycle.cohort_retention(src.crm_customers, frame)
    return reports.average_retention_curve(grid, activity.reference_date_value(frame))


# --- as of a past date --------------------------------------------------------------

#: Default past date of the as-of jobs.
DEFAULT_AS_OF = dt.date(2025, 6, 30)


def ltv_scores_as_of_job(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The LTV scoring as it stood on ``as_of``."""
    src = load_sources(spark, folder)
    return lifecycle.ltv_scores(src.crm_customers, _frame(src), as_of=as_of)


def churn_risk_as_of_job(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The churn tiers as they stood on ``as_of``."""
    src = load_sources(spark, folder)
    return lifecycle.churn_risk_scores(src.crm_customers, _frame(src), as_of=as_of)


def segment_migration_job(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers moving between RFM segments from ``as_of`` to T."""
    src = load_sources(spark, folder)
    frame = _frame(src)
    before = lifecycle.hub_feature_table(src.crm_customers, frame, as_of=as_of)
    after = lifecycle.hub_feature_table(src.crm_customers, frame)
    return reports.segment_migration(value.segments_at_both(before, after))


def churn_tier_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Churn tier of every signed-up customer at each month end."""
    src = load_sources(spark, folder)
    frame = _frame(src)
    first, last = activity.date_range_values(frame)
    return history.churn_tier_history(src.crm_customers, frame, first, last)


def tier_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers moving between churn tiers from one month end to the next."""
    return history.tier_transitions(churn_tier_history_job(spark, folder))


# --- approximate ----------------------------------------------------------------------


def approx_monthly_active_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customer ids per calendar month."""
    frame = _frame(load_sources(spark, folder)).withColumn("month", month_start("activity_date"))
    return approx.approx_distinct(frame, ["month"], "customer_id", "approx_customers")


def approx_rfm_cutoffs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quintile cut-offs of recency, frequency and six-month spend."""
    src = load_sources(spark, folder)
    feats = features.rfm_features(lifecycle.hub_feature_table(src.crm_customers, _frame(src)))
    return approx.quantile_cutoffs(feats, ["recency_days", "frequency_months", "monetary_6mo"])


def approx_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """The retention grid with retained customers as estimates for dashboards.

    A customer's months are already distinct when they meet the cohorts, so a
    plain count is exact and costs less than a sketch.
    """
    src = load_sources(spark, folder)
    cohorts = retention.cohort_assignment(src.crm_customers).where(F.col("cohort_month").isNotNull())
    pairs = activity.monthly_activity(_frame(src)).join(cohorts, "customer_id")
    pairs = pairs.withColumn("month_offset", month_diff("activity_month", "cohort_month")).where(
        F.col("month_offset").between(0, retention.MAX_OFFSET)
    )
    est = pairs.groupBy("cohort_month", "month_offset").agg(F.count("*").cast("double").alias("approx_retained"))
    sizes = retention.cohort_sizes(cohorts).where(F.col("cohort_size") >= retention.MIN_COHORT_SIZE)
    grid = retention.cohort_spine(sizes).join(est, ["cohort_month", "month_offset"], "left")
    k = F.coalesce(F.col("approx_retained"), F.lit(0.0))
    return grid.select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        k.alias("approx_retained"),
        (k * 100.0 / F.col("cohort_size")).alias("approx_retention_pct"),
    )


# --- loads and writes -----------------------------------------------------------------


def bulk_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven delivered tables into fresh typed tables; rows appended per table."""
    target = f"{warehouse_root(spark)}/loads/{new_run_id()}"
    return loading.bulk_load(spark, folder, target)


def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the seven source tables."""
    return loading.table_row_counts(load_tables(spark, folder, SCHEMAS))


def materialize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace table customer_activity_unified with the timeline; rows written."""
    src = load_sources(spark, folder)
    rows = writer.materialize(activity.unified_activity(src.activity()), TIMELINE_TABLE)
    return spark.createDataFrame([(TIMELINE_TABLE, rows)], loading.COUNT_SCHEMA)


def keyed_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the hub change feed to the hub, written to a new location and read back."""
    t = load_tables(spark, folder, ("crm_customers", "crm_customer_updates"))
    merged = upsert.keyed_upsert(t["crm_customers"], t["crm_customer_updates"])
    return _publish(spark, merged, MERGED_HUB_TABLE)


def hub_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every hub record with its validity interval, written as table crm_customer_history."""
    t = load_tables(spark, folder, ("crm_customers", "crm_customer_updates"))
    return _publish(spark, upsert.version_history(t["crm_customers"], t["crm_customer_updates"]), "crm_customer_history")


def activity_by_segment_held_job(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows per month and customer segment, with the segment that the hub held on the day of each row."""
    src = load_sources(spark, folder)
    days = activity.daily_rollup(_frame(src)).groupBy("customer_id", "activity_date").agg(F.sum("n_rows").alias("n_rows"))
    held = upsert.with_version_at(days, "activity_date", hub_history_job(spark, folder), ["segment"])
    return held.groupBy(month_start("activity_date").alias("month"), "segment").agg(F.sum("n_rows").alias("n_rows"))


# --- refresh runs -------------------------------------------------------------------------


def lifecycle_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh checkpointed run of the four refresh steps; its checkpoint rows."""
    return refresh.lifecycle_refresh(spark, load_sources(spark, folder), warehouse_root(spark))


def resume_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the newest stopped refresh (or run a fresh one); one row per step."""
    return refresh.resume_refresh(spark, load_sources(spark, folder), warehouse_root(spark))


def recovery_drill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Events of a refresh that fails in one step and is resumed in a new session."""
    return refresh.recovery_drill(spark, folder, run_folder(spark, "recovery-drill"))


# --- streaming ------------------------------------------------------------------------------


def incremental_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered activity files into the daily rollup and return the rollup."""
    base = run_folder(spark, "incremental_activity")
    incremental.incremental_activity(spark, incremental.delivered_inputs(folder), f"{base}/rollup", f"{base}/checkpoint")
    return activity.rollup_output(incremental.read_rollup(spark, f"{base}/rollup"))


def streaming_recency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered activity files into first/last activity per customer id."""
    base = run_folder(spark, "streaming_recency")
    incremental.streaming_recency(spark, incremental.delivered_inputs(folder), f"{base}/out", f"{base}/checkpoint")
    return incremental.read_recency(spark, f"{base}/out")


def streaming_monthly_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered activity files into the set of active customer months."""
    base = run_folder(spark, "streaming_monthly_activity")
    incremental.streaming_monthly_activity(spark, incremental.delivered_inputs(folder), f"{base}/out", f"{base}/checkpoint")
    return incremental.read_monthly(spark, f"{base}/out")


def event_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the product events into sessions that end after 30 minutes without one, written as table event_sessions."""
    base = run_folder(spark, "event_sessions")
    source = incremental.delivered_inputs(folder)["product_events"]
    incremental.streaming_sessions(spark, source, f"{base}/out", f"{base}/checkpoint")
    return _publish(spark, incremental.read_sessions(spark, f"{base}/out"), "event_sessions")


def silence_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the activity files and report silences of more than 45 and 90 days, written as table silence_alerts."""
    base = run_folder(spark, "silence_alerts")
    incremental.streaming_active_days(spark, incremental.delivered_inputs(folder), f"{base}/out", f"{base}/checkpoint")
    days = incremental.read_active_days(spark, f"{base}/out")
    return _publish(spark, sessions.silence_alerts(load_sources(spark, folder).crm_customers, days), "silence_alerts")


def incremental_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the activity files, republishing the three result tables after each batch."""
    base = run_folder(spark, "incremental_refresh")
    src = load_sources(spark, folder)
    counts = stream_refresh.incremental_refresh(
        spark, src.crm_customers, incremental.delivered_inputs(folder), f"{base}/rollup", f"{base}/checkpoint"
    )
    return spark.createDataFrame(list(counts.items()), loading.COUNT_SCHEMA)


def survival_ltv_horizon_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining-lifetime horizons per RFM segment fitted from activity, and the LTV they imply."""
    src = load_sources(spark, folder)
    frame = _frame(src)
    t = activity.reference_date_value(frame)
    past = lifecycle.hub_feature_table(src.crm_customers, frame, as_of=survival.past_date(t))
    past = lifecycle.segmented(past.where(F.col("recency_days").isNotNull()))
    current = lifecycle.segmented(lifecycle.hub_feature_table(src.crm_customers, frame))
    return survival.fitted_horizons(past, current, t)


def customer_survival_ltv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value per customer from a Cox model of who churned in the last twelve months.

    The fitted coefficients are written as table ``customer_survival_coefficients``.
    """
    src = load_sources(spark, folder)
    frame = _frame(src)
    t = activity.reference_date_value(frame)
    past = lifecycle.hub_feature_table(src.crm_customers, frame, as_of=survival.past_date(t))
    current = checkpointed(lifecycle.hub_feature_table(src.crm_customers, frame))
    model = hazards.fit_hazards(checkpointed(survival.lifetimes(past, current, t, survival.BEHAVIOUR)), survival.BEHAVIOUR)
    fitted = list(zip(model.features, model.coefficients))
    _publish(spark, spark.createDataFrame(fitted, "feature string, coefficient double"), "customer_survival_coefficients")
    horizon = spark.range(1).select(F.date_diff(t, survival.past_date(t))).first()[0] or 0
    return survival.customer_values(current, model, horizon)


def churn_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each churn tier who went silent in the 90 days after each month end."""
    src = load_sources(spark, folder)
    frame = _frame(src)
    first, last = activity.date_range_values(frame)
    tiers = history.churn_tier_history(src.crm_customers, frame, first, last)
    return history.churn_backtest(tiers, frame, last)


def churn_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of every active customer to fall silent within 90 days, at T and, with the outcome, 90 days earlier."""
    src = load_sources(spark, folder)
    frame = _frame(src)
    t = activity.reference_date_value(frame)
    dates = [F.date_sub(t, forecast.PERIOD_DAYS * back) for back in range(3)]
    hub = src.crm_customers.select("customer_id")
    rows = checkpointed(forecast.snapshots(frame.join(hub, "customer_id", "left_semi"), dates))
    now, past, before = (rows.where(F.col("as_of_date") == date) for date in dates)
    tested = forecast.churn_probability(before, past)
    ahead = forecast.churn_probability(past, now).withColumn("lost", F.lit(None).cast("boolean"))
    columns = ["as_of_date", "customer_id", "churn_probability", "lost"]
    return tested.select(columns).union(ahead.select(columns))


def _curated(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The updated hub and the cleaned timeline; rows of nobody are written apart, as they came."""
    src = load_sources(spark, folder)
    updates = load_tables(spark, folder, ("crm_customer_updates",))["crm_customer_updates"]
    hub = _publish(spark, upsert.keyed_upsert(src.crm_customers, updates), MERGED_HUB_TABLE)
    rows = curation.identified_rows(src.activity())
    merged = curation.merged_rows(curation.with_hub_id(rows, hub), counted=rows)
    for table, rows in src.activity().items():
        unmatched = curation.with_hub_id(rows, hub).where(F.col("hub_id").isNull()).select(rows.columns)
        _publish(spark, unmatched, f"unmatched_{table}")
    return hub, merged


def curated_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline with misspelt ids matched to the updated hub and repeated deliveries merged.

    Input rows that match no customer are also written, whole and as stored, to one
    table per source: ``unmatched_transactions`` and so on.
    """
    return _curated(spark, folder)[1]


def curated_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customer results over the updated hub and the cleaned timeline, each delivered row counted once.

    Writes tables ``crm_customers_merged``, ``curated_timeline``,
    ``curated_cohort_retention``, ``curated_ltv_scores`` and
    ``curated_churn_risk_scores``; returns value scores and churn tiers together.
    """
    hub, timeline = _curated(spark, folder)
    frame = curation.curated_frame(_publish(spark, timeline, "curated_timeline"))
    _publish(spark, lifecycle.cohort_retention(hub, frame), "curated_cohort_retention")
    scored = _publish(spark, lifecycle.scored_customers(hub, frame), "curated_customer_scores")
    value_scores = ["recency_days", "frequency_months", "monetary_6mo_inr", "source_diversity", "rfm_segment", "estimated_ltv_inr"]
    churn_scores = ["last_3mo_activity", "prior_3mo_activity", "activity_change_pct", "churn_risk_tier"]
    _publish(spark, scored.select("customer_id", *value_scores), "curated_ltv_scores")
    _publish(spark, scored.select("customer_id", "recency_days", *churn_scores), "curated_churn_risk_scores")
    return scored.select("customer_id", *value_scores, *churn_scores)


def cohort_revenue_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per kept signup cohort and month offset, relative to the signup month."""
    src = load_sources(spark, folder)
    grid = retention.cohort_revenue_retention(src.crm_customers, _frame(src))
    return retention.retention_order(grid)


def reactivated_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hub customers who returned after three or more inactive months."""
    src = load_sources(spark, folder)
    return reports.reactivated_customers(src.crm_customers, activity.monthly_activity(_frame(src)))


def cart_conversion_job(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Monthly share of cart additions that a purchase follows within ``days`` days."""
    t = load_tables(spark, folder, ("product_events", "transactions"))
    return purchases.cart_conversion(t["product_events"], t["transactions"], days)


def segment_revenue_at_purchase_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by the segment held at the time of purchase."""
    t = load_tables(spark, folder, ("crm_customers", "transactions", "crm_customer_updates"))
    return purchases.segment_revenue_at_purchase(t["crm_customers"], t["transactions"], t["crm_customer_updates"])


def purchase_attribution_job(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Monthly revenue credited to the kinds of contact in the ``days`` days before each purchase."""
    return journeys.purchase_attribution(_frame(load_sources(spark, folder)), days)


def signup_activation_job(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """New customers per signup month and channel who were active, filled a cart and bought within ``days`` days."""
    src = load_sources(spark, folder)
    return journeys.signup_activation(src.crm_customers, src.activity(), days)


def support_outcome_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who fell silent after a support contact, by its outcome and rating."""
    src = load_sources(spark, folder)
    timeline = activity.unified_activity(src.activity())
    return journeys.support_outcome_churn(src.crm_customers, src.activity()["support_interactions"], timeline)
