"""Reports over the timeline, the hub and the scored customers.

Row-level activity is always pre-aggregated (per customer and day, month or
source) before it meets the hub, so a customer holding a large share of all
rows reaches each join as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custscope.functions.dates import month_diff, month_start
from custscope.functions.rounding import round_ratio
from custscope.operators import churn, value
from custscope.operators.activity import SOURCE_TAGS, daily_rows
from custscope.operators.features import source_bit
from custscope.operators.retention import cohort_assignment

#: Hub attributes a report may be split by.
HUB_ATTRIBUTES = ("segment", "region", "acquisition_channel")


def _total(amount: str) -> Column:
    """Sum of an amount as a decimal, so that the order of rows cannot change the last digits."""
    return F.sum(F.col(amount).cast("decimal(38,6)")).cast("double")


def check_attribute(attribute: str) -> str:
    if attribute not in HUB_ATTRIBUTES:
        raise ValueError(f"attribute must be one of {HUB_ATTRIBUTES}, not {attribute!r}")
    return attribute


def _hub_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id")


def never_active_customers(customers: DataFrame, frame: DataFrame) -> DataFrame:
    """Hub customers with no timeline row under exactly their id."""
    active = frame.select("customer_id").distinct()
    return customers.join(active, "customer_id", "left_anti").select("customer_id", "signup_date", "segment")


def pre_signup_activity(customers: DataFrame, frame: DataFrame) -> DataFrame:
    """Hub customers with timeline rows dated before their recorded signup date."""
    daily = daily_rows(frame)
    hub = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    per = daily.join(hub, "customer_id").groupBy("customer_id", "signup_date").agg(
        F.min("activity_date").alias("first_activity_date"),
        F.sum(F.when(F.col("activity_date") < F.col("signup_date"), F.col("n")).otherwise(0))
        .cast("long")
        .alias("rows_before_signup"),
    )
    return per.where(F.col("rows_before_signup") > 0)


def source_profile(customers: DataFrame, frame: DataFrame) -> DataFrame:
    """Rows, distinct ids, orphan rows and date range per timeline source."""
    per = frame.groupBy("source", "customer_id").agg(
        F.sum("n_rows").alias("n"), F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi")
    )
    marked = per.join(
        customers.select("customer_id", F.lit(True).alias("_in_hub")), "customer_id", "left"
    )
    return marked.groupBy("source").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("customer_id").cast("long").alias("customers"),
        F.sum(F.when(F.col("_in_hub").isNull(), F.col("n")).otherwise(0)).cast("long").alias("orphan_rows"),
        F.min("lo").alias("first_date"),
        F.max("hi").alias("last_date"),
    )


def monthly_active_customers(customers: DataFrame, frame: DataFrame) -> DataFrame:
    """Distinct hub customers and their rows per calendar month."""
    pairs = frame.groupBy("customer_id", month_start("activity_date").alias("month")).agg(
        F.sum("n_rows").alias("n")
    )
    return (
        pairs.join(_hub_ids(customers), "customer_id")
        .groupBy("month")
        .agg(F.count("*").cast("long").alias("active_customers"), F.sum("n").cast("long").alias("activity_rows"))
    )


def monthly_source_activity(frame: DataFrame) -> DataFrame:
    """Rows and distinct non-null ids per calendar month and source."""
    per = frame.groupBy(month_start("activity_date").alias("month"), "source", "customer_id").agg(
        F.sum("n_rows").alias("n")
    )
    return per.groupBy("month", "source").agg(
        F.sum("n").cast("long").alias("rows"), F.count("customer_id").cast("long").alias("customers")
    )


def source_combinations(customers: DataFrame, frame: DataFrame) -> DataFrame:
    """Hub customers per set of sources used, written as sorted tags joined by '+'."""
    sets = frame.groupBy("customer_id").agg(F.bit_or(source_bit(F.col("source"))).alias("_bits"))
    hub = sets.join(_hub_ids(customers), "customer_id")
    # Tags whose bit is set, in alphabetical order.
    tags = [
        F.when(F.col("_bits").bitwiseAND(F.lit(1 << SOURCE_TAGS.index(t))) != 0, F.lit(t))
        for t in sorted(SOURCE_TAGS)
    ]
    return hub.groupBy(
        F.concat_ws("+", *tags).alias("sources"), F.bit_count("_bits").cast("long").alias("n_sources")
    ).agg(F.count("*").cast("long").alias("customers"))


def tenure_panel(customers: DataFrame, monthly: DataFrame, ref_date: Column) -> DataFrame:
    """One row per hub customer and month from its signup month to the month of T.

    ``is_active`` tells whether the customer has any timeline row that month.
    """
    ref_month = F.trunc(ref_date, "month")
    signed = customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", month_start("signup_date").alias("start")
    )
    signed = signed.where(F.col("start") <= ref_month)
    months = F.explode(F.sequence(F.col("start"), ref_month, F.expr("INTERVAL 1 MONTH")))
    panel = signed.select("customer_id", "start", months.alias("month"))
    active = monthly.select("customer_id", F.col("activity_month").alias("month"), F.lit(True).alias("_active"))
    j = panel.join(active, ["customer_id", "month"], "left")
    return j.select(
        "customer_id",
        "month",
        month_diff("month", "start").alias("tenure"),
        F.coalesce(F.col("_active"), F.lit(False)).alias("is_active"),
    )


def activity_rate_by_tenure(panel: DataFrame) -> DataFrame:
    """Share of panel customers active at each month of tenure."""
    g = panel.groupBy("tenure").agg(
        F.count("*").cast("long").alias("customers"), F.count_if("is_active").cast("long").alias("active_customers")
    )
    return g.withColumn("active_pct", round_ratio(F.col("active_customers") * 100, F.col("customers"), 1))


def top_customers(ltv: DataFrame, k: int = 10, per: str | None = "rfm_segment") -> DataFrame:
    """The ``k`` highest estimated LTVs per value of ``per`` (or overall when None), ranked 1..k.

    Ties are broken by customer id.  Per group, Spark keeps only the top rows
    of each map task before the shuffle; overall, it takes an ordered top-k.
    """
    order = [F.col("estimated_ltv_inr").desc(), F.col("customer_id").asc()]
    cols = ["rank", "customer_id", "estimated_ltv_inr", "monetary_6mo_inr"]
    if per is None:
        top = ltv.orderBy(*order).limit(k)
        # At most k rows remain, so one ordered window over them is cheap.
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long")).select(*cols)
    w = Window.partitionBy(per).orderBy(*order)
    ranked = ltv.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return ranked.select(per, *cols)


def segment_summary(ltv: DataFrame) -> DataFrame:
    """Customers, total and top LTV and six-month spend per segment."""
    return ltv.groupBy("rfm_segment").agg(
        F.count("*").cast("long").alias("customers"),
        _total("estimated_ltv_inr").alias("total_ltv"),
        F.max("estimated_ltv_inr").alias("max_ltv"),
        _total("monetary_6mo_inr").alias("total_monetary_6mo"),
    )


def tier_summary(churn_scores: DataFrame, customers: DataFrame, attribute: str | None = "segment") -> DataFrame:
    """Customers per churn tier and value of one hub attribute, with the tier's total.

    With ``attribute=None`` the tiers are not split and ``attribute_value`` is null.
    """
    value_col = F.col(check_attribute(attribute)) if attribute else F.lit(None).cast("string")
    j = churn_scores.select("customer_id", "churn_risk_tier").join(
        customers.select("customer_id", value_col.alias("attribute_value")), "customer_id"
    )
    g = j.groupBy("churn_risk_tier", "attribute_value").agg(F.count("*").cast("long").alias("customers"))
    return g.withColumn(
        "tier_customers", F.sum("customers").over(Window.partitionBy("churn_risk_tier")).cast("long")
    )


def customer_overview(customers: DataFrame, scored: DataFrame) -> DataFrame:
    """One wide row per hub customer: attributes, cohort, value scores and churn risk."""
    cohorts = cohort_assignment(customers, by=("signup_date", "segment", "region", "acquisition_channel"))
    return cohorts.join(scored, "customer_id").select(
        "customer_id",
        "signup_date",
        "segment",
        "region",
        "acquisition_channel",
        "cohort_month",
        "recency_days",
        "frequency_months",
        "monetary_6mo_inr",
        "source_diversity",
        "rfm_segment",
        "estimated_ltv_inr",
        "last_3mo_activity",
        "prior_3mo_activity",
        "activity_change_pct",
        "churn_risk_tier",
    )


def segment_tier_matrix(scored: DataFrame) -> DataFrame:
    """Customers per (RFM segment, churn tier) pair."""
    return scored.groupBy("rfm_segment", "churn_risk_tier").agg(F.count("*").cast("long").alias("customers"))


def ltv_at_risk(scored: DataFrame) -> DataFrame:
    """LTV, recent spend and champions held by each churn tier."""
    return scored.groupBy("churn_risk_tier").agg(
        F.count("*").cast("long").alias("customers"),
        _total("estimated_ltv_inr").alias("total_estimated_ltv"),
        _total("monetary_6mo_inr").alias("total_monetary_6mo"),
        F.count_if(F.col("rfm_segment") == value.CHAMPION).cast("long").alias("champions"),
    )


def rfm_cell_counts(ltv: DataFrame) -> DataFrame:
    """Customers and spend per (R, F, M) score cell, with the cell's segment."""
    return ltv.groupBy("r_score", "f_score", "m_score").agg(
        F.count("*").cast("long").alias("customers"),
        _total("monetary_6mo_inr").alias("total_monetary_6mo"),
        F.first("rfm_segment").alias("rfm_segment"),
    )


def ltv_by_cohort(customers: DataFrame, ltv: DataFrame) -> DataFrame:
    """LTV and champions per signup-month cohort (customers without signup left out)."""
    cohorts = cohort_assignment(customers).where(F.col("cohort_month").isNotNull())
    g = cohorts.join(ltv, "customer_id").groupBy("cohort_month").agg(
        F.count("*").cast("long").alias("customers"),
        _total("estimated_ltv_inr").alias("total_estimated_ltv"),
        F.count_if(F.col("rfm_segment") == value.CHAMPION).cast("long").alias("champions"),
    )
    # LTVs are whole numbers, so the average is an exact ratio of integers.
    avg = round_ratio(F.col("total_estimated_ltv").cast("long"), F.col("customers"), 2)
    return g.select("cohort_month", "customers", "total_estimated_ltv", avg.alias("avg_estimated_ltv"), "champions")


def average_retention_curve(grid: DataFrame, ref_date: Column) -> DataFrame:
    """Customer-weighted retention per offset over grid months the data can already show."""
    shown = grid.where(F.add_months(F.col("cohort_month"), F.col("month_offset").cast("int")) <= F.trunc(ref_date, "month"))
    g = shown.groupBy("month_offset").agg(
        F.count("*").cast("long").alias("cohorts"),
        F.sum("cohort_size").cast("long").alias("customers"),
        F.sum("retained_customers").cast("long").alias("retained_customers"),
    )
    return g.withColumn("retention_pct", round_ratio(F.col("retained_customers") * 100, F.col("customers"), 1))


def churn_watchlist(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most valuable customers in the CRITICAL and AT_RISK tiers, ranked."""
    risky = scored.where(F.col("churn_risk_tier").isin(churn.CRITICAL, churn.AT_RISK))
    order = [F.col("estimated_ltv_inr").desc(), F.col("customer_id").asc()]
    top = risky.orderBy(*order).limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select(
        "rank", "customer_id", "churn_risk_tier", "rfm_segment", "estimated_ltv_inr", "recency_days"
    )


def segment_migration(segments: DataFrame) -> DataFrame:
    """Customers per (segment at an earlier date, segment now) pair."""
    return segments.groupBy("from_segment", "to_segment").agg(F.count("*").cast("long").alias("customers"))


#: Months without activity that make the next active month a reactivation.
LAPSE_MONTHS = 3


def reactivated_customers(customers: DataFrame, monthly: DataFrame, lapse_months: int = LAPSE_MONTHS) -> DataFrame:
    """Hub customers who came back after ``lapse_months`` or more calendar months without activity.

    For each hub customer (id matched exactly) the active months are taken in
    order; the gap before an active month is the number of inactive months
    since the previous one.  One row per customer with at least one gap of
    ``lapse_months`` or more: ``reactivations`` (such gaps), ``longest_gap_months``
    and ``last_return_month`` (the latest month ending such a gap).  Rows per
    customer are bounded by the number of months.
    """
    active = monthly.join(_hub_ids(customers), "customer_id").select("customer_id", "activity_month")
    prev = F.lag("activity_month").over(Window.partitionBy("customer_id").orderBy("activity_month"))
    gaps = active.select(
        "customer_id", "activity_month", (month_diff("activity_month", prev) - 1).alias("gap")
    ).where(F.col("gap") >= lapse_months)
    return gaps.groupBy("customer_id").agg(
        F.count("*").cast("long").alias("reactivations"),
        F.max("gap").cast("long").alias("longest_gap_months"),
        F.max("activity_month").alias("last_return_month"),
    )
