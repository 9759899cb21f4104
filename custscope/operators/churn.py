"""Rule-based churn-risk tiers from recency and the change between two periods.

The last period runs from T minus three months to T and the prior one from T
minus six months to T minus three months, both inclusive, so the shared day
counts twice.  Periods count timeline rows, and every source weighs the same.
The change is rounded to one decimal before the rules compare it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custscope.functions.rounding import round_ratio

CRITICAL, AT_RISK, MONITOR, HEALTHY = "CRITICAL", "AT_RISK", "MONITOR", "HEALTHY"
#: Tiers from most to least severe.
TIERS = (CRITICAL, AT_RISK, MONITOR, HEALTHY)

#: Recency thresholds in days and activity-drop thresholds in percent.
CRITICAL_DAYS, AT_RISK_DAYS, DROP_RECENCY_DAYS = 90, 45, 30
SEVERE_DROP_PCT, MILD_DROP_PCT = -35, -15


def activity_change_pct(last: Column, prior: Column) -> Column:
    """100 x (last - prior) / prior, exactly rounded to one decimal; null when prior is 0."""
    return round_ratio((last - prior) * 100, prior, places=1)


def churn_tier(recency_days: Column, change_pct: Column) -> Column:
    """First matching rule; a comparison with null never matches."""
    r, c = recency_days, change_pct
    return (
        F.when(r > CRITICAL_DAYS, CRITICAL)
        .when((c <= SEVERE_DROP_PCT) & (r > DROP_RECENCY_DAYS), CRITICAL)
        .when(c <= SEVERE_DROP_PCT, AT_RISK)
        .when(r > AT_RISK_DAYS, AT_RISK)
        .when(c <= MILD_DROP_PCT, MONITOR)
        .otherwise(HEALTHY)
    )


def tier_rank(tier: Column) -> Column:
    """Severity order of a tier, 1 for CRITICAL."""
    expr = None
    for i, t in enumerate(TIERS, start=1):
        expr = (F.when if expr is None else expr.when)(tier == t, F.lit(i))
    return expr


def with_activity_change(periods: DataFrame) -> DataFrame:
    """Add ``activity_change_pct`` to period counts."""
    return periods.withColumn(
        "activity_change_pct",
        activity_change_pct(F.col("last_3mo_activity"), F.col("prior_3mo_activity")),
    )


def churn_table(periods: DataFrame) -> DataFrame:
    """The published churn columns from hub features or period counts."""
    c = with_activity_change(periods)
    return c.select(
        "customer_id",
        "recency_days",
        "last_3mo_activity",
        "prior_3mo_activity",
        "activity_change_pct",
        churn_tier(F.col("recency_days"), F.col("activity_change_pct")).alias("churn_risk_tier"),
    )


def churn_order(df: DataFrame) -> DataFrame:
    """Sort by tier severity, then recency descending with nulls last, then customer id."""
    return df.orderBy(
        tier_rank(F.col("churn_risk_tier")).asc(),
        F.col("recency_days").desc_nulls_last(),
        F.col("customer_id").asc(),
    )
