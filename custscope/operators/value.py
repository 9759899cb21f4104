"""RFM scores, segments and the heuristic lifetime value.

Scores are quintiles over all hub customers: the tile of recency (nulls first,
then inverted, so never-active customers score high), of six-month frequency
and of six-month spend.  Ties are broken by ``customer_id`` so results are
reproducible.  The segment is the first matching rule of
:data:`SEGMENT_RULES`; the lifetime value is the six-month spend divided by 6
times the segment's horizon in months, rounded exactly to whole units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custscope.functions.rounding import cents, round_ratio
from custscope.operators import ranking

#: Number of score tiles.
TILES = 5

#: Segment labels and their assumed remaining lifetime in months.
CHAMPION, LOYAL, AT_RISK, LOST, DEVELOPING = (
    "Champion",
    "Loyal",
    "At Risk (was active)",
    "Lost",
    "Developing",
)
HORIZON_MONTHS = {CHAMPION: 24, LOYAL: 12, AT_RISK: 4, LOST: 1, DEVELOPING: 6}
SEGMENTS = (CHAMPION, LOYAL, AT_RISK, LOST, DEVELOPING)


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """First matching rule: Champion, Loyal, At Risk (was active), Lost, else Developing."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), CHAMPION)
        .when((r >= 3) & (f >= 3), LOYAL)
        .when((r <= 2) & (f >= 3), AT_RISK)
        .when((r <= 2) & (f <= 2), LOST)
        .otherwise(DEVELOPING)
    )


def horizon(segment: Column, horizons: dict[str, int] | None = None) -> Column:
    """Remaining-lifetime horizon in months of a segment label."""
    h = horizons or HORIZON_MONTHS
    expr = None
    for label, months in h.items():
        expr = (F.when if expr is None else expr.when)(segment == label, F.lit(months))
    return expr.cast("long")


def rfm_scores(features: DataFrame, distributed: bool = True) -> DataFrame:
    """Add ``r_score, f_score, m_score`` and ``rfm_total`` to hub features.

    ``features`` has one row per hub customer with ``recency_days``,
    ``frequency_months`` and ``monetary_6mo``.  ``distributed=False`` uses
    Spark's ``ntile`` window on one partition instead (same result).
    """
    specs = [("recency_days", "_r_tile", True), ("frequency_months", "f_score", True), ("monetary_6mo", "m_score", True)]
    if distributed:
        s = ranking.ntile_columns(features, specs, tiles=TILES)
    else:
        s = features
        for value_col, out_col, nulls_first in specs:
            s = ranking.window_ntile(s, value_col, out_col, tiles=TILES, nulls_first=nulls_first)
    s = s.withColumn("r_score", (F.lit(TILES + 1) - F.col("_r_tile")).cast("long")).drop("_r_tile")
    return s.withColumn("rfm_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("long"))


def with_segment(scores: DataFrame) -> DataFrame:
    """Add ``rfm_segment`` from the three scores."""
    return scores.withColumn("rfm_segment", rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def segments_at_both(before: DataFrame, after: DataFrame) -> DataFrame:
    """``customer_id, from_segment, to_segment`` from hub features at two dates.

    The six values of a customer are ranked together, in one pass.
    """
    metrics = ("recency_days", "frequency_months", "monetary_6mo")
    dates = (("from", before), ("to", after))
    values = [df.select("customer_id", *[F.col(m).alias(f"{d}_{m}") for m in metrics]) for d, df in dates]
    specs = [(f"{d}_{m}", f"{d}_{m}_tile", True) for d, _ in dates for m in metrics]
    ranked = ranking.ntile_columns(values[0].join(values[1], "customer_id"), specs, tiles=TILES)
    segments = []
    for d, _ in dates:
        r, f, m = (F.col(f"{d}_{name}_tile") for name in metrics)
        segments.append(rfm_segment(F.lit(TILES + 1) - r, f, m).alias(f"{d}_segment"))
    return ranked.select("customer_id", *segments)


def estimated_ltv(monetary_6mo: Column, segment: Column, horizons: dict[str, int] | None = None) -> Column:
    """Six-month spend / 6 x horizon, rounded half away from zero to a whole number.

    Computed exactly in cents: round(cents x horizon / 600).
    """
    return round_ratio(cents(monetary_6mo) * horizon(segment, horizons), F.lit(600), places=0)


def ltv_table(segmented: DataFrame, horizons: dict[str, int] | None = None) -> DataFrame:
    """The published LTV columns from segmented hub features."""
    return segmented.select(
        "customer_id",
        "recency_days",
        "frequency_months",
        F.col("monetary_6mo").cast("double").alias("monetary_6mo_inr"),
        "source_diversity",
        "r_score",
        "f_score",
        "m_score",
        "rfm_total",
        "rfm_segment",
        estimated_ltv(F.col("monetary_6mo"), F.col("rfm_segment"), horizons).alias("estimated_ltv_inr"),
    )


def ltv_order(df: DataFrame) -> DataFrame:
    """Sort by estimated LTV descending, then customer id."""
    return df.orderBy(F.col("estimated_ltv_inr").desc(), F.col("customer_id").asc())
