"""A hand-built set of ten hub customers that reaches every segment and every churn rule.

The ids, dates and amounts are made up for the tests.  Expected results were
worked out by hand from the rules: T is 2025-12-31, so the six-month window
starts 2025-07-01 and the three-month window 2025-10-01 (day overflow).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from custscope.sources.schemas import SCHEMAS
from custscope.sources.tables import Sources

D = dt.date

HUB = [(f"c0{i}", D(2024, 11, 15)) for i in range(1, 7)] + [
    ("c07", D(2025, 6, 1)),
    ("c08", D(2025, 6, 1)),
    ("c09", D(2025, 6, 1)),
    ("c10", D(2025, 6, 1)),
]

TRANSACTIONS = [
    ("c01", D(2024, 11, 3), 100.0),
    ("c01", D(2025, 6, 30), 999.0),
    ("c01", D(2025, 7, 1), 600.0),
    ("c01", D(2025, 10, 1), 1200.0),
    ("c02", D(2025, 12, 26), 300.50),
    ("c04", D(2025, 8, 20), 150.0),
    ("c07", D(2025, 7, 20), 450.0),
    ("c08", D(2025, 10, 2), 75.0),
    ("c10", D(2025, 6, 15), 500.0),
]
EVENTS = [
    ("c01", D(2025, 12, 31)),
    ("c02", D(2024, 11, 25)),
    ("c02", D(2024, 12, 5)),
    ("c02", D(2025, 7, 10)),
    ("c02", D(2025, 7, 10)),
    ("c02", D(2025, 9, 30)),
    ("c02", D(2025, 10, 10)),
    ("c03", D(2024, 10, 31)),
    ("c03", D(2025, 7, 15)),
    ("c03", D(2025, 8, 15)),
    ("c04", D(2025, 9, 20)),
    ("c04", D(2025, 11, 30)),
    ("c07", D(2025, 8, 20)),
    ("c99", D(2025, 9, 1)),
]
SESSIONS = [
    ("c01", D(2025, 11, 15)),
    ("c02", D(2025, 8, 10)),
    ("c02", D(2025, 11, 10)),
    ("c03", D(2025, 12, 1)),
    ("c05", D(2025, 11, 15)),
]
SOCIAL = [("c01", D(2025, 12, 10)), ("c04", D(2024, 12, 20)), ("c09", D(2025, 11, 16))]
SUPPORT = [("c01", D(2025, 8, 5)), ("c07", D(2025, 9, 30))]

# customer: recency, frequency, monetary, diversity, R, F, M, total, segment, LTV
EXPECTED_LTV = {
    "c01": (0, 5, 1800.0, 5, 5, 5, 5, 15, "Champion", 7200.0),
    "c02": (5, 6, 300.5, 3, 4, 5, 4, 13, "Champion", 1202.0),
    "c03": (30, 3, 0.0, 2, 4, 3, 1, 8, "Loyal", 0.0),
    "c04": (31, 3, 150.0, 3, 3, 4, 4, 11, "Loyal", 300.0),
    "c05": (46, 1, 0.0, 1, 2, 2, 1, 5, "Lost", 0.0),
    "c06": (None, 0, 0.0, 0, 5, 1, 2, 8, "Developing", 0.0),
    "c07": (92, 3, 450.0, 3, 1, 4, 5, 10, "At Risk (was active)", 300.0),
    "c08": (90, 1, 75.0, 1, 2, 2, 3, 7, "Lost", 13.0),
    "c09": (45, 1, 0.0, 1, 3, 3, 2, 8, "Loyal", 0.0),
    "c10": (199, 0, 0.0, 1, 1, 1, 3, 5, "Lost", 0.0),
}

# customer: recency, last, prior, change, tier
EXPECTED_CHURN = {
    "c01": (0, 4, 3, 33.3, "HEALTHY"),
    "c02": (5, 3, 4, -25.0, "MONITOR"),
    "c03": (30, 1, 2, -50.0, "AT_RISK"),
    "c04": (31, 1, 2, -50.0, "CRITICAL"),
    "c05": (46, 1, 0, None, "AT_RISK"),
    "c06": (None, 0, 0, None, "HEALTHY"),
    "c07": (92, 0, 3, -100.0, "CRITICAL"),
    "c08": (90, 1, 0, None, "AT_RISK"),
    "c09": (45, 1, 0, None, "HEALTHY"),
    "c10": (199, 0, 0, None, "CRITICAL"),
}

# Cohort 2024-11-01 (size 6), offsets 0..12: retained, pct, change
EXPECTED_GRID = list(
    zip(
        range(13),
        [2, 2, 0, 0, 0, 0, 0, 1, 3, 4, 2, 2, 4],
        [33.3, 33.3, 0.0, 0.0, 0.0, 0.0, 0.0, 16.7, 50.0, 66.7, 33.3, 33.3, 66.7],
        [None, 0.0, -33.3, 0.0, 0.0, 0.0, 0.0, 16.7, 33.3, 16.7, -33.4, 0.0, 33.4],
    )
)


def golden_tables(spark: SparkSession, extra_events: list[tuple[str, dt.date]] = ()) -> dict[str, DataFrame]:
    """The golden case as typed DataFrames keyed by table name."""
    hub = [(c, d, "individual", "North", "organic") for c, d in HUB]
    tx = [(f"t{i:03d}", c, d, a, "home", "web") for i, (c, d, a) in enumerate(TRANSACTIONS)]
    ev = [
        (f"e{i:03d}", c, "login", dt.datetime.combine(d, dt.time(23)), dt.datetime.combine(d, dt.time(23, 5)))
        for i, (c, d) in enumerate(list(EVENTS) + list(extra_events))
    ]
    ws = [(f"w{i:03d}", c, d, 60, 3, "mobile") for i, (c, d) in enumerate(SESSIONS)]
    so = [(f"s{i:03d}", c, d, "instagram", "like") for i, (c, d) in enumerate(SOCIAL)]
    su = [(f"h{i:03d}", c, d, "email", 1, 5) for i, (c, d) in enumerate(SUPPORT)]
    rows = {
        "crm_customers": hub,
        "transactions": tx,
        "product_events": ev,
        "web_sessions": ws,
        "social_engagement": so,
        "support_interactions": su,
    }
    return {t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()}


def golden_sources(spark: SparkSession, extra_events: list[tuple[str, dt.date]] = ()) -> Sources:
    return Sources(**golden_tables(spark, extra_events))


def write_golden(spark: SparkSession, folder: str) -> None:
    """Write the golden case as delivered Parquet files in ``folder``."""
    for name, df in golden_tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
