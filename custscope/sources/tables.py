"""Typed scans of the delivered tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside a folder.
Reading with the declared schema skips inference and binds columns by name;
Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from custscope.sources.schemas import SCHEMAS


def table_path(folder: str, table: str) -> str:
    """Location of a delivered table inside ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed scan of one delivered table at ``path``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def scan_customers(spark: SparkSession, path: str) -> DataFrame:
    """The customer hub, one row per customer."""
    return read_table(spark, path, "crm_customers")


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Purchases."""
    return read_table(spark, path, "transactions")


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """The product event stream."""
    return read_table(spark, path, "product_events")


def scan_web_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Finished web sessions, one row each."""
    return read_table(spark, path, "web_sessions")


def scan_social(spark: SparkSession, path: str) -> DataFrame:
    """Social engagement."""
    return read_table(spark, path, "social_engagement")


def scan_support(spark: SparkSession, path: str) -> DataFrame:
    """Support contacts."""
    return read_table(spark, path, "support_interactions")


def scan_customer_updates(spark: SparkSession, path: str) -> DataFrame:
    """The change feed of the hub."""
    return read_table(spark, path, "crm_customer_updates")


@dataclass(frozen=True)
class Sources:
    """The hub and the five activity sources as typed DataFrames."""

    crm_customers: DataFrame
    transactions: DataFrame
    product_events: DataFrame
    web_sessions: DataFrame
    social_engagement: DataFrame
    support_interactions: DataFrame
    #: Where the tables were read from, if from one folder.
    folder: str | None = None

    def activity(self) -> dict[str, DataFrame]:
        """The five activity tables by table name."""
        return {
            "transactions": self.transactions,
            "product_events": self.product_events,
            "web_sessions": self.web_sessions,
            "social_engagement": self.social_engagement,
            "support_interactions": self.support_interactions,
        }

    def tables(self) -> dict[str, DataFrame]:
        """All six tables by name, the hub first."""
        return {"crm_customers": self.crm_customers, **self.activity()}


def load_tables(spark: SparkSession, folder: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Typed scans of ``tables`` from ``folder``."""
    return {t: read_table(spark, table_path(folder, t), t) for t in tables}


def load_sources(spark: SparkSession, folder: str) -> Sources:
    """Typed scans of the hub and the five activity sources in ``folder``."""
    t = load_tables(
        spark,
        folder,
        (
            "crm_customers",
            "transactions",
            "product_events",
            "web_sessions",
            "social_engagement",
            "support_interactions",
        ),
    )
    return Sources(**t, folder=folder)


def sources_from(tables: Mapping[str, DataFrame]) -> Sources:
    """Build :class:`Sources` from DataFrames keyed by table name."""
    return Sources(**{k: tables[k] for k in Sources.__dataclass_fields__ if k in SCHEMAS})
