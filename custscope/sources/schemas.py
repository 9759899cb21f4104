"""Declared schemas of the delivered source tables.

Columns are bound by name, never by position.  The first column of each table
is its declared key.  Every column is required except
``support_interactions.csat_score``; the feeds do not enforce that, which is
what the checks in :mod:`custscope.operators.quality` report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRM_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("signup_date", DateType()),
    ("segment", StringType()),
    ("region", StringType()),
    ("acquisition_channel", StringType()),
)

TRANSACTIONS = _schema(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("transaction_date", DateType()),
    ("amount", DoubleType()),
    ("product_category", StringType()),
    ("channel", StringType()),
)

PRODUCT_EVENTS = _schema(
    ("event_id", StringType()),
    ("customer_id", StringType()),
    ("event_type", StringType()),
    ("event_timestamp", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
)

WEB_SESSIONS = _schema(
    ("session_id", StringType()),
    ("customer_id", StringType()),
    ("session_date", DateType()),
    ("duration_seconds", LongType()),
    ("pages_viewed", LongType()),
    ("device", StringType()),
)

SOCIAL_ENGAGEMENT = _schema(
    ("engagement_id", StringType()),
    ("customer_id", StringType()),
    ("engagement_date", DateType()),
    ("platform", StringType()),
    ("engagement_type", StringType()),
)

SUPPORT_INTERACTIONS = _schema(
    ("interaction_id", StringType()),
    ("customer_id", StringType()),
    ("interaction_date", DateType()),
    ("channel", StringType()),
    ("resolved", LongType()),
    ("csat_score", LongType()),
)

CRM_CUSTOMER_UPDATES = _schema(
    ("customer_id", StringType()),
    ("signup_date", DateType()),
    ("segment", StringType()),
    ("region", StringType()),
    ("acquisition_channel", StringType()),
    ("updated_at", TimestampNTZType()),
)

#: Every delivered table and its declared schema, in load order.
SCHEMAS: dict[str, StructType] = {
    "crm_customers": CRM_CUSTOMERS,
    "transactions": TRANSACTIONS,
    "product_events": PRODUCT_EVENTS,
    "web_sessions": WEB_SESSIONS,
    "social_engagement": SOCIAL_ENGAGEMENT,
    "support_interactions": SUPPORT_INTERACTIONS,
    "crm_customer_updates": CRM_CUSTOMER_UPDATES,
}

#: The six tables with a declared key (the change feed has none).
KEYED_TABLES = (
    "crm_customers",
    "transactions",
    "product_events",
    "web_sessions",
    "social_engagement",
    "support_interactions",
)

#: Activity sources: timeline tag, table and the column that dates a row.
ACTIVITY_SOURCES: tuple[tuple[str, str, str], ...] = (
    ("transaction", "transactions", "transaction_date"),
    ("event", "product_events", "event_timestamp"),
    ("web_session", "web_sessions", "session_date"),
    ("social", "social_engagement", "engagement_date"),
    ("support", "support_interactions", "interaction_date"),
)

#: Columns that may hold nulls by declaration.
OPTIONAL_COLUMNS = {("support_interactions", "csat_score")}


def key_column(table: str) -> str:
    """The declared key of a table: its first column."""
    return SCHEMAS[table].fieldNames()[0]


def required_columns(table: str) -> list[str]:
    """Columns of ``table`` declared NOT NULL."""
    return [c for c in SCHEMAS[table].fieldNames() if (table, c) not in OPTIONAL_COLUMNS]
