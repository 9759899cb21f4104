"""Helpers for comparing Spark results with DuckDB statements and with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custscope.sources.storage import checkpointed

TABLES = (
    "crm_customers",
    "transactions",
    "product_events",
    "web_sessions",
    "social_engagement",
    "support_interactions",
    "crm_customer_updates",
)


def duckdb_over(folder: Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each delivered table registered as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = folder / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a distinct number per row as ``_row``, fixed by a checkpoint."""
    return checkpointed(df.withColumn("_row", F.monotonically_increasing_id()))


def _norm(v: object) -> object:
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date().isoformat()
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as comparable tuples: nulls unified, dates as ISO text, numbers as rounded floats."""
    out = [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_bag(spark_df: DataFrame, expected: pd.DataFrame) -> None:
    """Same columns in the same order and the same rows as a multiset."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"first differences: {diff[:3]}"
