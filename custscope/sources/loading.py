"""Load delivered files into typed tables and count what each received."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from custscope.sources.schemas import SCHEMAS
from custscope.sources.tables import read_table, table_path

COUNT_SCHEMA = StructType(
    [StructField("table_name", StringType(), False), StructField("row_count", LongType(), False)]
)


def bulk_load(spark: SparkSession, folder: str, target: str, tables: Iterable[str] = tuple(SCHEMAS)) -> DataFrame:
    """Append each delivered table, row for row, to a typed table of the same name under ``target``.

    Values are not changed, repaired or deduplicated.  Returns one row per
    table with the number of rows appended, counted on the write itself.
    """
    counts = []
    for name in tables:
        df = read_table(spark, table_path(folder, name), name)
        obs = Observation(f"load_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(f"{target.rstrip('/')}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def read_loaded(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table appended by :func:`bulk_load`, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{target.rstrip('/')}/{name}")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, all rows included: ``table_name, row_count``."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
