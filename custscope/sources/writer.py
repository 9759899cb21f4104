"""Replace result tables without readers ever seeing them missing or partial.

Every version of a table is a table of its own in the session's catalog, and the
table's name is a view of the newest version.  The view is switched only once the
new version is complete, so readers of the name see the earlier contents until
then, and a query that has begun goes on reading them.  No write ever overwrites
what it reads.  Row counts come from an ``Observation`` on the write itself, so
counting needs no second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custscope.sources.storage import new_run_id


def publish(df: DataFrame, name: str) -> tuple[str, int]:
    """Replace table ``name`` with ``df``; return the new version's own name and its row count."""
    version = f"{name}_{new_run_id().replace('-', '_').lower()}"
    obs = Observation(f"rows_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("parquet").saveAsTable(version)
    name_in_catalog(df.sparkSession, name, f"SELECT * FROM `{version}`")
    return version, int(obs.get["rows"])


def materialize(df: DataFrame, name: str) -> int:
    """Replace table ``name`` with ``df``; return the number of rows written."""
    return publish(df, name)[1]


def name_in_catalog(spark: SparkSession, name: str, query: str) -> None:
    """Let every session that shares the catalog read ``query`` as ``name``."""
    spark.catalog.dropTempView(name)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {query}")
