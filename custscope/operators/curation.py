"""A cleaned timeline: misspelt customer ids matched to the hub, repeated deliveries merged.

Feeds write some ids in capitals, with blanks around them, or as a full
identifier where the hub keeps its first group; and they deliver some rows more
than once.  Left as they are, such rows count for nobody or count twice.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custscope.functions.rounding import MONEY, to_cents
from custscope.operators.quality import orphan_ids
from custscope.sources.schemas import ACTIVITY_SOURCES, key_column
from custscope.sources.storage import dealt

FULL_IDENTIFIER = "^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"


def plain_id(customer_id: Column) -> Column:
    """An id without outer spaces, A-Z in lower case, a full identifier cut to its first group."""
    plain = F.translate(F.trim(customer_id), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain.rlike(FULL_IDENTIFIER), F.substring(plain, 1, 8)).otherwise(plain)


def identified_rows(activity: Mapping[str, DataFrame]) -> DataFrame:
    """Every activity row as ``source, row_id, customer_id, activity_date, amount``, ids as stored."""
    parts = [
        activity[table].select(
            F.lit(tag).alias("source"),
            F.col(key_column(table)).cast("string").alias("row_id"),
            "customer_id",
            F.to_date(date).alias("activity_date"),
            (to_cents(F.col("amount")) if tag == "transaction" else F.lit(None).cast(MONEY)).alias("amount"),
        )
        for tag, table, date in ACTIVITY_SOURCES
    ]
    return reduce(DataFrame.unionByName, parts)


def with_hub_id(rows: DataFrame, hub: DataFrame) -> DataFrame:
    """Add ``hub_id``: the hub customer with exactly the row's id, else the only one with a like id, else null.

    Only ids that the hub lacks are looked up, each once, so that the rows of
    regular customers meet no more than this list of odd spellings.
    """
    candidates = (
        hub.groupBy(plain_id(F.col("customer_id")).alias("_plain"))
        .agg(F.count("*").alias("_n"), F.min("customer_id").alias("_hub_id"))
        .where(F.col("_n") == 1)
    )
    unknown = orphan_ids(rows, hub).withColumn("_plain", plain_id(F.col("customer_id")))
    spellings = unknown.join(candidates, "_plain", "left").select("customer_id", "_hub_id", F.lit(True).alias("_odd"))
    hub_id = F.when(F.col("_odd"), F.col("_hub_id")).otherwise(F.col("customer_id"))
    return rows.join(spellings, "customer_id", "left").withColumn("hub_id", hub_id).drop("_hub_id", "_odd")


def merged_rows(matched: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """One row per distinct delivered row of :func:`with_hub_id`, with the number of rows merged into it.

    ``counted`` has as many rows as ``matched``, such as those that ids were matched for.
    """
    keys = ["source", "row_id", F.col("hub_id").alias("customer_id"), "activity_date", "amount"]
    merged = dealt(matched.select(*keys), "source", "row_id", counted=counted).groupBy("source", "row_id", "customer_id", "activity_date", "amount")
    return merged.agg(F.count("*").alias("n_rows")).withColumn("amount", F.col("amount").cast("double"))


def curated_frame(timeline: DataFrame) -> DataFrame:
    """The cleaned timeline as an activity frame in which every row counts once, however often it was delivered."""
    return timeline.select(
        "customer_id", "activity_date", "source", F.lit(1).cast("long").alias("n_rows"), to_cents(F.col("amount")).alias("spend")
    )
