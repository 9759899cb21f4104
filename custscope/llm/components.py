"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custscope.llm.store import brief_shuffles, written


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component``, its smallest node.

    ``links`` holds two columns of node ids; direction, repeats and links of a
    node to itself do not matter, rows with a null are ignored.  An empty
    table gives an empty result.

    Each round points every node's larger neighbours, then its smaller ones,
    at the smallest node in reach, until nothing changes.  A star stays a
    star, so a hub with very many neighbours costs one minimum and one join.
    The table is written per round, so no round repeats earlier ones, and what
    a round finds is made distinct once, at its end.
    """
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where("high > low")
        .distinct()
    )
    edges, state = _settled(edges)
    while state[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("near").alias("near")).select(F.col("node").alias("low"), F.least("node", "near").alias("least"))
        outer = edges.join(least, "low").select("high", F.col("least").alias("low"))
        lowest = outer.groupBy("high").agg(F.min("low").alias("least"))
        ends = F.explode(F.array("high", "low")).alias("high")
        inner = outer.join(lowest, "high").select(ends, F.col("least").alias("low"))
        edges, new = _settled(inner.where("high > low").distinct())
        if new == state:
            break
        state = new
    roots = edges.select("low").distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.select("low", "low"))


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges written, with their number and a sum that changes when any edge does."""
    edges = written(edges, "components")
    mark = F.xxhash64("high", "low").cast("decimal(38,0)")
    with brief_shuffles(edges.sparkSession):
        row = edges.agg(F.count("*").alias("n"), F.sum(mark).alias("mark")).first()
    return edges, (row["n"], row["mark"])
