"""Intermediate tables and fixed-size filters that several steps of a job share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custscope.sources.storage import run_folder

#: Bits of a membership filter: 2 MiB however many values it is made from.
FILTER_BITS = 24
#: Spark's setting for the removal of shuffle files at the end of a query.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the queries that run inside are removed as each query ends.

    Spark otherwise keeps them until its driver happens to collect garbage, and a
    job of many short queries fills the disk with files that nobody reads again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back.

    Later steps then read columns of a file that every executor sees, and the
    loss of an executor repeats none of the work behind it.  The files stay in
    the run's own folder until whoever owns the checkpoint folder clears it.
    """
    path = run_folder(df.sparkSession, kind)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def membership(values: DataFrame) -> np.ndarray:
    """A bit per slot of the top ``FILTER_BITS`` bits of the 64-bit hashes in the only column of ``values``.

    The driver receives at most 2**18 words of 64 bits, whatever the number of
    values.  A fuller filter lets more rows pass to the exact join behind it,
    and never stops one that belongs there.
    """
    (name,) = values.columns
    slot = F.shiftrightunsigned(name, 64 - FILTER_BITS)
    with brief_shuffles(values.sparkSession):
        rows = (
            values.where(F.col(name).isNotNull())
            .groupBy(F.shiftright(slot, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({name}, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
            .toPandas()
        )
    words = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return words


def passing(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` may be among the values of a filter."""
    slots = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def attached(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """``left`` joined with the other columns of ``right`` by ``key``; a null key equals a null key."""
    other = right.withColumnRenamed(key, "_other_key")
    return left.join(other, F.col(key).eqNullSafe(F.col("_other_key")), how).drop("_other_key")
