"""Removal of repeated runs of lines, by a suffix array over line ids.

Every line of every document is a suffix of its document's line sequence.  The
suffixes are sorted by prefix doubling: a rank by their first 2^k lines and the
rank of the suffix 2^k lines further on give the order by 2^(k+1) lines.
Suffixes of equal rank form a longest-common-prefix interval, that is, a run of
lines that occurs more than once; the others leave the array.

A repeated run is long enough if it has a number of characters in all.  Such a run
is covered by its shortest parts that are long enough, one from each line onward
and one up to each line.  Every part is looked up by two ranks, of the largest
power of two of lines at its start and at its end.  The earliest copy of a part
stays, and the lines of later copies are deleted, which adds up to the maximal
repeated runs.

Everything here is DataFrame operations; no step brings the copies of a line,
however many, into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custscope.llm.store import written

#: Characters that a run needs to be deleted; shorter ones recur by chance.
CHARS = 40


def repeated_lines(docs: DataFrame, min_chars: int = CHARS) -> DataFrame:
    """Lines that only repeat an earlier run, for texts that have any: ``doc_id``, ``text_hash`` and ``gone``, their numbers from 0.

    A run is any number of consecutive lines of one document with at least
    ``min_chars`` characters in all.  Of equal runs the one in the document with the
    smallest ``doc_id``, and there the first, stays; the lines of all others are
    listed.  Null texts have no lines and rows without an id are left alone.  Of rows
    that share an id, each has its own lines; runs at the same place in two of them
    stay in both.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.monotonically_increasing_id().alias("row"), "text", _text_hash().alias("text_hash"))
    lines = texts.select("doc_id", "row", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    # Two hashes with different seeds stand for the line itself.
    suffixes = written(
        lines.select(
            "doc_id",
            "row",
            "line",
            F.xxhash64("content").alias("head"),
            F.xxhash64(F.lit(1), "content").alias("tail"),
            F.length("content").cast("long").alias("chars"),
            F.when(F.col("line") == 0, F.col("text_hash")).alias("text_hash"),
        ),
        "line-suffixes",
    )
    rows = suffixes.where("line = 0").select("row", "doc_id", "text_hash")
    parts = None
    length, copies = 1, []
    while True:
        ranks = _sorted_intervals(suffixes, ["head", "tail"])
        columns = ["doc_id", "row", "line", "rank"] + ["chars"] * (length == 1)
        later = (F.col("doc_id") != F.col("first_doc")) | (F.col("line") != F.col("first_line"))
        suffixes = written(suffixes.join(ranks, ["head", "tail"]).select(*columns, later.alias("later")), "ranked-suffixes")
        if parts is None:
            copies.append(suffixes.where(F.col("later") & (F.col("chars") >= min_chars)).select("row", "line", F.lit(1).alias("size")))
            parts = _shortest_parts(suffixes, min_chars)
        else:
            now = parts.where(F.col("size") < 2 * length)
            end = suffixes.select("row", (F.col("line") + length).alias("end"), F.col("rank").alias("tail"))
            now = now.withColumn("end", F.col("line") + F.col("size"))
            now = now.join(suffixes.select("row", "line", F.col("rank").alias("head")), ["row", "line"]).join(end, ["row", "end"])
            now = written(now.select("doc_id", "row", "line", "size", "head", "tail"), "line-parts")
            again = now.join(_sorted_intervals(now, ["size", "head", "tail"]), ["size", "head", "tail"])
            copies.append(again.where(later).select("row", "line", "size"))
            parts = parts.where(F.col("size") >= 2 * length)
        if parts.isEmpty():
            break
        following = suffixes.select("row", (F.col("line") - length).alias("line"), F.col("rank").alias("tail"))
        suffixes = suffixes.withColumnRenamed("rank", "head").join(following, ["row", "line"]).select("doc_id", "row", "line", "head", "tail")
        length *= 2
    every = copies[0]
    for more in copies[1:]:
        every = every.union(more)
    # Overlapping copies list each line once.
    before = Window.partitionBy("row").orderBy("line", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("line") + F.col("size")
    start = F.greatest("line", F.max(end).over(before))
    fresh = every.select("row", start.alias("start"), end.alias("end")).where("start < end")
    gone = fresh.select("row", F.explode(F.sequence("start", F.col("end") - 1)).alias("line"))
    gone = gone.groupBy("row").agg(F.collect_list("line").alias("gone")).join(rows, "row")
    return gone.groupBy("doc_id", "text_hash").agg(F.first("gone").alias("gone"))  # equal rows lose the same lines


def _text_hash() -> Column:
    return F.xxhash64(F.lit(2), "text")


def without_repeated_lines(docs: DataFrame, min_chars: int = CHARS) -> DataFrame:
    """``docs`` with repeated runs of lines deleted from ``text``, see ``repeated_lines``.

    Returns the columns of ``docs`` and, before them, ``lines_before`` and
    ``lines_deleted``.  A document whose every line is a repeat keeps an empty
    text; null texts stay null and have 0 lines.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    place = F.struct("doc_id", _text_hash().alias("text_hash")).alias("_place")
    texts = docs.select(F.struct(*columns).alias("_row"), place, F.split("text", "\n", -1).alias("_lines"))
    gone = repeated_lines(docs, min_chars).select(F.struct("doc_id", "text_hash").alias("_place"), "gone")
    joined = texts.join(gone, "_place", "left")
    count = F.size("_lines")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), count - 1), "gone"), lambda i: F.get("_lines", i))
    text = F.array_join(F.when(F.col("gone").isNull(), F.col("_lines")).otherwise(kept), "\n")
    return joined.select(
        F.greatest(F.coalesce(count, F.lit(0)), F.lit(0)).cast("long").alias("lines_before"),
        F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).cast("long").alias("lines_deleted"),
        *[text.alias("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns],
    )


def without_repeated_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without repeated runs of lines, with the number of lines deleted."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "lines_before", "lines_deleted", "text")


def _shortest_parts(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Shortest runs of two or more lines with ``min_chars`` characters, from every line onward and up to every line.

    Only lines that occur more than once are in ``suffixes``, so a part must not
    reach over a gap between them.  Returns ``doc_id``, ``row``, ``line`` and ``size``.
    """
    in_order = Window.partitionBy("row").orderBy("line")
    block = Window.partitionBy("row", "block")
    lines = suffixes.select("doc_id", "row", "line", "chars", (F.col("line") - F.row_number().over(in_order)).alias("block"))
    after = F.sum("chars").over(block.orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("after", after).withColumn("before", F.col("after") - F.col("chars"))
    # Each line asks for the nearest line whose running total is min_chars away; one pass per direction answers.
    point = lambda at, line, asks: F.struct(at.alias("at"), line.alias("known"), asks.alias("asks"))
    line, nobody = F.col("line"), F.lit(None).cast("int")
    onward = lines.select("doc_id", "row", "block", F.inline(F.array(
        point(F.col("after"), line, nobody), point(F.col("before") + min_chars, nobody, line))))
    onward = onward.withColumn("last", F.min("known").over(block.orderBy(F.desc("at")))).select("doc_id", "row", F.col("asks").alias("line"), "last")
    back = lines.select("doc_id", "row", "block", F.inline(F.array(
        point(F.col("before"), line, nobody), point(F.col("after") - min_chars, nobody, line))))
    back = back.withColumn("line", F.max("known").over(block.orderBy("at"))).select("doc_id", "row", "line", F.col("asks").alias("last"))
    parts = onward.union(back).where("line < last").distinct()
    return written(parts.select("doc_id", "row", "line", (F.col("last") - F.col("line") + 1).alias("size")), "shortest-parts")


def _sorted_intervals(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that several suffixes share, with a rank that follows their sort order and their earliest copy."""
    per_document = suffixes.groupBy(*keys, "doc_id").agg(F.min("line").alias("line"), F.count("*").alias("n"))
    intervals = (
        per_document.groupBy(*keys)
        .agg(F.min("doc_id").alias("first_doc"), F.min_by("line", "doc_id").alias("first_line"), F.sum("n").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    in_order = intervals.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return written(in_order.withColumn("rank", F.monotonically_increasing_id()), "intervals")
