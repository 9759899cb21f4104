"""Benchmark decontamination by winnowing.

Both sides are fingerprinted alike: of every six consecutive 5-word hashes the
smallest is kept, so any ten words that a document shares with a benchmark item
hold at least one fingerprint that both sides kept.  Document fingerprints that
no item has are dropped by a filter of fixed size inside the tasks that read
the texts.  Around each of the others the hit is extended to all ten-word
windows that hold it, and these are joined with the items' windows exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custscope.llm.arrays import ALPHANUMERIC, mixed, run_hashes, small_batches, words
from custscope.llm.store import attached, membership, passing, written

#: Words of a window: the shortest shared span that counts.
WINDOW = 10
#: Words of a fingerprinted gram; a window holds WINDOW - GRAM + 1 grams.
GRAM = 5

SPOT = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("hash", T.LongType()),
        T.StructField("check", T.LongType()),
    ]
)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words of each document that lie inside a benchmark window, and the items they come from.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  A window is ten consecutive words of an item, or
    the whole of an item that has fewer.  Words are runs of ASCII letters,
    digits and non-ASCII characters, compared without regard to ASCII case.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside any occurrence of a window) and ``item_ids`` (array of
    strings, sorted, of the items whose windows occur).  Null and empty texts
    have no words and no hits; items without words match nothing; an empty
    ``items`` leaves every document clean.  Rows that share a ``doc_id`` share
    the union of their hits.
    """
    spots = T.StructField("spots", T.ArrayType(SPOT))
    known = written(
        items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
            _item_windows,
            T.StructType([T.StructField("item_id", T.StringType()), spots, T.StructField("prints", T.ArrayType(T.LongType()))]),
        ),
        "benchmark-windows",
    )
    bits = membership(known.select(F.explode("prints").alias("print")))
    item_windows = known.select("item_id", F.explode("spots").alias("s")).select("item_id", "s.length", "s.hash", "s.check").distinct()
    short = [r[0] for r in item_windows.where(F.col("length") < WINDOW).select("length").distinct().collect()]  # at most nine

    shape = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_words", T.LongType()), spots])
    found = written(docs.select("doc_id", "text").mapInArrow(_document_windows(bits, short), shape), "document-windows")

    keys = ["length", "hash", "check"]
    candidates = found.select("doc_id", F.explode("spots").alias("s")).select("doc_id", "s.*")
    hits = candidates.join(item_windows.select(keys).distinct(), keys, "left_semi").distinct()
    earlier = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (
        hits.withColumn("from", F.greatest("start", F.max(end).over(earlier)))
        .groupBy("doc_id")
        .agg(F.sum(F.greatest(end - F.col("from"), F.lit(0))).alias("n_hit"))
    )
    sources = (
        hits.select("doc_id", *keys).distinct().join(item_windows, keys).groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return attached(found, attached(covered, sources, "doc_id", "inner"), "doc_id").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def contamination_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark hits of every document, with a digest of the items they come from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _fingerprints(grams: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sorted positions of the smallest gram of each window, given the windows' first positions."""
    span = WINDOW - GRAM + 1
    if not len(windows):
        return windows
    least = np.lib.stride_tricks.sliding_window_view(grams, span)[windows].argmin(axis=1)
    return np.unique(windows + least)


def _windows(firsts: np.ndarray, length: int) -> np.ndarray:
    """First words of all runs of ``length`` words that lie within one text."""
    counts = np.maximum(np.diff(firsts) - length + 1, 0)
    ends = np.cumsum(counts)
    return np.repeat(firsts[:-1] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def _spot_list(owners: np.ndarray, texts: int, columns: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of spots, one per text; ``owners`` is sorted."""
    offsets = np.searchsorted(owners, np.arange(texts + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(c.astype(np.int64, copy=False)) for c in columns], [f.name for f in SPOT])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _hash_pair(tokens: np.ndarray, length: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of the runs of ``length`` words that begin ``at``."""
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = at[:, None] + np.arange(length)
    first, second = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    for column in rows.T:
        first = mixed(first + tokens[column])
        second = mixed((second ^ tokens[column]) + np.uint64(length))
    return first.view(np.int64), second.view(np.int64)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        tokens, firsts = words(batch["text"], ALPHANUMERIC)
        lengths = np.diff(firsts)
        at, size, prints, print_at = [_windows(firsts, WINDOW)], [], [], []
        size.append(np.full(len(at[0]), WINDOW))
        kept = _fingerprints(run_hashes(tokens, GRAM), at[0])
        prints.append(run_hashes(tokens, GRAM)[kept])
        print_at.append(kept)
        for n in range(1, WINDOW):
            whole = firsts[:-1][lengths == n]
            at.append(whole)
            size.append(np.full(len(whole), n))
            prints.append(run_hashes(tokens, n)[whole])
            print_at.append(whole)
        hashes = [_hash_pair(tokens, int(s[0]) if len(s) else 1, a) for a, s in zip(at, size)]
        at, size = np.concatenate(at), np.concatenate(size)
        order = np.argsort(at, kind="stable")
        owner = np.searchsorted(firsts, at[order], side="right") - 1
        first, second = (np.concatenate(c)[order] for c in zip(*hashes))
        spots = _spot_list(owner, batch.num_rows, [at[order] - firsts[owner], size[order], first, second])
        print_at, prints = np.concatenate(print_at), np.concatenate(prints)
        order = np.argsort(print_at, kind="stable")
        offsets = np.searchsorted(print_at[order], firsts).astype(np.int32)
        marks = pa.ListArray.from_arrays(pa.array(offsets), pa.array(prints[order].view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["item_id"], spots, marks], ["item_id", "spots", "prints"])


def _document_windows(bits: np.ndarray, short: list[int]):
    """Find, per document, all windows around fingerprints that may be an item's."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokens, firsts = words(batch["text"], ALPHANUMERIC)
            windows = _windows(firsts, WINDOW)
            grams = run_hashes(tokens, GRAM)
            hit = _fingerprints(grams, windows)
            hit = hit[passing(bits, grams[hit])] if len(hit) else hit
            near = np.unique(hit[:, None] - np.arange(WINDOW - GRAM + 1))
            found = [(WINDOW, near[np.isin(near, windows, assume_unique=True)] if len(near) else near)]
            for n in short:
                at = _windows(firsts, n)
                found.append((n, at[passing(bits, run_hashes(tokens, n)[at])] if len(at) else at))
            hashes = [_hash_pair(tokens, n, at) for n, at in found]
            at = np.concatenate([at for _, at in found])
            size = np.concatenate([np.full(len(at), n) for n, at in found])
            order = np.argsort(at, kind="stable")
            owner = np.searchsorted(firsts, at[order], side="right") - 1
            first, second = (np.concatenate(c)[order] for c in zip(*hashes))
            spots = _spot_list(owner, batch.num_rows, [at[order] - firsts[owner], size[order], first, second])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(firsts)), spots], ["doc_id", "n_words", "spots"])

    return find
