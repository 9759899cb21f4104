"""Ranked lexical search: the documents that match given items best, by exact scores.

A document is a vector of impacts, one per term: how much the term's frequency
counts, given the document's length.  An item is a vector of term frequencies,
and the score is their inner product under the terms' weights.

The largest products are found without computing all.  Vectors are ordered by
length into buckets.  As long as a bucket's greatest length times the item's length
stays below the score of the last place so far, the bucket and all after it are
skipped (Cauchy-Schwarz).  Inside a bucket the item's heaviest coordinates are
looked at first: with the lengths of what remains they bound every product, and only
vectors whose bound reaches the last place are scored, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custscope.llm.arrays import ALPHANUMERIC, small_batches, words
from custscope.llm.store import written

#: Documents listed for each item.
TOP = 20
#: Terms of items, repeats included, that are searched for in one pass over the documents.
BLOCK_TERMS = 2_000_000
#: Vectors that a task orders by length together, and vectors of a bucket.
HELD, BUCKET = 32_768, 2_048


@dataclass
class Item:
    """An item's terms as places in the vocabulary, heaviest first."""

    terms: np.ndarray
    #: Frequency times weight, the integer factors of the exact score.
    factors: np.ndarray
    #: Frequency times the root of the weight; documents carry the other root.
    values: np.ndarray
    #: Length of what remains of the vector from each coordinate on, and 0 at the end.
    rest: np.ndarray


def ranked(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item.

    ``docs`` has ``doc_id`` (integer) and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Terms are runs of ASCII letters, digits and
    non-ASCII characters, compared without regard to ASCII case.

    With N documents that have terms, L terms in all of them, n terms in a document
    and df documents that hold a term, the term weighs floor(1000 ln((2N+2)/(2df+1))),
    and a document that holds it tf times scores that weight times
    10^9 tf div (1000 tf + 12 m), where m = 75 + 25 n N div L, once for each time the
    item has the term.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, equal scores in
    the order of ``doc_id``.  Rows without an id are ignored, equal items count once,
    and different texts under one ``item_id`` are ranked together as one item.
    """
    spark = docs.sparkSession
    texts = items.where("item_id is not null").select("item_id", "text").distinct()
    kind = texts.schema["item_id"].dataType.simpleString()
    wanted = written(texts.mapInArrow(_item_terms, f"item_id {kind}, terms array<long>"), "item-terms")
    total = wanted.agg(F.sum(F.size("terms"))).first()[0] or 0
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = max(1, math.ceil(total / BLOCK_TERMS))
    found = []
    for i in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i)
        names = block.select("item_id").distinct().withColumn("item", F.monotonically_increasing_id())
        names = written(names, "item-names")
        # A block holds BLOCK_TERMS terms on average, whatever the number of items.
        rows = block.join(names, "item_id").select("item", "terms").collect()
        best = _search_block(docs, {row.item: [] for row in rows}, [(row.item, row.terms) for row in rows], top)
        found.append(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)


def ranked_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return ranked(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def _search_block(docs: DataFrame, terms: dict[int, list[int]], rows: list[tuple[int, list[int]]], top: int) -> DataFrame:
    """``item``, ``rank``, ``doc_id`` and ``score`` for one block of items, given the hashes of their terms."""
    for item, hashes in rows:
        terms[item] += hashes
    vocabulary = np.unique(np.array([term for hashes in terms.values() for term in hashes], np.int64).view(np.uint64))
    shape = "doc_id long, n long, terms array<int>, counts array<int>"
    vectors = written(docs.mapInArrow(_count_terms(docs.sparkSession.sparkContext.broadcast(vocabulary)), shape), "item-terms-in-documents")
    size = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * holders + 1)))
    model = [(item, _weighted(np.searchsorted(vocabulary, np.array(hashes, np.int64).view(np.uint64)), weights)) for item, hashes in terms.items()]
    shared = docs.sparkSession.sparkContext.broadcast((weights, model))
    search = _search(shared, size.documents, size.terms or 1, top)
    best = vectors.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _weighted(places: np.ndarray, weights: np.ndarray) -> Item:
    terms, counts = np.unique(places, return_counts=True)
    values = counts * np.sqrt(weights[terms])
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > 0]
    terms, counts, values = terms[order], counts[order], values[order]
    rest = np.sqrt(np.append(np.cumsum(values[::-1] ** 2)[::-1], 0))
    return Item(terms, counts * weights[terms], values, rest)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        hashes, firsts = words(batch["text"], ALPHANUMERIC)
        terms = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["item_id"], terms], ["item_id", "terms"])


def _count_terms(vocabulary):
    """Terms of each text, and how often it holds each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in small_batches(batches):
            hashes, firsts = words(batch["text"], ALPHANUMERIC)
            place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = np.flatnonzero(known[place] == hashes) if len(known) else np.zeros(0, np.int64)
            owner = np.searchsorted(firsts, hit, side="right") - 1
            pairs, counts = np.unique(owner * max(len(known), 1) + place[hit], return_counts=True)
            owner, terms = np.divmod(pairs, max(len(known), 1))
            offsets = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(firsts)), *lists], ["doc_id", "n", "terms", "counts"])

    return count


def _search(shared, documents: int, all_terms: int, top: int):
    """The best documents of a task for every item that any of them matches."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items = shared.value
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(items)
        for held in _tables(batches):
            ids, n = held["doc_id"].to_numpy(), held["n"].to_numpy()
            lists = held["terms"].combine_chunks()
            terms, counts = lists.flatten().to_numpy(), held["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            m = 75 + 25 * n * documents // all_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * m[owner])
            values = impacts * np.sqrt(weights[terms])
            squares = np.bincount(owner, values**2, len(ids))
            by_length = np.argsort(-squares, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[by_length] = np.arange(len(ids))
            place = place[owner]
            order = np.lexsort((terms, place // BUCKET))
            columns = terms[order], place[order], impacts[order], values[order]
            bounds = np.searchsorted(columns[1] // BUCKET, np.arange(-(-len(ids) // BUCKET) + 1))
            ids, squares = ids[by_length], squares[by_length]
            for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                first = i * BUCKET
                bucket = _Bucket(ids[first : first + BUCKET], squares[first : first + BUCKET], first, *[c[start:end] for c in columns])
                best = [bucket.improve(item, *places, top) for (_, item), places in zip(items, best)]
        item = np.repeat(np.array([name for name, _ in items], np.int64), [len(found) for found, _ in best])
        found = [np.concatenate([nothing, *side]) for side in zip(*best)] if best else [nothing, nothing]
        yield pa.RecordBatch.from_arrays([pa.array(item), *map(pa.array, found)], ["item", "doc_id", "score"])

    return search


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches in tables of about ``HELD`` rows."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) >= HELD:
            yield pa.Table.from_batches(kept)
            kept = []
    if sum(b.num_rows for b in kept):
        yield pa.Table.from_batches(kept)


class _Bucket:
    """Vectors of similar length, their coordinates sorted by term."""

    def __init__(self, ids, squares, first, terms, places, impacts, values):
        self.ids, self.squares, self.places, self.impacts, self.values = ids, squares, places - first, impacts, values
        self.terms = terms

    def improve(self, item: Item, ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents for an item, given the best of earlier buckets."""
        # Rounding of the bounds must not lose a document, so they are compared with a little less.
        last = scores[-1] * (1 - 1e-9) if len(scores) == top else 0
        longest = math.sqrt(self.squares[0])
        if not len(item.terms) or item.rest[0] * longest < last:
            return ids, scores
        # Without the heaviest coordinates no vector reaches the last place: what remains is too short.
        heavy = int(np.argmax(item.rest * longest < last)) if last else len(item.terms)
        starts, ends = np.searchsorted(self.terms, item.terms), np.searchsorted(self.terms, item.terms, side="right")
        at = _ranges(starts[:heavy], ends[:heavy])
        if not len(at):
            return ids, scores
        place, value = self.places[at], self.values[at]
        product = np.bincount(place, value * np.repeat(item.values[:heavy], (ends - starts)[:heavy]), len(self.ids))
        seen = np.bincount(place, value**2, len(self.ids))
        bound = product + np.sqrt(np.maximum(self.squares - seen, 0)) * item.rest[heavy]
        chosen = (product > 0) & (bound >= last)
        if not chosen.any():
            return ids, scores
        at = _ranges(starts, ends)
        factors = np.repeat(item.factors, ends - starts)
        kept = chosen[self.places[at]]
        exact = np.zeros(len(self.ids), np.int64)
        np.add.at(exact, self.places[at][kept], factors[kept] * self.impacts[at][kept])
        chosen &= exact > 0
        ids, scores = np.append(ids, self.ids[chosen]), np.append(scores, exact[chosen])
        order = np.lexsort((ids, -scores))[:top]
        return ids[order], scores[order]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start up to its end."""
    size = ends - starts
    return np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)
