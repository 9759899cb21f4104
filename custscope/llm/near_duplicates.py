"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

A document's signature holds, per coordinate, the smallest hash of its word
shingles under that coordinate's permutation; two documents agree in a
coordinate with a probability equal to their Jaccard similarity.  Every
(coordinate, value) pair is a posting list of the documents that carry it, and
a pair of documents is a candidate if it meets in at least ``MATCHES`` lists.

Lists are merged with two shortcuts that lose no candidate.  Prefix: a document
is posted only in its rarest lists, few enough that two candidates still meet in
one; values that nobody else has use up the first places, so most documents are
posted nowhere.  Skip: within a list, each document is first compared with its
neighbour in signature order and with the member that has the fewest shingles of
its own; later only documents that are not yet connected are compared, and only
if bitmaps of their sets leave room for a link.

Documents with equal shingle sets are one class from the start, and every link
is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custscope.llm.arrays import NOT_SPACE, mixed, run_hashes, small_batches, words
from custscope.llm.components import connected_components
from custscope.llm.store import attached, membership, passing, written

#: Coordinates of a signature, and how many a candidate pair shares.  A pair of
#: similarity 0.8 shares fewer with a probability of 7 in a million.
COORDINATES = 32
MATCHES = 15
#: Words of 64 bits in the bitmap of a shingle set.
BITMAP_WORDS = 16
#: Rows of a posting list that are put in order together.
LIST_ROWS = 50_000
#: Members outside a list's main component that one task compares with the list.
OUTSIDE_ROWS = 256


def near_duplicates(docs: DataFrame, shingle: int = 4, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Words are runs of anything but white space, compared without regard to ASCII
    case; a text with fewer words than a shingle has its whole word sequence as
    its only shingle.  Two documents are linked if their sets' intersection
    makes up at least ``percent`` of the union; a threshold under 80 would miss
    candidates.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest id in reach by links, its own included) and
    ``kept`` (its id is that one).  Null, empty and blank texts have an empty
    set and are linked with nothing.  Rows without an id are linked with
    nothing and kept.
    """
    sets = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("sum", T.LongType()),
            T.StructField("check", T.LongType()),
            T.StructField("signature", T.ArrayType(T.IntegerType())),
        ]
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(texts.mapInArrow(_signatures(shingle), sets), "signatures")
    identity = ["n_shingles", "sum", "check"]
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*identity, "signature")
        .agg(F.min("doc_id").alias("id"))
    )
    classes = written(classes, "shingle-set-classes")
    posts = written(_posts(classes), "posting-lists")

    bits = membership(posts.select(F.xxhash64("id").alias("id")))
    full = written(
        texts.select("doc_id", "text", F.xxhash64("doc_id").alias("slot")).mapInArrow(
            _full_sets(shingle, bits), "id long, items array<long>, bitmap array<long>"
        ),
        "shingle-sets",
    )
    signatures = classes.select("id", "signature")
    posts = written(_linkable(posts, full, percent), "linkable-posts")

    near = written(_confirmed(_neighbours(posts), signatures, full, percent), "links")
    groups = connected_components(near)
    rest = written(_confirmed(_unconnected(posts, groups, full, percent), signatures, full, percent), "further-links")
    groups = connected_components(near.union(rest))

    component = F.coalesce("component", "id").alias("component_id")
    named = classes.join(groups, F.col("id") == F.col("node"), "left").select(*identity, component)
    return signed.join(named, identity, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def _posts(classes: DataFrame) -> DataFrame:
    """Where each class is posted: its rarest lists that it shares with others.

    Columns: ``list``, ``rows`` (length of the list before the cut), ``id``,
    ``turn`` (0 for the rarest list of a class) and ``next`` (the following two
    coordinates, which put similar documents next to each other).
    """
    value = lambda i: F.element_at("signature", ((F.col("at") + i) % COORDINATES + 1).cast("int"))
    pack = lambda high, low: F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    every = classes.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(COORDINATES - 1))).alias("at")).select(
        "id", pack(F.col("at"), value(0)).alias("list"), pack(value(1), value(2)).alias("next")
    )
    shared = every.groupBy("list").agg(F.count("*").alias("rows")).where("rows > 1")
    ranked = every.join(shared, "list").withColumn("turn", F.row_number().over(Window.partitionBy("id").orderBy("rows", "list")) - 1)
    # Of n shared lists, two classes with MATCHES in common meet in the first n - MATCHES + 1 of either.
    total = F.count("*").over(Window.partitionBy("id"))
    return ranked.withColumn("total", total).where(F.col("turn") <= F.col("total") - MATCHES).drop("total")


def _linkable(posts: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Posts of the classes that share enough shingles with others, with set size and number of shared shingles.

    A link needs ``percent`` of either set to be in the other, so a class with
    more shingles that no other posted class has cannot be linked.
    """
    items = full.select("id", F.size("items").alias("size"), F.explode("items").alias("item"))
    repeated = items.groupBy("item").agg(F.count("*").alias("n")).where("n > 1").select("item")
    shared = items.join(repeated, "item").groupBy("id", "size").agg(F.count("*").alias("shared"))
    return posts.join(shared.where(F.col("shared") * 100 >= F.col("size") * percent), "id")


def _neighbours(posts: DataFrame) -> DataFrame:
    """Pairs of classes in their four rarest lists: with the next in order, and with the least peculiar member.

    Lists beyond ``LIST_ROWS`` are dealt to several tasks; what this separates
    is connected through other lists or compared afterwards.
    """
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("rows") / LIST_ROWS)).alias("part")
    order = Window.partitionBy("list", "part").orderBy("next", "id")
    rows = posts.where("turn < 4").select("list", part, "next", "id", (F.col("shared") - F.col("size")).alias("common"))
    plain = rows.groupBy("list").agg(F.max_by("id", "common").alias("other"))
    pairs = rows.select("id", F.lag("id").over(order).alias("other")).union(rows.join(plain, "list").select("id", "other"))
    return pairs.where("other != id").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _unconnected(posts: DataFrame, groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share a list but belong to different components so far.

    Per list, the members outside its largest component are paired with all
    members of other components; lists of a single component give none.  Where many
    are outside, they are dealt out and each part meets a copy of the list.  A bit
    that only one bitmap has stands for a shingle that only that set has, which
    bounds what two sets have in common; pairs that the bound rules out are
    never made.
    """
    known = posts.select("list", "id", "size").join(groups, F.col("id") == F.col("node"), "left")
    known = known.select("list", "id", "size", F.coalesce("component", "id").alias("component"))
    marks = [f"bits{i}" for i in range(BITMAP_WORDS)]
    bitmaps = full.select("id", *[F.col("bitmap")[i].alias(mark) for i, mark in enumerate(marks)])
    known = written(known.join(bitmaps, "id"), "connected-lists")
    sizes = known.groupBy("list", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("list").agg(F.max_by("component", "n").alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
    largest = largest.where("outside > 0").select("list", "main", F.ceil(F.col("outside") / OUTSIDE_ROWS).alias("parts"))
    outside = known.join(largest, "list").where("component != main").select(
        "list",
        F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"),
        F.col("id").alias("other"),
        F.col("component").alias("other_component"),
        F.col("size").alias("other_size"),
        "main",
        *[F.col(mark).alias(f"other_{mark}") for mark in marks],
    )
    only = lambda x, y: sum(F.bit_count(F.col(x + mark).bitwiseAND(F.bitwise_not(y + mark))) for mark in marks)
    common = F.least(F.col("size") - only("", "other_"), F.col("other_size") - only("other_", ""))
    possible = common * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    once = (F.col("component") == F.col("main")) | (F.col("id") < F.col("other"))
    copies = known.join(largest.select("list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")), "list")
    pairs = copies.join(outside, ["list", "part"]).where((F.col("component") != F.col("other_component")) & once & possible)
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _confirmed(pairs: DataFrame, signatures: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs that agree in enough coordinates and whose full sets are similar enough."""
    agreeing = F.size(F.filter(F.zip_with("signature", "other_signature", lambda x, y: x == y), lambda same: same))
    pairs = (
        pairs.join(signatures.select(F.col("id").alias("a"), "signature"), "a")
        .join(signatures.select(F.col("id").alias("b"), F.col("signature").alias("other_signature")), "b")
        .where(agreeing >= MATCHES)
        .select("a", "b")
    )
    common: Column = F.size(F.array_intersect("items", "other_items"))
    union = F.size("items") + F.size("other_items") - F.col("common")
    return (
        pairs.join(full.select(F.col("id").alias("a"), "items"), "a")
        .join(full.select(F.col("id").alias("b"), F.col("items").alias("other_items")), "b")
        .withColumn("common", common)
        .where(F.col("common") * 100 >= union * percent)
        .select("a", "b")
    )


def _shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the offset of each text's set."""
    tokens, firsts = words(texts, NOT_SPACE)
    hashes = run_hashes(tokens, shingle)
    sets = []
    for start, end in zip(firsts[:-1], firsts[1:]):
        if end - start >= shingle:
            ordered = np.sort(hashes[start : end - shingle + 1])
            sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            sets.append(run_hashes(tokens[start:end], end - start)[: int(end > start)])
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _signatures(shingle: int):
    rng = np.random.default_rng(20)
    flips = rng.integers(0, 2**64, COORDINATES, np.uint64)
    factors = rng.integers(0, 2**64, COORDINATES, np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            items, offsets = _shingle_sets(batch["text"], shingle)
            size = np.diff(offsets)
            filled = np.flatnonzero(size)
            sums, checks = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64)
            least = np.zeros((len(size), COORDINATES), np.int32)
            if len(filled):
                starts = offsets[:-1][filled]
                sums[filled] = np.add.reduceat(items, starts)
                checks[filled] = np.add.reduceat(mixed(items ^ flips[0]), starts)
                for i in range(COORDINATES):
                    values = np.minimum.reduceat((items ^ flips[i]) * factors[i], starts)
                    least[filled, i] = (values >> np.uint64(32)).astype(np.uint32).view(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * COORDINATES), pa.array(least.ravel()))
            columns = [batch["doc_id"], pa.array(size), pa.array(sums.view(np.int64)), pa.array(checks.view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum", "check", "signature"])

    return sign


def _full_sets(shingle: int, bits: np.ndarray):
    """Shingle sets of the documents whose id hash may be among those posted."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            slots = whole["slot"].to_numpy(zero_copy_only=False).view(np.uint64)
            for batch in small_batches(iter([whole.filter(pa.array(passing(bits, slots)))])):
                items, offsets = _shingle_sets(batch["text"], shingle)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(items.view(np.int64)))
                marks = np.zeros((batch.num_rows, 64 * BITMAP_WORDS), bool)
                marks[np.repeat(np.arange(batch.num_rows), np.diff(offsets)), items % np.uint64(marks.shape[1])] = True
                bitmaps = np.packbits(marks, axis=1, bitorder="little").view(np.int64).ravel()
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * BITMAP_WORDS
                bitmaps = pa.ListArray.from_arrays(pa.array(ends), pa.array(bitmaps))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, bitmaps], ["id", "items", "bitmap"])

    return collect
