"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

A vector is projected on many random directions.  A window around its place in
the sorted projections is telling only far from the crowded middle, so
projections are taken in sets of orthogonal directions, and in each set a vector
counts at the end of the one direction on which it lies furthest out.  A few
sets together form a table; two vectors collide in it if they stand at the same
ends.  Pairs that collide in at least ``COLLISIONS`` tables are verified by their
cosine.  The number of tables follows from the collision rate that pairs at the
threshold have, so that at most one such pair in ``MISSED`` is lost.

Equal vectors are one class from the start.  A pair is looked at only in the
first table in which it collides, and tasks return counts and groups, never
pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custscope.llm.components import connected_components
from custscope.llm.store import written

COLLISIONS = 2
MISSED = 100_000
#: Vectors at the same ends of a table that one task compares with each other.
BLOCK = 512


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (array of numbers);
    other columns are ignored.  Cosines are computed in double precision.  Null,
    empty and zero vectors and those with a null or non-finite component are
    linked with nothing, and neither are vectors of different lengths.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id in reach by links, its own
    included) and ``kept`` (its id is that one).
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    same = [F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit(1), "embedding").alias("check")]
    usable = vectors.where(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull())
    marks = written(usable.select("vec_id", *same), "vector-marks")
    classes = marks.groupBy("hash", "check").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    count = max(classes.count(), 2)

    keyed = usable.join(classes.select(F.col("id").alias("vec_id"), "copies"), "vec_id").mapInArrow(
        _ends(count, threshold), "id long, copies long, vector array<double>, ends array<long>"
    )
    keyed = written(keyed.dropDuplicates(["id"]), "vector-ends")
    posts = keyed.select("id", F.posexplode("ends").alias("table", "end"))
    shared = posts.groupBy("table", "end").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    posts = posts.join(shared, ["table", "end"]).withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    # Each pair of blocks of a crowded end is a piece of work of its own.
    posts = posts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    work = posts.select(
        "id", "table", "end", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block"
    ).join(keyed, "id")
    piece = ["table", "end", "low", "high"]
    work = work.repartition(*piece).sortWithinPartitions(*piece)
    links = written(work.mapInArrow(_compare(threshold), "id long, n long, root long"), "vector-links")

    groups = connected_components(links.select("id", "root"))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    classes = classes.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "hash", "check", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    found = marks.distinct().join(classes, ["hash", "check"]).select(F.col("vec_id").alias("_id"), "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(found, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def near_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def _directions(size: int, sets: int, seed: int) -> np.ndarray:
    """``sets`` random orthogonal bases side by side."""
    rng = np.random.default_rng([size, seed])
    return np.concatenate([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(sets)], axis=1)


def _furthest(unit: np.ndarray, bases: np.ndarray) -> np.ndarray:
    """For each vector and basis, the direction on which it lies furthest out, counted per side."""
    size = unit.shape[1]
    places = (unit @ bases).reshape(len(unit), -1, size)
    far = np.abs(places).argmax(axis=2)
    return 2 * far + (np.take_along_axis(places, far[:, :, None], axis=2)[:, :, 0] > 0)


def tables_needed(size: int, count: int, threshold: float) -> tuple[int, int]:
    """Sets of directions per table, and tables, for ``count`` vectors of ``size`` components.

    A table has at least as many combinations of ends as there are vectors, so the
    number that unrelated vectors share does not grow with the corpus.
    """
    sets = max(1, math.ceil(math.log(count) / math.log(2 * size)))
    rng = np.random.default_rng(5)
    one, noise = rng.standard_normal((2, 4000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    noise -= (noise * one).sum(axis=1, keepdims=True) * one
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    near = threshold * one + math.sqrt(1 - threshold**2) * noise
    basis = _directions(size, 1, 0)
    rate = min(0.999, float((_furthest(one, basis) == _furthest(near, basis)).mean())) ** sets
    tables = COLLISIONS
    while sum(math.comb(tables, k) * rate**k * (1 - rate) ** (tables - k) for k in range(COLLISIONS)) > 1 / MISSED:
        tables += 1
    return sets, tables


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of each vector length, with their vectors scaled to length 1."""
    offsets = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        matrix = values[offsets[:-1][rows][:, None] + np.arange(size)]
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _ends(count: int, threshold: float):
    """Number the ends at which each vector stands, one per table."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bases: dict[int, tuple[int, list[np.ndarray]]] = {}
        for batch in batches:
            for rows, unit in _by_length(batch["embedding"]):
                size = unit.shape[1]
                if size not in bases:
                    sets, tables = tables_needed(size, count, threshold)
                    bases[size] = sets, [_directions(size, sets, 1 + t) for t in range(tables)]
                sets, tables = bases[size]
                ends = np.full((len(rows), len(tables)), size, np.int64)
                for t, table in enumerate(tables):
                    for far in _furthest(unit, table).T:
                        ends[:, t] = ends[:, t] * (2 * size) + far
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(tables)), pa.array(ends.ravel()))
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["copies"], part["embedding"], lists], ["id", "copies", "vector", "ends"])

    return number


def _compare(threshold: float):
    """Compare the vectors of each piece of work; return links per vector, and a common vector for those connected."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            piece = _pieces(table)
            last = int(np.searchsorted(piece, piece[-1]))
            yield from _links(table.slice(0, last), piece[:last], threshold)
            rest = table.slice(last).combine_chunks()  # the last piece may go on in the next batch
        if rest is not None:
            yield from _links(rest, _pieces(rest), threshold)

    return compare


def _pieces(table: pa.Table) -> np.ndarray:
    """Number the pieces of work in a sorted table from 0 on."""
    keys = np.stack([table[c].to_numpy() for c in ("table", "end", "low", "high")])
    return np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])


def _links(table: pa.Table, piece: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    if not table.num_rows:
        return
    ids, copies, number, block = (table[c].to_numpy() for c in ("id", "copies", "table", "block"))
    inner = table["low"].to_numpy() == table["high"].to_numpy()
    ends = table["ends"].combine_chunks()
    starts = ends.offsets.to_numpy()
    marks = ends.values.to_numpy()
    pairs = []
    for rows, unit in _by_length(table["vector"].combine_chunks()):
        held = marks[starts[:-1][rows][:, None] + np.arange(starts[rows[0] + 1] - starts[rows[0]])]
        shift = 1
        while True:
            first = np.flatnonzero(piece[rows[:-shift]] == piece[rows[shift:]])
            if not len(first):
                break
            for part in np.array_split(first, len(first) // 20_000 + 1):
                a, b = part, part + shift
                part_rows = rows[a]
                due = inner[part_rows] | (block[part_rows] != block[rows[b]])
                a, b = a[due], b[due]
                common = held[a] == held[b]
                chosen = (common.argmax(axis=1) == number[rows[a]]) & (common.sum(axis=1) >= COLLISIONS)
                a, b = a[chosen], b[chosen]
                close = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                pairs.append(np.stack([rows[a[close]], rows[b[close]]]))
            shift += 1
    left, right = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    if not len(left):
        return
    known, place = np.unique(ids[np.concatenate([left, right])], return_inverse=True)
    n = np.bincount(place, copies[np.concatenate([right, left])]).astype(np.int64)
    a, b = place[: len(left)], place[len(left) :]
    root = np.arange(len(known))
    while True:  # every vector takes the smallest root next to it, then that one's root
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            break
        root = new
    yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(n), pa.array(known[root])], ["id", "n", "root"])
