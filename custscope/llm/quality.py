"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features, with those of the lines before and
after it, and the state of the line before speak for either; forward-backward
sums give each line's probability of being good, and the average of these,
weighted by line length, is the document's quality.

Labels exist for documents only, so a line is trained on its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custscope.llm.arrays import LOWER, NOT_SPACE, runs, slice_hashes, small_batches, text_bytes

#: Bounds of the training sample: documents, and lines of a document that can be in it.
TRAINING = 4000
TRAINING_LINES = 500
STEPS = 200
RIDGE = 1e-3
#: A score from which a document counts as good.
GOOD = 0.3
FEATURES = 13


def fit(labelled: DataFrame, training: int = TRAINING) -> tuple[np.ndarray, np.ndarray]:
    """Line weights and a 2 x 2 matrix of transition weights, from columns ``text`` and ``quality`` (1 good, 0 bad).

    Learns from at most ``training`` documents of at most ``TRAINING_LINES`` lines,
    those whose texts have the smallest hashes.  Without labelled documents all
    weights are 0, and every score is 0.5.
    """
    rows = labelled.where("quality is not null").select("quality", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.where(F.length("text") - F.length(F.replace("text", F.lit("\n"))) < TRAINING_LINES)
    rows = rows.withColumn("at", F.xxhash64("text"))
    # The smallest hashes are found without moving texts.
    marks = F.broadcast(rows.select("at").distinct().orderBy("at").limit(training))
    lines = rows.join(marks, "at").mapInArrow(_line_rows, "quality int, at long, features array<float>").dropDuplicates(["at"])
    sample = lines.toPandas().sort_values("at", ignore_index=True)
    weights, moves = np.zeros(3 * FEATURES), np.zeros((2, 2))
    if not len(sample):
        return weights, moves
    lines = [np.asarray(x, np.float64).reshape(-1, 3 * FEATURES) for x in sample["features"]]
    firsts = np.cumsum([0, *map(len, lines)])
    features = np.concatenate(lines)
    label = np.repeat(sample["quality"].to_numpy(np.float64), np.diff(firsts))
    weight = 1 / np.repeat(np.diff(firsts), np.diff(firsts))  # every document counts the same
    inner = np.ones(len(label), bool)
    inner[firsts[:-1]] = False
    seen = np.array([[((label == 0) * weight)[inner].sum(), 0], [0, ((label == 1) * weight)[inner].sum()]])
    theta, mean, square = np.zeros(len(weights) + 4), 0, 0
    for step in range(1, STEPS + 1):
        weights, moves = theta[:-4], theta[-4:].reshape(2, 2)
        good, pairs = marginals(features @ weights, firsts, moves, weight)
        slope = np.concatenate([features.T @ ((label - good) * weight), (seen - pairs).ravel()]) / len(lines) - RIDGE * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def marginals(
    scores: np.ndarray, firsts: np.ndarray, moves: np.ndarray, weight: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each pair of neighbouring states.

    ``scores`` speaks for good over bad, line by line; ``firsts`` has the first
    line of each document and one more at the end; ``moves[i, j]`` speaks for state
    j after state i; ``weight`` counts the lines' pairs.  All documents advance
    together, line by line, the longest first in order.
    """
    odds = np.stack([np.zeros(len(scores)), np.clip(scores, -30, 30)], axis=1)
    local = np.exp(odds - odds.max(axis=1, keepdims=True))
    step = np.exp(np.clip(moves, -30, 30))
    length = np.diff(firsts)
    order = np.argsort(-length, kind="stable")
    start, stop, length = firsts[:-1][order], firsts[1:][order], length[order]
    running = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), side="right")
    ahead, behind = local.copy(), np.ones_like(local)
    for t, n in enumerate(running):
        at = start[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t, n in enumerate(running[1:], 1):
        at = stop[:n] - 1 - t
        behind[at] = (local[at + 1] * behind[at + 1]) @ step.T
        behind[at] /= behind[at].sum(axis=1, keepdims=True)
    both = ahead * behind
    good = both[:, 1] / both.sum(axis=1)
    inner = np.ones(len(scores), bool)
    inner[firsts[:-1][np.diff(firsts) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * step * (local[at] * behind[at])[:, None, :]
    pairs /= np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)
    return good, (pairs * (weight[at] if weight is not None else np.ones(len(at)))[:, None, None]).sum(axis=0)


def scored(docs: DataFrame, weights: np.ndarray, moves: np.ndarray) -> DataFrame:
    """Quality of every text: ``doc_id`` and ``score`` (0 to 1, higher is better), one row per row of ``docs``.

    Only ``text`` is looked at, all of it.  Null and empty texts are one empty line
    and are scored as such.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            features, firsts, length = _lines(batch["text"])
            good, _ = marginals(features @ weights, firsts, moves)
            size = length + 1.0
            total = np.add.reduceat(good * size, firsts[:-1]) / np.add.reduceat(size, firsts[:-1])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.clip(total, 0, 1))], ["doc_id", "score"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def held_out() -> Column:
    """The fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    labels = labels.where(~held_out() & F.col("quality").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING)
    weights, moves = fit(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return scored(docs, weights, moves).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with its neighbours', the first line of each text, and the lines' bytes."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # A break ends a line and opens the next, also before the end of its text.
    owner = np.sort(np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks, side="right") - 1]), kind="stable")
    firsts = np.searchsorted(owner, np.arange(len(texts) + 1))
    ends = np.append(starts[1:], len(data))
    same = np.append(owner[1:] == owner[:-1], False)
    ends = np.where(same, ends - 1, offsets[1:][owner])
    length = ends - starts

    def share(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked)])
        return (sums[ends] - sums[starts]) / np.maximum(length, 1)

    begin, finish, _ = runs(NOT_SPACE[data], offsets)
    tokens = slice_hashes(LOWER[data], begin, finish)
    again = np.zeros(len(data), bool)
    again[begin[1:][tokens[1:] == tokens[:-1]]] = True
    word = np.zeros(len(data), bool)
    word[begin] = True
    words = share(word)
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, high, space = (data >= 48) & (data <= 57), data >= 128, ~NOT_SPACE[data]
    stop = np.isin(data, np.frombuffer(b".,;:'\"", np.uint8))
    columns = [
        np.ones(len(starts)),
        length == 0,
        np.log1p(length) / 8,
        share(upper),
        share(upper) > 0.5,
        share(digit),
        share(stop) * 5,
        share(~(upper | lower | digit | high | space | stop)) * 5,
        share(~(upper | lower | digit | high | space | stop)) > 0.05,
        words * 3,
        share(again) / np.maximum(words, 1e-9),
        share(again) > 0.4 * words,
        share(high),
    ]
    own = np.stack(columns, axis=1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1] * same[:-1, None]
    after[:-1] = own[1:] * same[:-1, None]
    return np.concatenate([own, before, after], axis=1), firsts, length


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        features, firsts, _ = _lines(batch["text"])
        offsets = pa.array((firsts * features.shape[1]).astype(np.int32))
        rows = pa.ListArray.from_arrays(offsets, pa.array(features.astype(np.float32).ravel()))
        yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int32()), batch["at"], rows], ["quality", "at", "features"])
