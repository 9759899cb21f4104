"""Language identification with a string kernel.

Two texts are as similar as the number of byte 1-, 2- and 3-grams that both
contain, divided by the geometric mean of what each contains: the blended
spectrum kernel on presence.  Kernel ridge regression, one language against the
rest, is fitted on a bounded sample of labelled texts, with the kernel
approximated through a set of landmark texts (Nyström).

The kernel values of many texts with all landmarks are one product of their presence
vectors with the landmarks' vectors, and their scores a product of those with the
fitted coefficients.  The two constant matrices are multiplied once, so that a batch
of texts is scored by a single matrix product.  Only grams that the landmarks hold
have a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custscope.llm.arrays import small_batches, text_bytes
from custscope.llm.store import written

#: Training texts and landmarks per language.
TRAINING = 400
LANDMARKS = 60
#: Training texts of all languages together, from which each has an equal share, but
#: at least ``FEWEST``; landmarks are in the same proportion.
ALL_TRAINING = 4_000
FEWEST = 12
#: Entries of the matrices that are multiplied at once.
ENTRIES = 4_000_000
#: Weight of the ridge penalty.
RIDGE = 1e-3
#: A text in none of the learned languages.
UNKNOWN = "und"
#: Share of the labelled texts that may score too low for their language: very short or garbled ones.
REJECTED = 0.002

LETTER = regex.compile(r"\p{L}")
#: Bytes as 7-bit symbols: letters by their lower case, everything else in ASCII as one.
SYMBOL = np.zeros(256, np.int32)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:192] = np.arange(27, 91)
SYMBOL[192:256] = 91 + np.arange(64) % 37
GRAMS = 1 << 22


def fit(labelled: DataFrame, training: int = TRAINING, landmarks: int = LANDMARKS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All languages in ``lang``, the grams that tell them apart, and a weight for every gram and language.

    Uses at most ``training`` texts of each language, fewer if there are many
    languages, chosen by a hash of the text, so the sample does not depend on the
    order of rows and copies of a text fall together.  Null languages and null or empty
    texts are ignored.
    """
    labelled = labelled.where("lang is not null and text != ''").select("lang", "text")
    # Only places are ranked; the texts themselves stay where they are until few are left.
    marks = labelled.select("lang", F.xxhash64("text").alias("at")).distinct()
    common = written(marks.groupBy("lang").count(), "languages")
    each = min(training, max(FEWEST, ALL_TRAINING // max(common.count(), 1)))
    landmarks = max(1, landmarks * each // training)
    # Hashes are spread evenly, so the least ``each`` of them lie below this share of the range,
    # and a language sends about twice as many as needed to the task that ranks them.
    below = (F.col("at") / 2.0**64 + 0.5) * F.col("count") <= 2 * each + 50
    chosen = Window.partitionBy("lang").orderBy("at")
    marks = marks.join(common, "lang").where(below).select("lang", "at", F.row_number().over(chosen).alias("turn"))
    marks = marks.where(F.col("turn") <= each).drop("turn")
    rows = labelled.withColumn("at", F.xxhash64("text")).join(F.broadcast(marks), ["lang", "at"])
    sample = rows.select("lang", "at", "text").mapInArrow(_grams, "lang string, at long, grams array<int>")
    sample = sample.dropDuplicates(["lang", "at"]).toPandas().sort_values(["lang", "at"], ignore_index=True)
    languages = sorted(sample["lang"].unique())
    if not languages:
        return [], np.zeros(0, np.int32), np.zeros((0, 0), np.float32)

    place = sample.groupby("lang").cumcount().to_numpy() < landmarks
    present = np.unique(np.concatenate(sample["grams"][place].to_list()))
    kernel = np.zeros((len(sample), int(place.sum())))
    for _, block in _presence(sample["grams"].to_list(), present):
        kernel += block @ block[place].T
    target = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    weight = 1.0 / np.maximum((target > 0).sum(axis=0), 1)[np.argmax(target, axis=1)]  # each language counts the same
    among = kernel[place]
    normal = (kernel * weight[:, None]).T @ kernel + RIDGE * (among + np.eye(len(among)))
    coefficients = np.linalg.solve(normal, (kernel * weight[:, None]).T @ target)
    weights = np.zeros((len(present), len(languages)), np.float32)
    for columns, block in _presence(sample["grams"][place].to_list(), present):
        weights[columns] = block.T @ coefficients
    return languages, present.astype(np.int32), weights


def _presence(texts: list[np.ndarray], present: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Which of the grams ``present`` each text holds, scaled to length 1, for some grams at a time."""
    held = np.concatenate(texts)
    owner = np.repeat(np.arange(len(texts)), [len(grams) for grams in texts])
    scale = np.array([len(grams) for grams in texts]) ** -0.5
    at = np.minimum(np.searchsorted(present, held), len(present) - 1)
    known = present[at] == held
    order = np.argsort(at[known], kind="stable")
    at, owner = at[known][order], owner[known][order]
    width = max(1, ENTRIES // len(texts))
    for start in range(0, len(present), width):
        columns = slice(start, min(start + width, len(present)))
        first, last = np.searchsorted(at, [columns.start, columns.stop])
        block = np.zeros((len(texts), columns.stop - columns.start), np.float32)
        block[owner[first:last], at[first:last] - start] = scale[owner[first:last]]
        yield columns, block


def identified(docs: DataFrame, languages: list[str], grams: np.ndarray, weights: np.ndarray) -> DataFrame:
    """Language of every text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), one row per row of ``docs``.

    Only ``text`` is looked at, all of it.  Null texts and texts without a letter
    get ``und`` and score 0, as does everything if no language was learned.  The
    score is the winning language's regression value, moved from -1..1 to 0..1.
    """
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    score = _score(docs.sparkSession, languages, grams, weights)
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def lowest_scores(labelled: DataFrame, languages: list[str], grams: np.ndarray, weights: np.ndarray) -> dict[str, float]:
    """The score that all but a share of ``REJECTED`` of the labelled texts reach, for each language they are taken for.

    Texts in other languages and random letters resemble no language much and
    mostly score less.  Only texts with a language in ``lang`` count.
    """
    scores = identified(labelled.where("lang is not null"), languages, grams, weights).where(F.col("lang_pred") != UNKNOWN)
    return dict(scores.groupBy("lang_pred").agg(F.percentile_approx("score", REJECTED)).collect())


def in_a_language(docs: DataFrame, languages: list[str], grams: np.ndarray, weights: np.ndarray, lowest: dict[str, float]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is in a learned language.

    That is, it has a letter and reaches its language's score in ``lowest``.  If no
    language was learned, every text with a letter stays.
    """
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.mapInArrow(_score(docs.sparkSession, languages, grams, weights, lowest), docs.schema)


def _score(spark: SparkSession, languages: list[str], grams: np.ndarray, weights: np.ndarray, lowest: dict[str, float] | None = None):
    """Scores of all rows or, given the lowest score of each language, the rows that reach it."""
    model = spark.sparkContext.broadcast((languages, grams, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, present, table = model.value
        place = np.full(GRAMS, -1, np.int32)  # where each gram stands among those with a weight
        place[present] = np.arange(len(present))
        together = max(1, ENTRIES // max(len(present), 1))
        for batch in small_batches(batches):
            best, scores = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows
            worded = [bool(names and text and LETTER.search(text)) for text in batch["text"].to_pylist()]
            texts = [(i, grams) for i, (grams, words) in enumerate(zip(_distinct_grams(batch["text"]), worded)) if words]
            for start in range(0, len(texts), together):
                some = texts[start : start + together]
                held = np.zeros((len(some), len(present)), np.float32)
                for row, (_, grams) in zip(held, some):
                    at = place[grams]
                    row[at[at >= 0]] = len(grams) ** -0.5
                for (i, _), values in zip(some, held @ table):
                    best[i] = names[int(values.argmax())]
                    scores[i] = float(np.clip((values.max() + 1) / 2, 0, 1))
            if lowest is not None:
                reached = [language != UNKNOWN and value >= lowest.get(language, 0) for language, value in zip(best, scores)]
                yield batch.filter(pa.array(reached, pa.bool_()))
            else:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
                )

    return score


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identified_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    languages, grams, weights = fit(docs.where(~held_out()))
    return identified(docs, languages, grams, weights).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def _distinct_grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """The different 1-, 2- and 3-grams of each text as numbers below GRAMS."""
    data, offsets = text_bytes(texts)
    symbols = SYMBOL[data]
    latest = np.zeros(GRAMS, np.int32)
    for start, end in zip(offsets[:-1], offsets[1:]):
        one = symbols[start:end]
        two = one[:-1] << 7 | one[1:]
        three = two[:-1] << 7 | one[2:]
        # A 1 above the symbols keeps grams of different lengths apart.
        grams = np.concatenate([one | 1 << 7, two | 1 << 14, three | 1 << 21])
        order = np.arange(len(grams), dtype=np.int32)
        latest[grams] = order
        yield grams[latest[grams] == order]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        grams = pa.array([np.sort(g) for g in _distinct_grams(batch["text"])], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["lang"], batch["at"], grams], ["lang", "at", "grams"])
