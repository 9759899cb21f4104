"""Removal of passages that repeat, as sliding spans of sentences.

Every run of a few consecutive sentences is hashed, the hashes are joined over
all documents, and sentences covered by a span that an earlier document, or an
earlier place in the same document, already has are removed.  Only hashes leave
the tasks that read the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custscope.llm.arrays import ALPHANUMERIC, LOWER, NOT_SPACE, mixed, runs, slice_hashes, small_batches, text_bytes
from custscope.llm.store import attached, written

#: Fewest sentences and fewest words of a span; less is a stock phrase.
SENTENCES = 2
WORDS = 25
#: Of this many consecutive words, the one with the smallest hash also ends a sentence.
#: Equal passages are cut at the same words, wherever they begin, and no sentence is
#: longer.  Of a shared run of 51 words, at least 26 lie between its first and its last
#: common cut, which hold a span of 25 in whole sentences.
CUT_WORDS = 13

SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[[ord(c) for c in ".!?"]] = True


def without_repeated_spans(docs: DataFrame, sentences: int = SENTENCES, min_words: int = WORDS) -> DataFrame:
    """Remove sentences inside spans that occurred before.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.  A
    sentence ends after ``.``, ``!`` or ``?`` followed by white space, or at a
    line end, and after the word with the smallest hash of every ``CUT_WORDS``
    consecutive ones.  From every sentence a span runs on, and to every sentence one runs up, until it has
    ``sentences`` sentences and ``min_words`` words.  Spans are equal if their
    words are, ignoring ASCII case and punctuation.  Of equal spans the one in the
    document with the smallest id, and there the first, stays whole.

    Returns one row per row of ``docs``: ``doc_id``, ``n_sentences``,
    ``n_removed``, ``removed`` (array of start and end byte offsets in the text)
    and ``text`` without them.  Null texts stay null and empty ones empty, with no
    sentences.  Of rows that share an id, or have none, each loses only what
    another id had before or what it repeats itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where("doc_id is not null")
    # Dealt by span once: the earliest copies and the join with them read the same exchange.
    spans = named.mapInArrow(_spans(sentences, min_words), "doc_id long, span long")
    spans = spans.where("doc_id is not null and span is not null").repartition("span")
    first = spans.groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeated = written(spans.join(first.drop("last"), "span").where("doc_id > first").select("doc_id", "span"), "repeated-spans")
    repeated = repeated.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    shape = "doc_id long, n_sentences long, n_removed long, removed array<struct<start:long,end:long>>, text string"
    return attached(texts, repeated, "doc_id").mapInArrow(_cut(sentences, min_words), shape)


def without_repeated_spans_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return without_repeated_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def _sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes, word counts and hashes of all sentences, the first sentence of each text, and the texts' offsets."""
    data, offsets = text_bytes(texts)
    starts, ends, owner = runs(ALPHANUMERIC[data], offsets)
    tokens = slice_hashes(LOWER[data], starts, ends)
    stop = np.zeros(len(data) + 1, np.int64)
    mark = SENTENCE_END[data]
    mark[:-1] &= ~NOT_SPACE[data[1:]]
    np.cumsum(mark | (data == 10), out=stop[1:])
    if not len(starts):
        return *[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), offsets
    opens = np.ones(len(starts), bool)
    opens[1:] = (stop[starts[1:]] > stop[ends[:-1]]) | (owner[1:] != owner[:-1]) | _least_of_neighbours(tokens, owner)[:-1]
    first_word = np.flatnonzero(opens)
    counts = np.diff(np.append(first_word, len(starts)))
    place = np.arange(len(starts)) - np.repeat(first_word, counts)
    hashes = mixed(np.add.reduceat(mixed(tokens + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first_word))
    begin = starts[first_word]
    firsts = np.searchsorted(owner[first_word], np.arange(len(texts) + 1))
    finish = np.append(begin[1:], len(data))
    last = firsts[1:][np.diff(firsts) > 0] - 1
    finish[last] = offsets[1:][np.diff(firsts) > 0]
    return begin, finish, counts, hashes, firsts, offsets


def _least_of_neighbours(tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words have the smallest hash of some ``CUT_WORDS`` consecutive words of their text."""
    least = np.zeros(len(tokens), bool)
    count = len(tokens) - CUT_WORDS + 1
    if count < 1:
        return least
    smallest = tokens[:count].copy()
    for i in range(1, CUT_WORDS):
        np.minimum(smallest, tokens[i : i + count], out=smallest)
    within = owner[:count] == owner[CUT_WORDS - 1 :]
    for i in range(CUT_WORDS):
        least[i : i + count] |= within & (tokens[i : i + count] == smallest)
    return least


def _span_list(
    counts: np.ndarray, hashes: np.ndarray, firsts: np.ndarray, sentences: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First sentence, sentence after the last, and hash of every span, in order."""
    words = np.concatenate([[0], np.cumsum(counts)])
    each = np.arange(len(counts))
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    onward = np.maximum(np.searchsorted(words, words[:-1] + min_words), each + sentences)
    ahead = onward <= firsts[1:][text]
    back = np.minimum(np.searchsorted(words, words[1:] - min_words, side="right") - 1, each + 1 - sentences)
    behind = back >= firsts[:-1][text]
    packed = np.unique(np.append(each[ahead], back[behind]) << 32 | np.append(onward[ahead], each[behind] + 1))
    start, end = packed >> 32, packed & 0xFFFFFFFF
    return start, end, slice_hashes(hashes, start, end).view(np.int64)


def _spans(sentences: int, min_words: int):
    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            _, _, counts, hashes, firsts, _ = _sentences(batch["text"])
            start, _, spans = _span_list(counts, hashes, firsts, sentences, min_words)
            owner = np.searchsorted(firsts, start, side="right") - 1
            order = np.argsort(spans, kind="stable")
            spans, owner = spans[order], owner[order]
            once = np.ones(len(spans), bool)  # each span of a text counts once
            once[1:] = (spans[1:] != spans[:-1]) | (owner[1:] != owner[:-1])
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)[owner[once]]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans[once])], ["doc_id", "span"])

    return hash_spans


def _cut(sentences: int, min_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            begin, finish, counts, hashes, firsts, offsets = _sentences(batch["text"])
            start, end, spans = _span_list(counts, hashes, firsts, sentences, min_words)
            bounds = np.searchsorted(start, firsts)
            rows = []
            for i, (text, known) in enumerate(zip(batch["text"].to_pylist(), batch["spans"].to_pylist())):
                a, b = firsts[i], firsts[i + 1]
                own = slice(bounds[i], bounds[i + 1])
                again = np.ones(own.stop - own.start, bool)
                again[np.unique(spans[own], return_index=True)[1]] = False
                if known:
                    again |= np.isin(spans[own], np.array(known, np.int64))
                if not again.any():
                    rows.append((int(b - a), 0, [], text))
                    continue
                change = np.zeros(b - a + 1, np.int64)
                np.add.at(change, start[own][again] - a, 1)
                np.add.at(change, end[own][again] - a, -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                holes = [(int(begin[a + s] - offsets[i]), int(finish[a + e - 1] - offsets[i])) for s, e in edges.reshape(-1, 2)]
                raw, kept, at = text.encode(), [], 0
                for opening, close in holes:
                    kept.append(raw[at:opening])
                    at = close
                text = b"".join([*kept, raw[at:]]).decode()
                rows.append((int(b - a), int(gone.sum()), [{"start": s, "end": e} for s, e in holes], text))
            total, removed, holes, text = zip(*rows)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(holes, span), pa.array(text, pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_sentences", "n_removed", "removed", "text"])

    return cut
