"""Personal data, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form.  Other words can reveal them: a project name that only ever shares a document
with one address is as good as the address.  How strongly a term reveals a protected
value is estimated over the whole corpus, as the pointwise mutual information
between the term's occurrence in a document and the value's, relative to its
greatest possible value.  Terms above the disclosure threshold are marked
wherever they occur, and are generalised in the redacted text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custscope.llm.arrays import ALPHANUMERIC, run_hashes, small_batches, words
from custscope.llm.store import membership, passing, written

KINDS = ("email", "ip", "card", "phone", "term")

#: Words on either side of a term that make up its surroundings, which are the same in copies of a text.
NEARBY = 4
#: Different surroundings in which a term and a value must have met.
SURROUNDINGS = 3
#: Share of the greatest possible mutual information from which a term discloses.
DISCLOSURE = 0.9
#: Slots, as a power of two, of the tables that hold how frequent terms and values are.
SLOT_BITS = 22

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Pairs of a value and a term that a task hands on at once.
PAIRS = 1 << 20

FOUND = "doc_id {id}, spans array<struct<start:int,rank:int,end:int>>, hits array<struct<term:long,start:int,end:int>>, text string"


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data and of the terms that disclose it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id``, ``spans``, an array of ``start``, ``rank``
    (place in ``KINDS``) and ``end`` in code points, end exclusive, sorted, and
    ``text``, in which the kind stands in place of every span, as in ``[email]``.
    Matches of a kind are leftmost and do not overlap; those with an IP part over
    255, a wrong number of digits or a wrong check digit are dropped.  Null and
    empty texts have no spans and stay as they are.
    """
    disclosing = written(_disclosing_terms(docs), "disclosing-terms")
    shape = FOUND.format(id=docs.select("doc_id").schema[0].dataType.simpleString())
    found = written(docs.select("doc_id", "text").mapInArrow(_find(membership(disclosing)), shape), "personal-data")
    # Only documents with a word that may disclose something still need a join.
    clear = found.where(F.size("hits") == 0).select("doc_id", "spans", "text")
    # Rows of a written table keep their order within a file, so this numbers them the same way each time.
    marked = found.where(F.size("hits") > 0).select(F.struct("_metadata.file_path", "_metadata.row_index").alias("row"), "*")
    hits = marked.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    terms = hits.join(disclosing, "term").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(KINDS.index("term")).alias("rank"), "end")).alias("terms")
    )
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    marked = marked.join(terms, "row", "left").select(
        "doc_id", F.array_sort(F.concat("spans", F.coalesce("terms", nothing))).alias("spans"), "text"
    )
    return clear.union(marked.mapInArrow(_redact, marked.schema))


def _disclosing_terms(docs: DataFrame) -> DataFrame:
    """Hashes (``term``) of the words that disclose some value, from all words of the documents that hold one."""
    holders = docs.select("text").mapInArrow(_hold, "text string, values array<long>")
    # Copies of a text have the same surroundings, so each text is looked at once and counts as often as it occurs.
    holders = written(holders.groupBy("text").agg(F.first("values").alias("values"), F.count("*").alias("copies")), "texts-with-values")
    values = holders.select(F.explode("values").alias("value"), "copies").groupBy("value")
    values = values.agg(F.sum("copies").alias("with_value"), F.count("*").alias("texts")).where(F.col("texts") >= SURROUNDINGS)
    values = written(values.drop("texts"), "repeated-values")
    counts = docs.select("text").mapInArrow(_count, "term long, n long").groupBy("term").agg(F.sum("n").alias("with_term"))
    counts = written(counts.where(F.col("with_term") >= SURROUNDINGS), "repeated-terms")
    total = docs.count()
    wanted = _wanted_levels(_levels(values, "value", "with_value"), total)
    pairs = holders.mapInArrow(_meet(wanted, _levels(counts, "term", "with_term")), "value long, term long, around long, copies long")
    met = pairs.groupBy("value", "term").agg(F.sum("copies").alias("both"), F.count_distinct("around").alias("surroundings"))
    met = met.where(F.col("surroundings") >= SURROUNDINGS)
    chance = F.col("with_value") / total * F.col("with_term") / total
    share = F.col("both") / total
    # Mutual information over its greatest value, 1 where term and value only occur together.
    strong = (share < 1) & (F.log(share / chance) / -F.log(share) >= DISCLOSURE)
    return met.join(values, "value").join(counts, "term").where(strong).select("term").distinct()


def _levels(counts: DataFrame, key: str, n: str) -> np.ndarray:
    """For every slot of the hashes in ``key`` a bit per power of two that a count ``n`` there has reached last."""
    rows = (
        counts.groupBy(F.shiftrightunsigned(key, 64 - SLOT_BITS).cast("int").alias("slot"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, least(length(bin({n})) - 1, 31))")).alias("levels"))
        .toPandas()
    )
    levels = np.zeros(1 << SLOT_BITS, np.uint32)
    levels[rows["slot"].to_numpy(np.int64)] = rows["levels"].to_numpy(np.int64).astype(np.uint32)
    return levels


def _wanted_levels(values: np.ndarray, total: int) -> np.ndarray:
    """For every slot of values the levels of the terms that can disclose one: the others are too frequent or too rare."""
    wanted = np.zeros_like(values)
    rarity = lambda n: np.log(max(total / n, 1))
    for i in range(32):
        fits = 0
        for j in range(32):
            low, high = sorted((i, j))
            if low == high or rarity(2**high) >= DISCLOSURE * rarity(2 ** (low + 1) - 1) - 1e-9:
                fits |= 1 << j
        wanted[(values >> np.uint32(i) & np.uint32(1)) > 0] |= np.uint32(fits)
    return wanted


def redacted(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """``text`` with every span of (start, rank, end) replaced by its kind, as in ``[email]``; overlaps merge into the first."""
    if text is None:
        return None
    out, at = [], 0
    for start, rank, end in sorted(spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[rank]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and places of personal data and disclosing terms in every document."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.rank), s.start, s.end)), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s.rank == i)).cast("long")
    base = F.filter("spans", lambda s: s.rank < KINDS.index("term"))
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.col("text").alias("redacted_text"),
    )


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, each from the domain back to where its local part begins, in time proportional to the text."""
    done = 0
    for domain in DOMAIN.finditer(text):
        start = at = domain.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            yield start, domain.end()
            done = domain.end()


def _valid_card(match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, rank and end of everything that has the form of personal data, sorted."""
    spans = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and _valid_card(m[0])]
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with spaces in place of every span."""
    out, at = [], 0
    for start, _, end in spans:
        if end > at:
            start = max(start, at)
            out += [text[at:start], " " * (end - start)]
            at = end
    return "".join([*out, text[at:]])


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts that hold protected values, without them, and the different values of each."""
    for batch in small_batches(batches):
        texts, values = [], []
        for text in batch["text"].to_pylist():
            if found := base_spans(text) if text else []:
                texts.append(_blanked(text, found))
                values.append(sorted({_hash(f"{rank}:{text[start:end].lower()}") for start, rank, end in found}))
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(values, pa.list_(pa.int64()))], ["text", "values"])


def _meet(wanted: np.ndarray, levels: np.ndarray):
    """Pair each value with the different words of its text that are about as frequent."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, firsts = words(batch["text"], ALPHANUMERIC)
            pairs, held = [], 0
            for i, (values, copies) in enumerate(zip(batch["values"].to_pylist(), batch["copies"].to_pylist())):
                values = np.array(values, np.int64)
                fitting = wanted[_slots(values.view(np.uint64))]
                if not fitting.any():
                    continue
                own = hashes[firsts[i] : firsts[i + 1]]
                terms, at = np.unique(own, return_index=True)
                around = run_hashes(np.pad(own, NEARBY), 2 * NEARBY + 1)[at]
                level = levels[_slots(terms)]
                for value, fits in zip(values[fitting > 0], fitting[fitting > 0]):
                    near = (level & fits) > 0
                    count = int(near.sum())
                    pairs.append((np.full(count, value), terms[near].view(np.int64), around[near].view(np.int64), np.full(count, copies)))
                    held += count
                    if held > PAIRS:
                        yield _pairs(pairs)
                        pairs, held = [], 0
            if pairs:
                yield _pairs(pairs)

    return meet


def _pairs(pairs: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*pairs)], ["value", "term", "around", "copies"])


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the kind of every span in its place in the text."""
    for batch in small_batches(batches):
        spans = [[(s["start"], s["rank"], s["end"]) for s in found] for found in batch["spans"].to_pylist()]
        texts = [redacted(text, found) for text, found in zip(batch["text"].to_pylist(), spans)]
        yield batch.set_column(2, "text", pa.array(texts, pa.string()))


def _find(bits: np.ndarray):
    """Spans of protected values, and the words outside them whose hash passes a filter.

    The text comes without the values, unless such words are still to be judged.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())]))
    hit = pa.list_(pa.struct([("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [(text or "", base_spans(text) if text else []) for text in batch["text"].to_pylist()]
            texts = [_blanked(text, spans) for text, spans in found]
            hashes, firsts = words(pa.array(texts, pa.string()), ALPHANUMERIC)
            passed = passing(bits, hashes)
            hits = []
            for text, a, b in zip(texts, firsts[:-1], firsts[1:]):
                places = zip(hashes[a:b].view(np.int64), passed[a:b], WORD.finditer(text)) if passed[a:b].any() else ()
                hits.append([{"term": int(term), "start": m.start(), "end": m.end()} for term, wanted, m in places if wanted])
            spans = [[{"start": s, "rank": r, "end": e} for s, r, e in spans] for _, spans in found]
            texts = [text if unsure or not own else redacted(text, own) for text, unsure, (_, own) in zip(batch["text"].to_pylist(), hits, found)]
            columns = [batch["doc_id"], pa.array(spans, span), pa.array(hits, hit), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "hits", "text"])

    return find


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the texts that hold each word."""
    for batch in small_batches(batches):
        hashes, firsts = words(batch["text"], ALPHANUMERIC)
        owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        once = np.ones(len(hashes), bool)
        once[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        terms, n = np.unique(hashes[once], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n.astype(np.int64))], ["term", "n"])
