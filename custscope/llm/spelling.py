"""Groups of spelling variants: words one edit apart, led by the most frequent form.

Words are held in a trie whose successive levels branch by how many letters of
each letter group a word has.  One edit adds at most one letter and takes away at
most one, so the search for a word's neighbours walks down from the root with a
budget of one surplus and one deficit, and the words of the leaves that it
reaches are verified.

One edit leaves the first or the second half of a word as it was.  The unchanged
half is the root's branch and the key by which Spark deals the trie to tasks, so a
task holds a few branches, never the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custscope.llm.store import written

#: Letters and occurrences from which a word is worth grouping.
LETTERS = 6
OCCURRENCES = 5
#: How many times as frequent as a word its form must be.
RATIO = 5
#: Levels of the trie: letters are grouped by the remainder of their code.
GROUPS = 11
#: Words of one branch that are searched together; larger branches are dealt out.
BRANCH_WORDS = 50_000
#: Pairs of words that are verified at once.
PAIRS = 1 << 20


def words_in(docs: DataFrame, letters: int = LETTERS) -> DataFrame:
    """Every word of every text: ``doc_id`` and ``word``, one row per occurrence.

    A word is a run of ASCII and Latin-1 letters, at least ``letters`` long; A-Z are
    lower-cased.  Null texts have no words.
    """
    run = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{letters},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", upper, upper.lower())).otherwise(F.col("word"))
    return docs.select("doc_id", F.explode(run).alias("word")).select("doc_id", lowered.alias("word"))


def spelling_variants(words: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES, ratio: int = RATIO) -> DataFrame:
    """Group frequent words with their spelling variants.

    ``words`` has a column ``word`` with one row per occurrence; other columns,
    nulls and words that are too short or too rare are ignored.  Two words are near
    if one inserted, deleted or replaced letter turns one into the other.

    Returns one row per word: ``word``, ``n`` (occurrences), ``n_near`` (near words),
    ``form`` and ``form_n`` (the near word with most occurrences and their number,
    of equal ones the first in code-point order, if it has at least ``ratio`` times
    as many as the word; else null) and ``root`` (where following forms ends; the
    word itself if it has none).
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could run in circles")
    counted = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    counted = written(counted.where(F.col("n") >= occurrences), "counted-words")
    found = _branches(counted).mapInArrow(_search, "word string, n_near long, form string, form_n long")
    # Of the most frequent near words the first in order: the smallest pair of negated count and word.
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    leads = -F.col("best.less") >= F.col("n") * ratio
    variants = written(
        counted.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(leads, F.col("best.form")).alias("form"),
            F.when(leads, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-variants",
    )
    roots = _roots(variants.where("form is not null").select("word", F.col("form").alias("root")))
    return variants.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of every chain of forms; each round doubles how far a word looks ahead."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = written(forms.join(ahead, "root", "left"), "form-chains")
        if further.where("next is not null").isEmpty():
            return forms
        forms = further.select("word", F.coalesce("next", "root").alias("root"))


def _branches(counted: DataFrame) -> DataFrame:
    """Each word under its halves, sorted by branch: where it looks for near words, and where they find it.

    A word looks among words of its own length and those one letter longer.  Both
    lie under the halves of the shorter length, so every word is also placed there.
    Branches of more than ``BRANCH_WORDS`` words are dealt to several tasks: each
    holds a part of the words, and all look there.
    """
    length = F.length("word")

    def halves(shorter: Column, longer: bool) -> list[Column]:
        first = F.floor(shorter / 2).cast("int")
        start, end = F.substring("word", F.lit(1), first), F.substring("word", length - shorter + first + 1, length)
        return [
            F.struct(F.xxhash64(shorter, F.lit(second), half).alias("branch"), F.lit(second).alias("second"), F.lit(longer).alias("longer"))
            for second, half in ((False, start), (True, end))
        ]

    places = F.array(*halves(length, False), *halves(length - 1, True))
    placed = counted.select("word", "n", F.inline(places))
    crowded = placed.groupBy("branch").agg(F.ceil(F.count("*") / BRANCH_WORDS).alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    every = F.when(F.col("longer"), F.array(own)).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = placed.join(crowded, "branch", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    dealt = dealt.select("*", F.explode(every).alias("part")).withColumn("held", F.col("part") == own)
    return (
        dealt.select(F.xxhash64("branch", "part").alias("branch"), "second", "longer", "held", "word", "n")
        .repartition("branch")
        .sortWithinPartitions("branch")
    )


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches joined and cut so that no branch is in two of them."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        branch = batch["branch"].to_numpy()
        cut = int(np.searchsorted(branch, branch[-1]))
        if cut or (kept and kept[-1]["branch"][-1].as_py() != branch[0]):
            if whole := [*kept, batch.slice(0, cut)]:
                yield pa.Table.from_batches(whole).combine_chunks().to_batches()[0]
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks().to_batches()[0]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _whole_branches(batches):
        column = {name: batch[name].to_numpy(zero_copy_only=False) for name in ("branch", "second", "longer", "held", "n")}
        words = batch["word"].to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        length = np.array([len(word) for word in words])
        start = np.cumsum(length) - length
        order = pc.rank(batch["word"], tiebreaker="dense").to_numpy()

        pairs = []
        for a, b in _leaves(_paths(column["branch"], letters, length), ~column["longer"], column["held"]):
            near, first = _one_edit(letters, start, length, a, b)
            # An edit in the middle leaves both halves unchanged; it counts under the first half only.
            near &= (first >= length[a] // 2) != column["second"][a]
            pairs.append((a[near], b[near]))
        a, b = (np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        longer = length[b] > length[a]  # the longer word does not look for the shorter one itself
        word, near = np.append(a, b[longer]), np.append(b, a[longer])
        best = np.lexsort((order[near], -column["n"][near], word))
        word, near = word[best], near[best]
        word, at, count = np.unique(word, return_index=True, return_counts=True)
        form = near[at]
        columns = [batch["word"].take(pa.array(word)), pa.array(count), batch["word"].take(pa.array(form)), pa.array(column["n"][form])]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form", "form_n"])


def _paths(branch: np.ndarray, letters: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each word's way down the trie: its branch, then four bits per letter group, counts over 15 as 15."""
    row = np.repeat(np.arange(len(length)), length)
    counts = np.bincount(row * GROUPS + letters % GROUPS, minlength=len(length) * GROUPS).reshape(-1, GROUPS)
    path = np.cumsum(np.append(False, branch[1:] != branch[:-1]))
    for count in np.minimum(counts, 15).T:
        path = path << 4 | count
    return path


def _leaves(paths: np.ndarray, looking: np.ndarray, held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a looking word and another one in a leaf that its budget reaches.

    All words walk down together, one level at a time.  A step to a branch with one
    letter more uses up the surplus, one to a branch with one less the deficit.
    """
    members = np.flatnonzero(held)
    members = members[np.argsort(paths[members], kind="stable")]
    ordered = paths[members]
    word = np.flatnonzero(looking)
    node, surplus, deficit = paths[word] >> 4 * GROUPS, np.ones(len(word), bool), np.ones(len(word), bool)
    for level in range(GROUPS - 1, -1, -1):
        nodes = ordered >> 4 * level
        nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])] if len(nodes) else nodes
        count = paths[word] >> 4 * level & 15
        steps = []
        for step, allowed in ((0, slice(None)), (1, surplus & (count < 15)), (-1, deficit & (count > 0))):
            child = node[allowed] << 4 | count[allowed] + step
            at = np.minimum(np.searchsorted(nodes, child), len(nodes) - 1)
            there = nodes[at] == child if len(nodes) else np.zeros(len(child), bool)
            steps.append((word[allowed][there], child[there], surplus[allowed][there] & (step != 1), deficit[allowed][there] & (step != -1)))
        word, node, surplus, deficit = (np.concatenate(part) for part in zip(*steps))
    first, last = np.searchsorted(ordered, node), np.searchsorted(ordered, node, side="right")
    total = np.cumsum(last - first)
    done = 0
    while done < len(word):
        stop = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + PAIRS, side="right")))
        size = (last - first)[done:stop]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[done:stop], size)
        yield np.repeat(word[done:stop], size), members[place]
        done = stop


def _one_edit(letters: np.ndarray, start: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether ``b`` is ``a`` with one letter replaced or inserted, and how many letters both begin with."""
    first = _shared(letters, start[a], start[b], length[a], 1)
    last = _shared(letters, start[a] + length[a] - 1, start[b] + length[b] - 1, length[a], -1)
    replaced = (length[a] == length[b]) & (first + last == length[a] - 1)
    return replaced | (length[b] == length[a] + 1) & (first + last >= length[a]), first


def _shared(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters, up to ``most``, are equal from places ``a`` and ``b`` on, going by ``step``."""
    shared = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    while len(active):
        done = shared[active[0]]
        active = active[most[active] > done]
        active = active[letters[a[active] + done * step] == letters[b[active] + done * step]]
        shared[active] += 1
    return shared
