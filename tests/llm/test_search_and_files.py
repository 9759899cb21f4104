"""Spelling variants, token files and ranked search against plain versions on small made-up texts."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from custscope.llm import ranking, spelling, token_files
from tests.llm.texts import ODD, by_id, paragraph, table


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _variants(counts: dict[str, int]) -> dict[str, tuple]:
    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    beside = {a: [b for b in counts if near(a, b)] for a in counts}
    form = {}
    for word, others in beside.items():
        if others and counts[best := min(others, key=lambda w: (-counts[w], w))] >= 5 * counts[word]:
            form[word] = best
    found = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        found[word] = (counts[word], len(beside[word]), form.get(word), counts.get(form.get(word)), root)
    return found


@pytest.mark.parametrize("branch_words", [spelling.BRANCH_WORDS, 3])
def test_variants_equal_all_pairs(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    rng = random.Random(8)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 8))): rng.choice([5, 6, 30]) for _ in range(250)}
    counts |= {"separate": 900, "seperate": 150, "seperat": 30, "xeperat": 5, "y" * 400: 30, "y" * 401: 5, "漢字漢字漢字": 25, "漢字漢字漢": 9}
    rows = [(word, None) for word, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1), ("rarely", 1), *[("short", 1)] * 9]
    counts.pop("漢字漢字漢")
    words = spark.createDataFrame(rows, "word string, n int")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(words).collect()}
    assert found == _variants(counts)
    assert found["xeperat"][4] == found["seperate"][4] == "separate"


def test_words_are_whole_runs_of_letters(spark):
    texts = [*ODD, "Élan VITAL-naïveté x1separate2 ÀÉÎÕÜß short", "MIXED mixedCase"]
    found = collections.Counter((r.doc_id, r.word) for r in spelling.words_in(table(spark, texts)).collect())
    runs = [(i, _lower(run)) for i, text in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    assert found == collections.Counter(run for run in runs if len(run[1]) >= 6)
    assert spelling.spelling_variants(spelling.words_in(table(spark, []))).count() == 0


def test_compressed_sequences_give_back_every_value():
    rng = np.random.default_rng(1)
    spread = np.sort(rng.integers(0, 2**63, 1000))
    for values in ([], [0], [5] * 9, spread.tolist(), np.sort(rng.integers(0, 50, 5000)).tolist(), [0, 2**64 - 1], [7, 10**6]):
        packed = token_files.Sequence.of(np.array(values, np.uint64)).to_bytes()
        sequence, end = token_files.Sequence.read(memoryview(b"head" + packed), 4)
        places = rng.permutation(len(values))
        assert end == len(packed) + 4
        assert sequence.select(places).tolist() == [values[i] for i in places]
    assert len(token_files.Sequence.of(np.arange(0, 10**7, 1000)).to_bytes()) * 8 < 10**4 * 13  # a table of 64-bit numbers has 64


@pytest.mark.parametrize("file_tokens", [token_files.FILE_TOKENS, 700])
def test_token_files_give_back_what_the_tokenizer_makes(spark, scratch, monkeypatch, file_tokens):
    monkeypatch.setattr(token_files, "FILE_TOKENS", file_tokens)
    rng = random.Random(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's  don't\tstop\r\n<|endoftext|> 12,5 é ́x", *[paragraph(rng, 5) for _ in range(30)]]
    ids = [None, *range(-5, len(texts) - 7), 2**62]
    docs = spark.createDataFrame([(i, text, 1) for i, text in zip(ids, texts)], "doc_id long, text string, tokens int")
    folder = str(scratch / f"tokens-{file_tokens}")
    files = token_files.write_tokens(docs, folder, path)
    found = by_id(token_files.read_tokens(files))
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    for doc_id, text in zip(ids, texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == expected, doc_id
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(expected))
        start += len(expected)
    assert len(found) == len(texts) and (files.count() > 5) == (file_tokens == 700)
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), folder, path)).count() == 0


def test_checksums_cover_ids_of_four_bytes(spark, scratch):
    docs = spark.createDataFrame([(2, "two words"), (1, None)], "doc_id long, text string")
    docs.write.parquet(str(scratch / "checksums" / "documents.parquet"))
    found = by_id(token_files.tokens_job(spark, str(scratch / "checksums")))
    assert tuple(found[1]) == (1, 0, 1, zlib.crc32(b"\1\0\0\0"))
    assert (found[2].start, found[2].n_tokens) == (1, 3)


def _ranking(texts: list[str | None], items: dict[int, str], top: int) -> list[tuple]:
    terms = lambda text: collections.Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text)))
    docs = {i: held for i, text in enumerate(texts) if (held := terms(text))}
    size, total = len(docs), sum(held.total() for held in docs.values())
    holders = collections.Counter(term for held in docs.values() for term in held)
    found = []
    for item, text in items.items():
        scores = {}
        for i, held in docs.items():
            m = 75 + 25 * held.total() * size // total
            for term, n in terms(text).items():
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * holders[term] + 1)))
                scores[i] = scores.get(i, 0) + n * weight * (10**9 * held[term] // (1000 * held[term] + 12 * m))
        best = sorted((-score, i) for i, score in scores.items() if score)[:top]
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    return found


@pytest.mark.parametrize("bucket, block", [(ranking.BUCKET, ranking.BLOCK_TERMS), (8, 60)])
def test_ranking_equals_all_scores(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(ranking, "BUCKET", bucket)
    monkeypatch.setattr(ranking, "BLOCK_TERMS", block)
    rng = random.Random(6)
    common = [paragraph(rng, 1) for _ in range(12)]
    texts = [*ODD, *[" ".join(rng.choices(common, k=rng.randint(1, 6))).upper() for _ in range(150)]]
    texts += texts[20:40]  # equal scores
    items = {i: f"{common[i]} {common[i]} {paragraph(rng, 1)}" for i in range(8)} | {8: "word ❄ one", 9: "unheard", 10: "", 11: None}
    rows = [*items.items(), (0, items[0]), (None, "word")]
    found = ranking.ranked(table(spark, texts), spark.createDataFrame(rows, "item_id long, text string"), top=5)
    assert sorted(map(tuple, found.collect())) == _ranking(texts, items, 5)


def test_ranking_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranking.ranked(table(spark, []), items).count() == 0
    assert ranking.ranked(table(spark, ODD), items.limit(0)).count() == 0
