"""Byte-level byte-pair encoding and decoding with a given vocabulary of ranks.

Texts are split into pieces, and every distinct piece is encoded once per task.
New pieces of similar length form one padded matrix of token ids; in each round
every row merges its leftmost pair of minimum rank, found by a hashed lookup of
the pair, and closes the gap.  Pieces too long for a matrix are merged in the
same order with a heap.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custscope.llm.arrays import small_batches

#: How a text is cut into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces up to this many bytes are merged in matrices.
MATRIX_BYTES = 64
#: Characters of distinct pieces that a task remembers before it starts afresh.
REMEMBERED = 2_000_000
#: Rank of a pair that the vocabulary cannot merge.
NEVER = np.iinfo(np.int32).max


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a ``.tiktoken`` rank file, by rank."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(ranked, key=lambda pair: int(pair[1]))]


class Codec:
    """Encodes and decodes pieces of bytes with one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.single = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        self._fill_pairs()

    def _fill_pairs(self) -> None:
        """An open-addressed table from pairs of token ids to the id of their concatenation."""
        keys, merged = [], []
        for whole, token in enumerate(self.tokens):
            for cut in range(1, len(token)):
                left, right = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(whole)
        self.mask = (1 << (2 * len(keys)).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.merged = np.full(self.mask + 1, NEVER, np.int32)
        left, whole = np.array(keys, np.int64), np.array(merged, np.int32)
        slot = self._slot(left)
        self.probes = 0
        while len(left):  # each turn seats one key per free slot; the others move on by one
            self.probes += 1
            free = self.keys[slot] < 0
            self.keys[slot[free]] = left[free]
            seated = self.keys[slot] == left
            self.merged[slot[seated]] = whole[seated]
            left, whole, slot = left[~seated], whole[~seated], (slot[~seated] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(30)).astype(np.int64) & self.mask

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair merges into, or NEVER."""
        keys = (left << 32 | right).ravel()
        found = np.full(len(keys), NEVER, np.int32)
        todo = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slot = self._slot(keys[todo])
        for _ in range(self.probes):
            held = self.keys[slot]
            hit = held == keys[todo]
            found[todo[hit]] = self.merged[slot[hit]]
            go_on = ~hit & (held >= 0)
            todo, slot = todo[go_on], (slot[go_on] + 1) & self.mask
            if not len(todo):
                break
        return found.reshape(left.shape)

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each non-empty piece."""
        out: list[list[int]] = [[]] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.rank.get(piece)) is not None:
                out[i] = [whole]
            elif len(piece) > MATRIX_BYTES:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) + 7) // 8 * 8, []).append(i)
        for width, members in buckets.items():
            padded = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in members), np.uint8).reshape(-1, width)
            length = np.array([len(pieces[i]) for i in members])
            ids = np.where(np.arange(width) < length[:, None], self.single[padded], -1)
            for i, row in zip(members, self._merge_rows(ids)):
                out[i] = row[row >= 0].tolist()
        return out

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row to the end; rows are padded with -1 on the right."""
        active = np.arange(len(ids))
        columns = np.arange(ids.shape[1])
        while len(active):
            rows = ids[active]
            ranks = self.pair_ranks(rows[:, :-1], rows[:, 1:])
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            going = best < NEVER
            active, rows, at, best = active[going], rows[going], at[going], best[going]
            source = columns + (columns > at[:, None])
            rows = np.take_along_axis(np.pad(rows, ((0, 0), (0, 1)), constant_values=-1), source, axis=1)
            rows[np.arange(len(rows)), at] = best
            ids[active] = rows
        return ids

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, in time that grows almost in proportion to it."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = [*range(1, len(piece)), -1], [*range(-1, len(piece) - 1)]
        heap = [(r, i, piece[i : i + 2]) for i in range(len(piece) - 1) if (r := self.rank.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j < 0 or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (r := self.rank.get(pair := parts[k] + parts[after[k]])) is not None:
                    heapq.heappush(heap, (r, k, pair))
        return [self.rank[part] for part in parts if part is not None]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def encoded(docs: DataFrame, ranks_path: str, keep_ids: bool = True) -> DataFrame:
    """Encode the text of every document, then decode the ids again.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by a space), ``decoded_sha256`` (of the decoded bytes)
    and, unless ``keep_ids`` is false, ``ids`` (array of integers).  A null text
    counts as empty: no tokens, digests of nothing.  No special tokens are used.

    The driver reads the rank file and sends it to the executors once.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    shape = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, split = Codec(ranks.value), regex.compile(PATTERN)
        ids_of: dict[str, str] = {}
        bytes_of: dict[str, bytes] = {}
        remembered = 0
        for batch in small_batches(batches):
            texts = [split.findall(text or "") for text in batch["text"].to_pylist()]
            if remembered > REMEMBERED:
                ids_of.clear()
                bytes_of.clear()
                remembered = 0
            new = list(set().union(*texts).difference(ids_of))
            remembered += sum(map(len, new))
            for piece, ids in zip(new, codec.encode([piece.encode() for piece in new])):
                ids_of[piece], bytes_of[piece] = " ".join(map(str, ids)), codec.decode(ids)
            rows = [(" ".join(map(ids_of.__getitem__, pieces)), b"".join(map(bytes_of.__getitem__, pieces))) for pieces in texts]
            columns = [
                batch["doc_id"],
                pa.array([ids.count(" ") + 1 if ids else 0 for ids, _ in rows], pa.int64()),
                pa.array([hashlib.sha256(ids.encode()).hexdigest() for ids, _ in rows]),
                pa.array([hashlib.sha256(data).hexdigest() for _, data in rows]),
            ]
            if keep_ids:
                columns.append(pa.array([np.fromstring(ids, np.int32, sep=" ") for ids, _ in rows], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in shape.split(", ")])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, shape)


def encoded_job(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for every document.

    ``tokenizer_dir`` holds the rank file and defaults to the environment
    variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encoded(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks, keep_ids=False)
