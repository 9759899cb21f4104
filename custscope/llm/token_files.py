"""Token ids in binary files with compressed document boundaries.

A file holds the ids of a run of documents as one array, and where each document
begins in it as an Elias-Fano sequence: the low bits of every boundary as they are,
the high bits in unary, about two bits more than the logarithm of a document's mean
length.  A directory of counted bits answers "where does document i begin" without
decoding what comes before.  The documents' ids are held the same way.

All numbers are little-endian.  A file consists of

    8 bytes    b"TOKENS01"
    8 x 5      bytes per token id, documents, tokens, documents without an id, lowest document id
    tokens     ids, 2 or 4 bytes each
    sequence   boundaries: where each document begins, and the end of the last
    sequence   document ids less the lowest

and a sequence of

    8 x 3      values, low bits per value, bytes of the high part
    low part   low bits of all values, packed, filled up to a byte
    high part  a 1 for every value v at bit (v >> low bits) + its number, filled up to a block of 64 bytes
    directory  8 bytes per block: ones before it
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custscope.llm.arrays import small_batches
from custscope.llm.store import written
from custscope.sources.storage import run_folder

MAGIC = b"TOKENS01"
#: Tokens from which a file is closed; a longer document has a file of its own.
FILE_TOKENS = 8_000_000
#: Tokens that a reader hands on at once.
READ_TOKENS = 1_000_000
#: Id after the last token of every document.
END = 1
#: Characters of different pieces that a worker remembers before it starts afresh, about 300 MB in all.
REMEMBERED = 12_000_000
BLOCK = 64


class Sequence:
    """A sequence of numbers in ascending order, in Elias-Fano form."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, directory: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.directory = count, low_bits, low, high, directory

    @classmethod
    def of(cls, values: np.ndarray) -> Sequence:
        """The compressed form of ascending unsigned 64-bit numbers."""
        values = values.astype(np.uint64)
        mean = int(values[-1]) // len(values) if len(values) else 0
        low_bits = max(mean.bit_length() - 1, 0)
        bits = values[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros((int(ones[-1]) // (8 * BLOCK) + 1 if len(ones) else 0) * 8 * BLOCK, bool)
        high[ones] = True
        directory = np.searchsorted(ones, np.arange(0, len(high), 8 * BLOCK)).astype("<u8")
        pack = lambda bits: np.packbits(bits.ravel().astype(bool), bitorder="little")
        return cls(len(values), low_bits, pack(bits), pack(high), directory)

    def to_bytes(self) -> bytes:
        head = struct.pack("<3Q", self.count, self.low_bits, len(self.high))
        return head + self.low.tobytes() + self.high.tobytes() + self.directory.tobytes()

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[Sequence, int]:
        """The sequence that begins at a place in a file, and the place after it."""
        count, low_bits, high = struct.unpack_from("<3Q", data, at)
        at += 24
        low = (count * low_bits + 7) // 8
        parts = (np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low))
        directory = np.frombuffer(data, "<u8", high // BLOCK, at + low + high)
        return cls(count, low_bits, *parts, directory), at + low + high + 8 * len(directory)

    def select(self, places: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        block = np.searchsorted(self.directory, places, side="right") - 1
        bits = np.unpackbits(self.high.reshape(-1, BLOCK)[block], axis=1, bitorder="little")
        nth = places - self.directory[block].astype(np.int64) + 1
        one = (np.cumsum(bits, axis=1, dtype=np.int32) >= nth[:, None]).argmax(axis=1)
        value = (block * 8 * BLOCK + one - places).astype(np.uint64) << np.uint64(self.low_bits)
        for bit in range(self.low_bits):
            at = places * self.low_bits + bit
            value |= (self.low[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(np.uint64) << np.uint64(bit)
        return value


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int = END) -> DataFrame:
    """Encode every text and write the ids to files in ``folder``, in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.  A
    null text counts as empty, and every document ends with the id ``end``.  Rows
    without an id come first; rows that share one stay apart.  ``tokenizer`` is a
    tokenizer file that all executors see, of a kind that lower-cases and drops
    blanks; special tokens in a text are ordinary text.  ``folder`` may be in any store that pyarrow can write.

    Returns the list of files, which later calls need: ``file``, ``first_token``
    (tokens in all files before it), ``documents`` and ``tokens``.  A file that is
    not in the list was left by a task that did not finish.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shape = "part int, number int, file string, documents long, tokens long"
    files = written(in_order.mapInArrow(_write(folder, tokenizer, end), shape), "token-files")
    # One row per file of millions of tokens, so that a single task adds them up.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("tokens").over(before), F.lit(0))
    return written(files.select("file", first.alias("first_token"), "documents", "tokens"), "token-file-list")


def read_tokens(files: DataFrame) -> DataFrame:
    """Read back the documents of the listed files.

    Returns one row per document: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids`` (binary, 4 bytes per id, little-endian).
    """
    shape = "doc_id long, start long, n_tokens long, ids binary"
    return files.select("file", "first_token").repartition(max(files.count(), 1)).mapInArrow(_read, shape)


def tokens_job(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of every document stand in the files written for this run, and their checksum.

    ``tokenizer_dir`` holds the tokenizer and defaults to the environment variable TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_tokens(docs, run_folder(spark, "tokens"), tokenizer)
    return read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _store(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "/", path))


class _Encoder(dict):
    """Token ids of the pieces between blanks, each encoded when it is first asked for."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.size = 0

    def encode(self, text: str) -> bytes:
        """The ids of a text; blanks separate words for this kind of tokenizer and have no ids."""
        if self.size > REMEMBERED:
            self.clear()
            self.size = 0
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(".,;:!?")
        if len(word) < len(piece) and word[-1:].isalnum():  # stops after a word are tokens of their own
            ids = self[word] + self[piece[len(word) :]]
        elif piece.isascii() and piece.isalpha() and not piece.islower():
            ids = self[piece.lower()]
        else:
            encoded = self.tokenizer.encode(piece, add_special_tokens=False)
            ids = np.array(encoded.ids, f"<u{self.width}").tobytes()
        self[piece] = ids
        self.size += len(piece)
        return ids


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """The worker's encoder: later tasks of the same worker find the pieces that earlier ones met."""
    return _Encoder(path)


def _write(folder: str, tokenizer: str, end: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer), TaskContext.get()
        store, place = _store(folder)
        last = end.to_bytes(encoder.width, "little")
        number, ids, texts = 0, [], []

        def close() -> pa.RecordBatch:
            # The attempt is part of the name, so that a repeated task never writes to the file of another.
            name = f"{task.partitionId():06}-{number:04}-{task.taskAttemptId()}.tokens"
            lengths = np.array([len(text) // encoder.width for text in texts])
            known = np.array([doc_id for doc_id in ids if doc_id is not None], np.int64)
            lowest = int(known[0]) if len(known) else 0
            store.create_dir(place, recursive=True)
            with store.open_output_stream(f"{place}/{name}") as file:
                file.write(MAGIC + struct.pack("<4Qq", encoder.width, len(ids), int(lengths.sum()), len(ids) - len(known), lowest))
                for text in texts:
                    file.write(text)
                file.write(Sequence.of(np.append(0, np.cumsum(lengths))).to_bytes())
                file.write(Sequence.of(known.view(np.uint64) - np.uint64(lowest % 2**64)).to_bytes())
            row = [[task.partitionId()], [number], [f"{folder}/{name}"], [len(ids)], [int(lengths.sum())]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                ["part", "number", "file", "documents", "tokens"],
            )

        held = 0
        for batch in small_batches(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text = encoder.encode(text) + last
                if ids and held + len(text) > FILE_TOKENS * encoder.width:
                    yield close()
                    number, ids, texts, held = number + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
        if ids:
            yield close()

    return write


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first_token in zip(batch["file"].to_pylist(), batch["first_token"].to_pylist()):
            store, place = _store(path)
            with store.open_input_stream(place) as file:
                data = memoryview(file.read())
            if data[:8] != MAGIC:
                raise ValueError(f"{path} is not a file of tokens")
            width, documents, tokens, nameless, lowest = struct.unpack_from("<4Qq", data, 8)
            ids = np.frombuffer(data, f"<u{width}", tokens, 48)
            boundaries, at = Sequence.read(data, 48 + tokens * width)
            names, _ = Sequence.read(data, at)
            start = 0
            while start < documents:
                begin = boundaries.select(np.arange(start, min(start + 1024, documents) + 1)).astype(np.int64)
                # As many documents as hold READ_TOKENS tokens, at least one.
                count = max(1, int(np.searchsorted(begin, begin[0] + READ_TOKENS, side="right")) - 1)
                begin = begin[: count + 1]
                places = np.arange(start, start + count) - nameless
                doc_ids = np.zeros(count, np.int64)
                doc_ids[places >= 0] = (names.select(places[places >= 0]) + np.uint64(lowest % 2**64)).view(np.int64)
                held = ids[begin[0] : begin[-1]].astype("<u4")
                offsets = pa.py_buffer(((begin - begin[0]) * 4).astype(np.int32))
                columns = [
                    pa.array(doc_ids, mask=places < 0),
                    pa.array(begin[:-1] + first_token),
                    pa.array(np.diff(begin)),
                    pa.Array.from_buffers(pa.binary(), count, [None, offsets, pa.py_buffer(held)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += count
