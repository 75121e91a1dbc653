"""Packing documents into fixed-length training sequences by the sum-of-squares rule.

Full windows are cut from each document first.  The rest of it goes to the fill
level that keeps the squared counts of partly filled windows smallest, so that
no fill level piles up and most windows close exactly.  Windows still open at
the end of a task are joined and cut anew, the last one into lengths that are
powers of two, so that no padding is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, text_slices
from reelstats.llm.tokenizing import tokenizer_file, word_encoder

#: A document's part: doc_id, tokens of the document before it, its ids, tokens of the document.
Piece = tuple[int, int, bytes, int]
#: Open windows that a task holds before it joins them.
MOST_OPEN = 4096
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _cut(piece: Piece, n: int) -> tuple[Piece, Piece]:
    doc_id, start, ids, total = piece
    return (doc_id, start, ids[: 4 * n], total), (doc_id, start + n, ids[4 * n :], total)


class Packer:
    """Fills windows of ``size`` tokens; ``closed`` collects finished ones."""

    def __init__(self, size: int):
        self.size = size
        self.closed: list[list[Piece]] = []
        self._counts = np.zeros(size + 1, np.int64)
        self._open: list[list[list[Piece]]] = [[] for _ in range(size)]

    def add(self, doc_id: int, ids: bytes) -> None:
        """Place one document, given as little-endian unsigned 32-bit ids."""
        rest: Piece = (doc_id, 0, ids, len(ids) // 4)
        while len(rest[2]) >= 4 * self.size:
            full, rest = _cut(rest, self.size)
            self.closed.append([full])
        if rest[2]:
            self._place(rest, len(rest[2]) // 4)
        if self._counts.sum() > MOST_OPEN:
            self.join_open()

    def _place(self, piece: Piece, n: int) -> None:
        counts = self._counts
        # Change of the sum of squares for each fill level that the piece fits on.
        change = 2 * (counts[n:] - counts[: self.size + 1 - n]) + 2
        change[-1] = 1 - 2 * counts[self.size - n]  # fills the window up
        change[0] = 2 * counts[n] + 1  # opens a new one
        free = counts[: self.size + 1 - n] > 0
        free[0] = True
        change = np.where(free, change, np.iinfo(np.int64).max)
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # ties: the fullest
        window = self._open[level].pop() if level else []
        counts[level] -= level > 0
        window.append(piece)
        if level + n == self.size:
            self.closed.append(window)
        else:
            self._open[level + n].append(window)
            counts[level + n] += 1

    def join_open(self) -> None:
        """Close every open window: join them, cut full ones, then powers of two."""
        pieces = [p for windows in self._open for w in windows for p in w]
        left = sum(len(p[2]) // 4 for p in pieces)
        self._open = [[] for _ in range(self.size)]
        self._counts[:] = 0
        pieces.reverse()
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            window: list[Piece] = []
            while room:
                piece = pieces.pop()
                if len(piece[2]) // 4 > room:
                    piece, rest = _cut(piece, room)
                    pieces.append(rest)
                room -= len(piece[2]) // 4
                window.append(piece)
            self.closed.append(window)


def _pack(vocabulary: str, size: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(vocabulary), Packer(size)
        next_id = TaskContext.get().partitionId() << 36

        def closed() -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for window in packer.closed:
                offset = 0
                for doc_id, start, ids, total in window:
                    rows.append((doc_id, start, len(ids) // 4, ids, total, next_id, offset))
                    offset += len(ids) // 4
                next_id += 1
            packer.closed = []
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)

        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for first, last in text_slices(texts):
                for doc_id, tokens in zip(ids[first:last], encoder.encode(texts[first:last])):
                    packer.add(doc_id, tokens + end)
                yield closed()
        packer.join_open()
        yield closed()
    return run


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``size``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    document's ids are followed by ``end_id``; a null or empty text has only
    that one.  Returns one row per piece: ``doc_id``, ``start`` (ids of its
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (position in the sequence).
    Every id lies in exactly one piece.  A sequence is full or as long as a power
    of two.  Each input partition is packed by itself, in row order.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack(vocabulary, size, end_id), _SCHEMA)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece."""
    return piece_digests(pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")))
