"""Packing whole documents into as few sequences as possible, with a certificate.

Pieces are dealt to parts, and each part packs its own, the longest first, into
the fullest sequence with room.  Dual-feasible functions of the lengths give the
fewest sequences that could hold a part's pieces.  A part that needs no more is
proven optimal.  The others put the pieces of all sequences with room into a
pool, optimal parts add their loosest sequence, and the pool is dealt and packed
anew for as long as that saves sequences.  Only lengths are dealt and packed; the
token ids stay where they were written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved, sorted_groups, text_slices
from reelstats.llm.tokenizing import tokenizer_file, word_encoder

#: Pieces that one task packs.
PART_PIECES = 1 << 14
#: Most exchanges between parts.
EXCHANGES = 4
#: Largest k of the rounding functions.
_ROUNDINGS = 40

_PLACED = "row long, length long, sequence_id long, offset long, loose boolean"


def fewest_sequences(counts: np.ndarray) -> int:
    """A lower bound on the sequences that hold ``counts[n]`` pieces of each length n.

    The last index is the length of a sequence.  A dual-feasible function maps
    lengths so that pieces that fit into one sequence still do; the mapped lengths
    then need no more sequences than the real ones.
    """
    size = len(counts) - 1
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > 0]
    n = counts[lengths].astype(np.int64)
    if not len(lengths):
        return 0
    best = -(-int(lengths @ n) // size)
    large = lengths > size / 2
    for least in range(1, size // 2 + 1):
        kept = lengths >= least
        # Pieces shorter than ``least`` vanish, and those that leave less room than it fill a sequence.
        filled = np.where(lengths > size - least, size, lengths)
        best = max(best, -(-int(filled[kept] @ n[kept]) // size))
        # Pieces up to half a sequence count alike, as one of the most that fit.
        most = size // least
        shares = np.where(large, most - (size - lengths) // least, 1)
        best = max(best, -(-int(shares[kept] @ n[kept]) // most))
    for k in range(1, _ROUNDINGS):
        steps, rest = np.divmod((k + 1) * lengths, size)
        rounded = np.where(rest == 0, lengths * k, steps * size)
        best = max(best, -(-int(rounded @ n) // (k * size)))
    return best


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int], list[int]]:
    """Sequence number and offset of each piece, in the given order, and the room left in each sequence."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence has room for r tokens
    numbers, offsets, left = [], [], []
    for n in lengths:
        able = rooms >> n
        if able:
            room = n + (able & -able).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = size, len(left)
            left.append(size)
        numbers.append(number)
        offsets.append(size - room)
        left[number] = room = room - n
        if room:
            by_room.setdefault(room, []).append(number)
            rooms |= 1 << room
    return numbers, offsets, left


def _pack_parts(size: int, turn: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, table in sorted_groups(batches, "part"):
            lengths, rows = table["length"].to_numpy(), table["row"].to_numpy()
            order = np.lexsort((rows, -lengths))
            lengths, rows = lengths[order], rows[order]
            numbers, offsets, left = best_fit(lengths.tolist(), size)
            left = np.array(left)
            proven = len(left) == fewest_sequences(np.bincount(lengths, minlength=size + 1))
            loose = (left == left.max()) & (np.cumsum(left == left.max()) == 1) if proven else left > 0
            loose &= left > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(lengths), pa.array(np.array(numbers) + ((turn << 56) + (int(part) << 24))),
                 pa.array(offsets, pa.int64()), pa.array(loose[numbers])],
                ["row", "length", "sequence_id", "offset", "loose"])

    return run


def _deal_and_pack(pieces: DataFrame, n: int, size: int, turn: int) -> DataFrame:
    part = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(max(1, -(-n // PART_PIECES))))
    return saved(pieces.select("row", "length", part.alias("part")).repartition("part").sortWithinPartitions("part")
                 .mapInArrow(_pack_parts(size, turn), _PLACED), "packed-pieces")


def pack_lengths(pieces: DataFrame, size: int) -> DataFrame:
    """Place pieces in sequences of at most ``size``: ``row``, ``sequence_id`` and ``offset``.

    ``pieces`` needs ``row`` (unique) and ``length`` (from 1 to ``size``).
    """
    placed = _deal_and_pack(pieces, pieces.count(), size, 0)
    done = []
    for turn in range(1, EXCHANGES + 1):
        pool = placed.where("loose")
        n, sequences, tokens = pool.agg(F.count("*"), F.count_if(F.col("offset") == 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        if sequences <= -(-tokens // size):
            break
        again = _deal_and_pack(pool, n, size, turn)
        if again.where("offset = 0").count() >= sequences:
            break
        done.append(placed.where("not loose"))
        placed = again
    return reduce(DataFrame.unionByName, [*done, placed]).select("row", "sequence_id", "offset")


def _cut_pieces(vocabulary: str, size: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = word_encoder(vocabulary), TaskContext.get().partitionId() << 36
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for first, last in text_slices(texts):
                out = []
                for doc_id, ids in zip(doc_ids[first:last], encoder.encode(texts[first:last])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        cut = ids[at : at + 4 * size]
                        out.append((row, doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut), cut))
                        row += 1
                names = ["row", "doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return run


def pack_whole_documents(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack documents into as few sequences of at most ``size`` tokens as can be found.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    document's ids are followed by ``end_id``; a null or empty text has only that
    one.  Only documents longer than a sequence are cut, into full pieces and a
    shorter last one.  Repeated rows are packed each for itself, and an empty table
    gives an empty result.  Returns one row per piece: ``doc_id``, ``piece`` (from
    0), ``start`` (ids of its document before it), ``length``, ``ids_crc32``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.
    """
    pieces = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cut_pieces(vocabulary, size, end_id),
        "row long, doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"), "document-pieces")
    return pieces.join(pack_lengths(pieces.select("row", "length"), size), "row").drop("row")


def fully_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of 4096 tokens as possible: one row per piece."""
    docs = read_table(spark, data_dir, "documents")
    return pack_whole_documents(docs, tokenizer_file("word_bpe_49k.json")).drop("ids")
