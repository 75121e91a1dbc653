"""Token-id files of compressed planes.

A file holds, in this order: the magic bytes; the ids in chunks of ``CHUNK``,
each transposed into byte or bit planes that are compressed one by one with
zstandard; the document table (ids and lengths, compressed); the index, as JSON,
with each chunk's offset, id count and plane sizes; and the index's offset as an
unsigned 64-bit number.  High planes of token ids are nearly constant and take
almost no space.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved, text_slices
from reelstats.llm.tokenizing import tokenizer_file, word_encoder
from reelstats.session import work_dir

MAGIC = b"IDPLANE1"
CHUNK = 1 << 17


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """Planes of 1 or 8 bits of unsigned 32-bit ids, the lowest byte's first."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        columns = np.unpackbits(columns, axis=1)
        return [np.packbits(column).tobytes() for column in columns.T]
    return [column.tobytes() for column in columns.T]


def from_planes(planes: list[bytes], n: int, bits: int) -> np.ndarray:
    """The ``n`` ids that ``to_planes`` split."""
    columns = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if bits == 1:
        columns = np.packbits(np.unpackbits(columns, axis=1, count=n), axis=0)
    return np.ascontiguousarray(columns.T).view("<u4").ravel()


class TokenFileWriter:
    """Writes one file; documents are given in order."""

    def __init__(self, out, bits: int = 8):
        self._out, self._bits, self._zstd = out, bits, zstandard.ZstdCompressor(level=3)
        self._held, self._n_held = [], 0
        self._chunks: list[dict] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self._at = len(MAGIC)
        out.write(MAGIC)

    def _put(self, data: bytes) -> int:
        self._out.write(data)
        self._at += len(data)
        return len(data)

    def _flush(self, all_of_it: bool = False) -> None:
        ids = np.frombuffer(b"".join(self._held), "<u4")
        end = len(ids) if all_of_it else len(ids) // CHUNK * CHUNK
        for start in range(0, end, CHUNK):
            chunk = ids[start : min(end, start + CHUNK)]
            entry = {"offset": self._at, "n": len(chunk)}
            entry["planes"] = [self._put(self._zstd.compress(p)) for p in to_planes(chunk, self._bits)]
            self._chunks.append(entry)
        self._held, self._n_held = [ids[end:].tobytes()], len(ids) - end

    def add(self, doc_id: int, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self._held.append(ids)
        self._n_held += len(ids) // 4
        if self._n_held >= CHUNK:
            self._flush()

    def close(self) -> None:
        self._flush(all_of_it=True)
        table_at = self._at
        size = self._put(self._zstd.compress(np.array([self.doc_ids, self.lengths], "<i8").tobytes()))
        index_at = self._at
        self._put(json.dumps({"bits": self._bits, "documents": [table_at, size, len(self.doc_ids)],
                              "chunks": self._chunks}).encode())
        self._put(struct.pack("<Q", index_at))
        self._out.close()


def read_documents(source) -> Iterator[tuple[int, int, bytes]]:
    """Each document of an open file: id, ids before it in the file, its ids."""
    size = source.size()
    (index_at,) = struct.unpack("<Q", source.read_at(8, size - 8))
    if source.read_at(len(MAGIC), 0) != MAGIC:
        raise ValueError("not a token-id file")
    index = json.loads(source.read_at(size - 8 - index_at, index_at))
    unzip = zstandard.ZstdDecompressor()
    table_at, table_size, n_docs = index["documents"]
    doc_ids, lengths = np.frombuffer(unzip.decompress(source.read_at(table_size, table_at)), "<i8").reshape(2, n_docs)
    chunks, held, start = iter(index["chunks"]), bytearray(), 0
    used = 0
    for doc_id, n in zip(doc_ids.tolist(), lengths.tolist()):
        while len(held) - used < 4 * n:
            del held[:used]
            used, chunk, planes = 0, next(chunks), []
            data, at = source.read_at(sum(chunk["planes"]), chunk["offset"]), 0
            for plane in chunk["planes"]:
                planes.append(unzip.decompress(data[at : at + plane]))
                at += plane
            held += from_planes(planes, chunk["n"], index["bits"]).tobytes()
        yield doc_id, start, bytes(held[used : used + 4 * n])
        used += 4 * n
        start += n


def _write_files(vocabulary: str, folder: str, end_id: int, bits: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = word_encoder(vocabulary), None
        store, path = open_folder(folder)
        # A repeated task writes a file of its own; only committed names are read.
        name = f"{uuid.uuid4().hex}.ids"
        for batch in batches:
            if not batch.num_rows:
                continue
            writer = writer or TokenFileWriter(store.open_output_stream(f"{path}/{name}"), bits)
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for first, last in text_slices(texts):
                for doc_id, tokens in zip(ids[first:last], encoder.encode(texts[first:last])):
                    writer.add(doc_id, tokens + end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "first_id": [writer.doc_ids[0]],
                                              "n_docs": [len(writer.doc_ids)], "n_ids": [sum(writer.lengths)]})
    return run


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0, bits: int = 8) -> DataFrame:
    """Write the ids of all documents to files in ``folder``, in order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    document ends with ``end_id``; a null or empty text has only that one.  The
    folder must be on storage that all executors reach.  Returns the file list:
    ``name``, ``first_id``, ``n_docs``, ``n_ids`` and ``start`` (ids in the files
    before it); an empty table gives no files.
    """
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    files = saved(docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
                  .sortWithinPartitions("doc_id")
                  .mapInArrow(_write_files(vocabulary, folder, end_id, bits),
                              "name string, first_id long, n_docs long, n_ids long"), "token-file-list")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read_files(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name, base in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{path}/{name}") as source:
                    rows, size = [], 0
                    for doc_id, start, ids in read_documents(source):
                        rows.append((doc_id, base + start, ids))
                        size += len(ids)
                        if size > 1 << 23:
                            yield _batch(rows)
                            rows, size = [], 0
                    yield _batch(rows)
    return run


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents in the listed files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit numbers.  Files are read by as many tasks as there are files.
    """
    return files.select("name", "start").repartition(max(1, files.count())) \
        .mapInArrow(_read_files(folder), "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and report what the files hold.

    One row per document: ``doc_id``, ``start``, ``n_tokens`` and the checksum of
    its ids, ``ids_crc32``.
    """
    folder = work_dir(spark, "token-files")
    files = write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
