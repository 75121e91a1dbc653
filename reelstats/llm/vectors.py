"""Vector columns as matrices, and tables of vectors cut into tiles on shared storage.

Operators that compare many vectors with many others write their rows once as
tiles.  Tasks then get tile numbers instead of vectors and read what they need.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.common import saved, sorted_groups
from reelstats.llm.token_files import open_folder
from reelstats.session import work_dir

#: Integers up to here are exact in double precision.
EXACT = float(2**53)


def is_finite(vector: str) -> Column:
    """Whether an array column is set and has neither null nor infinite or undefined components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & sound


def matrix(column: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.int64) -> np.ndarray:
    """Rows of a list column without nulls, shorter ones filled up with zeros."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(values), width), dtype)
    if len(values):
        out[np.arange(width) < values.value_lengths().to_numpy()[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def fit_entries(vectors: np.ndarray, n: int, turns: int = 8) -> np.ndarray:
    """Codebook of at most ``n`` entries by k-means from evenly spaced rows."""
    entries = np.unique(vectors[:: max(1, len(vectors) // n)][:n], axis=0).astype(float)
    for _ in range(turns):
        own = nearest_entry(vectors, entries)[0]
        sums = np.zeros_like(entries)
        np.add.at(sums, own, vectors)
        counts = np.bincount(own, minlength=len(entries))
        entries = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], entries)
    return entries


def nearest_entry(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each row, and the distance to it."""
    own = ((entries**2).sum(axis=1) - 2 * (vectors @ entries.T)).argmin(axis=1)
    return own, np.sqrt(((vectors - entries[own]) ** 2).sum(axis=1))


def tile_numbers(sizes: Iterable[int], tile_size: int) -> list[tuple[int, int]]:
    """First tile and number of tiles of each group of rows, given the groups' sizes in order.

    Small neighbouring groups share a tile; a large one has several to itself.
    """
    out, tile, filled = [], 0, 0
    for n in sizes:
        if filled and filled + n > tile_size:
            tile, filled = tile + 1, 0
        parts = max(1, -(-n // tile_size))
        out.append((tile, parts))
        tile, filled = (tile + parts, 0) if parts > 1 else (tile, filled + n)
    return out


def write_tiles(rows: DataFrame, name: str) -> tuple[str, DataFrame]:
    """Write the rows of each ``tile`` as one file; returns the folder and the list of ``tile`` and ``file``."""
    folder = work_dir(rows.sparkSession, name)
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        tiles, files = [], []
        for tile, table in sorted_groups(batches, "tile"):
            # A repeated task writes files of its own; only those listed are read.
            files.append(f"{uuid.uuid4().hex}.arrow")
            tiles.append(tile)
            with store.open_output_stream(f"{path}/{files[-1]}") as out, pa.ipc.new_file(out, table.schema) as writer:
                writer.write_table(table)
        yield pa.RecordBatch.from_arrays([pa.array(tiles, pa.int32()), pa.array(files, pa.string())], ["tile", "file"])

    dealt = rows.withColumn("tile", F.col("tile").cast("int")).repartition("tile").sortWithinPartitions("tile")
    return folder, saved(dealt.mapInArrow(run, "tile int, file string"), f"{name}-list")


@lru_cache(maxsize=2)
def read_tile(folder: str, file: str) -> pa.Table:
    """The rows of one tile; the last two stay at hand."""
    store, path = open_folder(folder)
    with store.open_input_file(f"{path}/{file}") as source:
        return pa.ipc.open_file(source).read_all()
