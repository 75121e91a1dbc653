"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelstats.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps start from the written rows, so they neither recompute the
    steps before nor depend on what a lost executor held.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.Table]]:
    """Each run of equal ``key`` values of a partition sorted by it, as one table.

    Groups may span batches; only one group is held at a time.
    """
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != held_key:
                yield held_key, pa.Table.from_batches(held)
                held = []
            held_key = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield held_key, pa.Table.from_batches(held)


def text_slices(texts: list[str | None], max_chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``max_chars`` characters together.

    Keeps the working arrays of vectorised steps small whatever the batch
    holds; a single longer text forms a range of its own.
    """
    start, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > max_chars:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)
