"""Near-duplicate embeddings by quantised tile products.

Unit vectors are rounded to 8-bit codes, and each keeps the length of its own
rounding error.  The product of two tiles of codes then bounds every cosine from
both sides; only pairs that the bounds leave open are computed in double
precision.  Tiles hold the neighbourhoods of a few pivots, and two tiles meet only
if vectors of theirs can be near enough.  Tasks return link counts and a few links that span the components,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved
from reelstats.llm.vectors import fit_entries, is_finite, matrix, nearest_entry, read_tile, tile_numbers, write_tiles
from reelstats.operators.components import connected_components

#: Vectors of a tile; a task compares two tiles, this many rows at a time.
TILE = 6144
STRIP = 256
#: Neighbourhoods that vectors are dealt by, and vectors that their pivots are fitted on.
PIVOTS = 64
FIT_VECTORS = 4096
_SLACK = 1e-12


def _codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """8-bit codes (held as floats, so that products run fast), error lengths and step."""
    step = float(np.abs(unit).max()) / 127
    codes = np.rint(unit / step).clip(-127, 127)
    # Sums of products of codes are exact in single precision up to 2**24.
    exact = np.float32 if unit.shape[1] * 127**2 < 2**24 else np.float64
    return codes.astype(exact), np.sqrt(((unit - codes * step) ** 2).sum(axis=1)), step


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Row numbers of ``a`` and ``b`` with cosine >= ``threshold``, strip by strip.

    Rows must be finite and not zero.
    """
    length_a, length_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    codes, errors, step = _codes(np.concatenate([a / length_a[:, None], b / length_b[:, None]]))
    codes_a, codes_b, error_a, error_b = codes[: len(a)], codes[len(a) :].T, errors[: len(a)], errors[len(a) :]
    for start in range(0, len(a), STRIP):
        products = codes_a[start : start + STRIP] @ codes_b
        own = error_a[start : start + STRIP]
        widest = own.max() * (1 + error_b.max()) + error_b.max() + _SLACK
        x, y = np.nonzero(products >= (threshold - widest) / step**2)
        near = products[x, y].astype(float) * step**2
        error = own[x] * (1 + error_b[y]) + error_b[y] + _SLACK
        linked = near - error >= threshold
        unsure = np.flatnonzero(~linked & (near + error >= threshold))
        for i in range(0, len(unsure), 1 << 16):
            part = unsure[i : i + (1 << 16)]
            p, q = x[part] + start, y[part]
            linked[part] = np.einsum("ij,ij->i", a[p], b[q]) / (length_a[p] * length_b[q]) >= threshold
        yield x[linked] + start, y[linked]


def link_counts(ids_a: np.ndarray, a: np.ndarray, ids_b: np.ndarray, b: np.ndarray, same: bool,
                threshold: float) -> pa.RecordBatch:
    """Link counts of the vectors of two tiles (or one, if ``same``), and links that span their components."""
    counts_a, counts_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    links: list[tuple[int, int]] = []
    reached = np.full(len(b), -1)
    for x, y in linked_pairs(a, b, threshold):
        if same:
            x, y = x[x != y], y[x != y]
        counts_a += np.bincount(x, minlength=len(a))
        counts_b += 0 if same else np.bincount(y, minlength=len(b))
        cuts = np.flatnonzero(np.diff(x, prepend=-1))
        for row, columns in zip(x[cuts], np.split(y, cuts[1:])):
            # Those reached before stand for one another through the rows that reached them.
            before = reached[columns]
            links += [(int(ids_a[row]), int(ids_a[r])) for r in np.unique(before[before >= 0])]
            links += [(int(ids_a[row]), int(i)) for i in ids_b[columns[before < 0]]]
            reached[columns] = row
    ids, counts = np.concatenate([ids_a, ids_b]), np.concatenate([counts_a, counts_b])
    found = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays(
        [pa.array([*ids[found].tolist(), *(x for x, _ in links)], pa.int64()),
         pa.array([*[None] * len(found), *(y for _, y in links)], pa.int64()),
         pa.array([*counts[found].tolist(), *[0] * len(links)], pa.int64())], ["vec_id", "linked", "n"])


def _unit(v: np.ndarray) -> np.ndarray:
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _tile_pairs(rows: DataFrame, width: int, threshold: float) -> tuple[str, DataFrame]:
    """Write the rows as tiles of neighbours; returns the folder and the pairs of files that have to meet."""
    fit = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).select("v").toArrow()["v"], width, float)
    pivots = fit_entries(_unit(fit), PIVOTS) if len(fit) else np.zeros((1, width))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, away = nearest_entry(_unit(matrix(batch.column("v"), width, float)), pivots)
            yield batch.append_column("pivot", pa.array(own.astype(np.int32))).append_column("away", pa.array(away))

    near = saved(rows.mapInArrow(assign, "vec_id long, v array<double>, pivot int, away double"), "embedding-pivots")
    areas = near.groupBy("pivot").agg(F.count("*").alias("n"), F.max("away").alias("radius")).orderBy("pivot").collect()
    spark = rows.sparkSession
    places = spark.createDataFrame([(r.pivot, *t) for r, t in zip(areas, tile_numbers([r.n for r in areas], TILE))],
                                   "pivot int, first int, parts int")
    tile = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    folder, files = write_tiles(near.join(F.broadcast(places), "pivot").select(tile.alias("tile"), "vec_id", "v"), "embedding-tiles")
    # Unit vectors with such a cosine lie at most this far apart.
    widest = np.sqrt(2 - 2 * threshold) + 1e-6
    meeting = [(a.pivot, b.pivot) for i, a in enumerate(areas) for b in areas[i:]
               if np.linalg.norm(pivots[a.pivot] - pivots[b.pivot]) <= a.radius + b.radius + widest]
    held = places.select("pivot", F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1)).alias("tile"))
    pairs = (spark.createDataFrame(meeting, "pivot int, other int").join(held, "pivot")
             .join(held.select(F.col("pivot").alias("other"), F.col("tile").alias("other_tile")), "other")
             .select(F.least("tile", "other_tile").alias("tile"), F.greatest("tile", "other_tile").alias("other_tile")).distinct())
    return folder, (pairs.join(files, "tile")
                    .join(files.select(F.col("tile").alias("other_tile"), F.col("file").alias("other_file")), "other_tile"))


def _compare(folder: str, width: int, threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, other in zip(batch.column("file").to_pylist(), batch.column("other_file").to_pylist()):
                a, b = read_tile(folder, file), read_tile(folder, other)
                yield link_counts(a["vec_id"].to_numpy(), matrix(a["v"], width, float),
                                  b["vec_id"].to_numpy(), matrix(b["v"], width, float), file == other, threshold)

    return run


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Components of vectors linked by cosine similarity.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``; other columns are
    ignored.  Links need a cosine of at least ``threshold`` (above 0) in double
    precision.  Vectors that are null, zero, or hold null or non-finite components
    have no links; shorter ones count as filled up with zeros.  Returns
    ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (smallest
    id reachable, its own included) and ``kept`` (whether it is that one).
    """
    rows = vectors.where(is_finite("embedding") & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    n, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    folder, pairs = _tile_pairs(rows, width or 1, threshold)
    # File names are few bytes but much work, so adaptive execution must not join their tasks.
    found = saved(pairs.repartition(max(8, -(-n // TILE)), "tile", "other_tile").select("file", "other_file").mapInArrow(
        _compare(folder, width or 1, threshold), "vec_id long, linked long, n long"), "embedding-links")
    counts = found.where("linked is null").groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.where("linked is not null"), "vec_id", "linked")
    return (vectors.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("vec_id")))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of embeddings with a cosine of at least 0.9."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))
