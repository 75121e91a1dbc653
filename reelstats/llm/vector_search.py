"""Exact search for the largest inner products.

Vectors are scored longest first, in a basis turned so that the first axes hold
most of their length.  The sum over these axes plus the product of the remaining
lengths bounds a score from above (Cauchy-Schwarz); only pairs whose bound
reaches the query's current k-th best score are computed in full.  The longest
vectors of the table give every query a first such score.

Vectors are dealt to tiles by length, so that a query is compared only with tiles
whose longest vector can still reach that score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved
from reelstats.llm.vectors import is_finite, matrix, read_tile, write_tiles

#: Queries and vectors that one task compares.
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
#: Most bands of lengths that tiles are dealt by.
BANDS = 128
#: Vectors that the basis is fitted on, and longest ones that give first scores.
FIT_VECTORS = 2000
HEAD_VECTORS = 1000
#: Share of the squared length left to the bound.
REST = 0.15
_CHUNK = 1024
#: Pairs computed in full at a time.
_PAIRS = 1 << 15
_EXACT = float(2**53)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of matching rows, held within 64 bits."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < _EXACT:
        return np.einsum("ij,ij->i", a, b)
    sums = (a.astype(object) * b.astype(object)).sum(axis=1)
    return np.array([max(-(2**63), min(2**63 - 1, s)) for s in sums], np.int64)


def _best(rows: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """Of (query, score, id) columns, the k best of each query, best first."""
    query, score, ident = rows
    order = np.lexsort((ident, np.invert(score), query))
    query = query[order]
    first = np.concatenate(([0], np.flatnonzero(query[1:] != query[:-1]) + 1)) if len(query) else np.empty(0, int)
    rank = np.arange(len(query)) - np.repeat(first, np.diff([*first, len(query)]))
    keep = order[rank < k]
    return rows[0][keep], score[keep], ident[keep]


def largest_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, basis: np.ndarray,
                     k: int, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, score and id of each query's k best vectors other than itself.

    ``least`` may give scores that k vectors are already known to reach; vectors
    below them may be left out.
    """
    turned_q, turned_v = queries @ basis, vectors @ basis
    energy = np.cumsum((turned_v**2).sum(axis=0))
    cut = int(np.searchsorted(energy, (1 - REST) * energy[-1])) + 1 if len(energy) else 0
    rest_q = np.sqrt((turned_q[:, cut:] ** 2).sum(axis=1))
    rest_v = np.sqrt((turned_v[:, cut:] ** 2).sum(axis=1))
    length_q, length_v = np.sqrt((turned_q**2).sum(axis=1)), np.sqrt((turned_v**2).sum(axis=1))
    slack = 1e-9 * length_q * (length_v.max() if len(length_v) else 0) + 1e-6
    bar = np.full(len(queries), -np.inf) if least is None else least.astype(float)
    best = (np.empty(0, np.int64),) * 3
    order = np.argsort(-length_v, kind="stable")
    for start in range(0, len(order), _CHUNK):
        rows = order[start : start + _CHUNK]
        open_q = np.flatnonzero(length_q * length_v[rows[0]] >= bar - slack)
        if not len(open_q):
            break
        bound = turned_q[open_q, :cut] @ turned_v[rows, :cut].T + rest_q[open_q, None] * rest_v[rows]
        q, v = np.nonzero(bound >= (bar - slack)[open_q, None])
        q, v = open_q[q], rows[v]
        other = query_ids[q] != ids[v]
        q, v = q[other], v[other]
        scores = [_products(queries[q[i : i + _PAIRS]], vectors[v[i : i + _PAIRS]]) for i in range(0, len(q), _PAIRS)]
        found = (q, np.concatenate([best[1][:0], *scores]), ids[v])
        best = _best(tuple(np.concatenate(pair) for pair in zip(best, found)), k)
        last = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) >= k)
        ends = np.searchsorted(best[0], last, side="right") - 1
        bar[last] = np.maximum(bar[last], best[1][ends])
    return best


def inner_product_search(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024.0) -> DataFrame:
    """The k largest integer inner products of every query with all other rows.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  A
    component x counts as floor(scale * x).  Rows whose vector is null or holds a
    null, infinite or undefined component take no part; shorter vectors count as
    filled up with zeros.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, ties going to the smaller ``vec_id``.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    rows = saved(vectors.where(is_finite("embedding")).select(
        F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("is_query"), whole.alias("v"))
        .withColumn("length", length), "search-vectors")
    n, n_queries, width = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("v"))).first()
    width = max(1, width or 0)

    def fetch(order: Column, most: int) -> tuple[np.ndarray, np.ndarray]:
        table = rows.orderBy(order, "vec_id").limit(most).select("vec_id", "v").toArrow()
        return matrix(table["v"], width), table["vec_id"].to_numpy()

    fit, _ = fetch(F.xxhash64("vec_id"), FIT_VECTORS)
    basis = np.linalg.svd(fit.astype(float), full_matrices=True)[2].T if len(fit) and fit.any() else np.eye(width)
    head, head_ids = fetch(F.desc("length"), HEAD_VECTORS)

    def first_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = matrix(batch.column("v"), width)
            found, scores, _ = largest_products(q, batch.column("vec_id").to_numpy(), head, head_ids, basis, k)
            least = np.full(len(q), -np.inf)
            full = np.flatnonzero(np.bincount(found, minlength=len(q)) >= k)
            least[full] = scores[np.searchsorted(found, full, side="right") - 1]
            yield batch.append_column("least", pa.array(least))

    # Longest first; a length that many vectors share is spread over the tiles of its band.
    n_tiles = -(-n // VECTOR_BLOCK) or 1
    n_bands = min(BANDS, n_tiles)
    edges = rows.approxQuantile("length", [1 - i / n_bands for i in range(1, n_bands)], 0.1 / n_bands) if n_bands > 1 else []
    band = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e > F.col("length")))
    per_band = -(-n_tiles // n_bands)
    tiled = rows.withColumn("band", band).withColumn("tile", F.col("band") * per_band + F.pmod(F.xxhash64("vec_id"), F.lit(per_band)))
    longest = {r.band: r.length for r in tiled.groupBy("band").agg(F.max("length").alias("length")).collect()}  # at most BANDS rows
    folder, files = write_tiles(tiled.select("tile", "vec_id", "v"), "vector-tiles")
    # A little more than needed, for rounding.
    reached = F.size(F.filter(F.array(*[F.lit(longest.get(b, -1.0)) for b in range(n_bands)]),
                              lambda x: x * F.col("length") * (1 + 1e-9) + 1e-6 >= F.col("least")))
    blocks = -(-n_queries // QUERY_BLOCK) or 1
    queries = (rows.where("is_query").select("vec_id", "v", "length")
               .mapInArrow(first_scores, "vec_id long, v array<long>, length double, least double")
               .withColumn("tile", reached * blocks + F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))))
    query_folder, query_files = write_tiles(queries.select("tile", "vec_id", "v", "least"), "query-tiles")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, query_file in zip(batch.column("file").to_pylist(), batch.column("query_file").to_pylist()):
                others, asked = read_tile(folder, file), read_tile(query_folder, query_file)
                query_ids = asked["vec_id"].to_numpy()
                query, score, vec_id = largest_products(
                    matrix(asked["v"], width), query_ids, matrix(others["v"], width), others["vec_id"].to_numpy(), basis, k,
                    asked["least"].to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(score), pa.array(vec_id)],
                                                 ["query_id", "score", "vec_id"])

    # Bands reached by a query tile come first, as lengths fall with the band's number.
    pairs = (query_files.select(F.col("file").alias("query_file"), F.floor(F.col("tile") / blocks).cast("int").alias("reached"))
             .select("query_file", F.explode(F.filter(F.sequence(F.lit(0), F.lit(n_bands - 1)), lambda b: b < F.col("reached"))).alias("band"))
             .join(files.withColumn("band", F.floor(F.col("tile") / per_band).cast("int")), "band"))
    found = pairs.repartition(n_tiles, "tile", "query_file").select("file", "query_file").mapInArrow(
        compare, "query_id long, score long, vec_id long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return inner_product_search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
