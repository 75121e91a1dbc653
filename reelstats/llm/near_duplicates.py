"""Near-duplicate documents: banded MinHash, Bayesian pruning, exact check.

1. Every document gets its shingle set's digest, its MinHash signature and the
   hashes of the signature's bands.  Documents with equal sets form one class,
   which its smallest id represents from there on.
2. Classes that share a band meet with their signatures alone.  These are compared
   a few hashes at a time, and a pair is dropped as soon as the posterior chance
   that it reaches the threshold falls below ``MISS``.  What is left joins the
   members of a band into clusters, which are named by their lowest member, so that
   most bands of a group give the same one.
3. Only clustered texts are sent on, mostly once, and checked on their full sets.
4. Tasks return a spanning forest of the links they find, not all pairs, and the
   forests are joined into components.  Groups too large for one task are dealt out
   as pairs of parts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved, sorted_groups, text_slices
from reelstats.operators.components import connected_components
from reelstats.llm.shingles import shingle_sets

#: Chance of losing a pair at the threshold, in banding and in pruning each.
MISS = 1e-5
ROWS_PER_BAND = 6
#: Hashes compared between two looks at the posterior.
STEP = 15
#: Signatures and shingles of one part of a group; a task holds two parts at most.
PART_SIGNATURES = 1 << 13
PART_SHINGLES = 1 << 21


def band_count(percent: int) -> int:
    """Bands needed to miss a pair at ``percent`` similarity with chance ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** ROWS_PER_BAND)))


@lru_cache(maxsize=8)
def _hash_factors(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return (rng.integers(0, 2**31, (n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, (n, 1), dtype=np.uint32))


def signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """MinHash signature of ``n`` 32-bit values of a non-empty shingle set."""
    factors, shifts = _hash_factors(n)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([(factors * x[i : i + 4096] + shifts).min(axis=1) for i in range(0, len(x), 4096)], axis=0)


@lru_cache(maxsize=8)
def least_matches(n: int, percent: int) -> dict[int, int]:
    """Per number of hashes compared, the fewest matches that keep a pair.

    With a uniform prior on the similarity s, after m of k matches the chance of
    s >= t is that of at most m successes in k + 1 trials of chance t.
    """
    t = percent / 100
    out = {}
    for k in [*range(STEP, n, STEP), n]:
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += math.comb(k + 1, m) * t**m * (1 - t) ** (k + 1 - m)
        out[k] = m
    return out


def _features(percent: int, size: int):
    bands = band_count(percent)
    factors = np.random.default_rng(11).integers(0, 2**63, (bands, ROWS_PER_BAND), dtype=np.uint64) * 2 + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in text_slices(texts):
                sets = shingle_sets(texts[start:end], size)
                signatures = [signature(s, bands * ROWS_PER_BAND) if len(s) else None for s in sets]
                keys = [None if s is None else (s.reshape(bands, -1) * factors).sum(axis=1).view(np.int64) for s in signatures]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, end - start).cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                             pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                    # Half of each hash: different ones seldom look equal, and equal ones never different.
                    pa.array([None if s is None else s.astype("<u2").tobytes() for s in signatures], pa.binary()),
                ], ["doc_id", "n_shingles", "digest", "bands", "signature"])
    return run


def _survivors(signatures: np.ndarray, x: int, others: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """Those of ``others`` that may still be similar to ``x`` after all looks."""
    matches, done = np.zeros(len(others), np.int64), 0
    for k, fewest in least.items():
        matches = matches + (signatures[others, done:k] == signatures[x, done:k]).sum(axis=1)
        keep = matches >= fewest
        others, matches, done = others[keep], matches[keep], k
        if not len(others):
            break
    return others


def _spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that span the components of ``n`` items, where ``near`` picks an item's neighbours from others.

    An item already reached needs no further comparison as a target, so a group of
    n mutual copies costs n comparisons.
    """
    links: list[tuple[int, int]] = []
    left = np.arange(n)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            x = reached.pop()
            linked = near(x, left)
            links += [(x, int(i)) for i in linked]
            reached += linked.tolist()
            left = np.setdiff1d(left, linked, assume_unique=True)
    return links


def likely_links(signatures: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Spanning links between signatures whose sets may be similar."""
    least = least_matches(signatures.shape[1], percent)
    return _spanning_links(len(signatures), lambda x, left: _survivors(signatures, x, left, least))


def link_forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that span the components of all their links.

    Two sets are linked if 100 * intersection >= ``percent`` * union.
    """
    n = band_count(percent) * ROWS_PER_BAND
    least, signatures = least_matches(n, percent), np.stack([signature(s, n) for s in sets])
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    member = np.zeros(int(codes.max()) + 1, np.int64)

    def near(x: int, left: np.ndarray) -> np.ndarray:
        others = _survivors(signatures, x, left, least)
        if not len(others):
            return others
        member[parts[x]] = 1
        starts = np.concatenate(([0], np.cumsum(sizes[others])[:-1]))
        shared = np.add.reduceat(member[np.concatenate([parts[i] for i in others])], starts)
        member[parts[x]] = 0
        return others[100 * shared >= percent * (sizes[x] + sizes[others] - shared)]

    return _spanning_links(len(sets), near)


def _find_clusters(percent: int):
    """Clusters of likely links within each ``part``, each named by its lowest member."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in sorted_groups(batches, "part"):
            ids = group.column("doc_id").to_numpy()
            signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), "<u2").reshape(len(ids), -1)
            root = np.arange(len(ids))
            for x, y in likely_links(signatures, percent):
                root[y] = root[x]  # links come from the root outwards
            lowest = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(lowest, root, ids)
            linked = np.bincount(root, minlength=len(ids))[root] > 1
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(lowest[root][linked])], ["doc_id", "cluster"])

    return run


def _find_links(percent: int, size: int):
    """Links within each ``part``, checked on the full sets."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a: list[int] = []
        b: list[int] = []
        for _, group in sorted_groups(batches, "part"):
            ids = group.column("doc_id").to_pylist()
            if len(ids) < 2:
                continue
            texts = group.column("text").to_pylist()
            sets = [s for start, end in text_slices(texts) for s in shingle_sets(texts[start:end], size)]
            for x, y in link_forest(sets, percent):
                a.append(ids[x])
                b.append(ids[y])
            if len(a) > 50_000:
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
                a, b = [], []
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _by_part(rows: DataFrame) -> DataFrame:
    return rows.repartition("part").sortWithinPartitions("part")


def _parts(group: str, n_parts: str) -> Column:
    """The tasks in which a row of a group takes part: one, or with several parts every pair that has its own."""
    own = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col(n_parts)).cast("int")
    pairs = F.transform(F.filter(F.sequence(F.lit(0), F.col(n_parts) - 1), lambda p: p != own),
                        lambda p: F.xxhash64(group, F.least(p, own), F.greatest(p, own)))
    return F.when(F.col(n_parts) == 1, F.array(F.col(group).cast("long"))).otherwise(pairs)


def _band_members(classes: DataFrame) -> DataFrame:
    """Which parts of which shared bands each class takes part in: ``doc_id``, ``parts``."""
    entries = classes.select("doc_id", F.posexplode("bands").alias("band", "key")) \
        .select("doc_id", F.xxhash64("band", "key").alias("bucket"))
    hashed = F.xxhash64("doc_id")
    shared = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.bit_xor(hashed).alias("who"), F.sum(hashed.bitwiseAND(0xFFFFFFFF)).alias("who_too"),
    ).where("members > 1")
    # Bands with the same members are kept once.
    once = shared.groupBy("members", "who", "who_too").agg(F.min("bucket").alias("bucket")).select(
        "bucket", F.ceil(F.col("members") / PART_SIGNATURES).cast("int").alias("n_parts"))
    return (entries.join(once, "bucket").select("doc_id", _parts("bucket", "n_parts").alias("parts"))
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("parts"))).alias("parts")))


def _cluster_members(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Which parts of which clusters each class takes part in: ``doc_id``, ``part``."""
    clusters = saved(clusters.distinct().join(features.select("doc_id", "n_shingles"), "doc_id"), "clusters")
    large = saved(clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("n_parts"))
                  .where("n_parts > 1"), "large-clusters")
    return (clusters.join(large, "cluster", "left").withColumn("n_parts", F.coalesce("n_parts", F.lit(1)))
            .select("doc_id", F.explode(_parts("cluster", "n_parts")).alias("part")))


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Components of documents linked by shingle-set similarity.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored.  Documents are linked if 100 * intersection >= ``percent`` * union
    of their sets of ``size``-word shingles.  Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable by links,
    its own included) and ``kept`` (whether it is that smallest one).  Null texts
    and texts without words have an empty set and no links; an empty table gives
    an empty result.
    """
    docs = docs.select("doc_id", "text")
    features = saved(docs.mapInArrow(_features(percent, size),
                                     "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"), "shingles")
    first = features.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first = saved(first, "shingle-classes")
    classes = features.join(first.select(F.col("first_id").alias("doc_id")), "doc_id")
    met = classes.select("doc_id", "signature").join(_band_members(classes), "doc_id")
    clusters = _by_part(met.select("doc_id", F.explode("parts").alias("part"), "signature")).mapInArrow(
        _find_clusters(percent), "doc_id long, cluster long")
    links = _by_part(docs.join(_cluster_members(features, clusters), "doc_id")).mapInArrow(_find_links(percent, size), "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "first_id")
    classes = first.join(components, "first_id", "left") \
        .select("digest", F.coalesce("component", "first_id").alias("component"))
    return (features.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose shingle sets are at least 85 % alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
