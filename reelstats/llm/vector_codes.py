"""Vector compression by product codes, fitted with metric trees.

Vectors are cut into equal parts, and each part is stored as the number of the
nearest entry of that part's codebook.  The codebooks come from rounds of
assigning parts to entries and averaging.  To make a round cheap, the parts of
each chunk of rows are held in balls, built middle-out from anchors: about the
root of the number of points become anchors and own what lies nearest, anchors
are then joined pairwise upwards and divided downwards.  Each ball keeps the sum
and number of its points.  On the way down, a ball inherits the entries that may
own a point of its parent and strikes those that cannot own any of its own; once
a single entry is left, the ball's sums go to it without a look at the points.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved
from reelstats.llm.vectors import EXACT, is_finite, matrix

#: Rows whose balls form one unit, and points of a ball that is not divided further.
CHUNK = 4096
LEAF = 512
#: Largest size of a scaled component; larger ones count as this, so that sums stay within 64 bits.
LARGEST = 1 << 27


@dataclass(frozen=True)
class BallTree:
    """Balls over one part position of a chunk, parents before children.

    ``points`` are sorted so that ball i holds those from ``start[i]`` to ``end[i]``;
    ``order`` has their rows in the chunk.  ``left`` and ``right`` are -1 in leaves.
    """

    points: np.ndarray
    order: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray


@dataclass
class _Ball:
    center: np.ndarray
    radius: float
    children: tuple[_Ball, _Ball] | None = None
    rows: np.ndarray | None = None


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.sqrt(np.einsum("...i,...i", apart, apart))


def anchor_groups(points: np.ndarray) -> list[np.ndarray]:
    """Rows nearest to each of about sqrt(n) anchors.

    Each new anchor is the point farthest from its own, and takes over the points
    that lie nearer to it.  Only points farther from their anchor than half the way
    to the new one can do so, so the others are not measured.
    """
    anchors = [0]
    owner = np.zeros(len(points), np.int64)
    distance = _distance(points, points[0])
    while len(anchors) ** 2 < len(points):
        farthest = int(np.argmax(distance))
        if distance[farthest] == 0:
            break
        half = _distance(points[anchors], points[farthest]) / 2
        near = np.flatnonzero(distance >= half[owner])
        new = _distance(points[near], points[farthest])
        taken = new < distance[near]
        owner[near[taken]] = len(anchors)
        distance[near[taken]] = new[taken]
        anchors.append(farthest)
    by_owner = np.argsort(owner, kind="stable")
    groups = np.split(by_owner, np.cumsum(np.bincount(owner, minlength=len(anchors)))[:-1])
    return [g for g in groups if len(g)]


def _join(balls: list[_Ball]) -> _Ball:
    """One ball over all, joining the two with the smallest common ball each time."""
    centers, radii = np.stack([b.center for b in balls]), np.array([b.radius for b in balls])

    def common(i: int) -> np.ndarray:
        apart = _distance(centers, centers[i])
        return np.maximum(np.maximum(radii, radii[i]), (apart + radii + radii[i]) / 2)

    sizes = np.stack([common(i) for i in range(len(balls))])
    np.fill_diagonal(sizes, np.inf)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(np.argmin(sizes)), len(balls))
        a, b = balls[i], balls[j]
        apart, radius = float(_distance(a.center, b.center)), float(sizes[i, j])
        toward = 0.0 if radius <= a.radius else 1.0 if radius <= b.radius else (radius - a.radius) / apart
        center = a.center + toward * (b.center - a.center)
        reach = max(float(_distance(center, c.center)) + c.radius for c in (a, b))
        balls[i] = _Ball(center, reach, (a, b))
        centers[i], radii[i] = center, reach
        sizes[j, :] = sizes[:, j] = np.inf
        gone = np.isinf(sizes[i])
        sizes[i] = sizes[:, i] = np.where(gone, np.inf, common(i))
        if len(balls) == 2:
            return balls[i]
    return balls[i]


def _grow(points: np.ndarray, rows: np.ndarray) -> _Ball:
    own = points[rows]
    groups = anchor_groups(own) if len(rows) > LEAF else []
    if len(groups) > 1:
        return _join([_grow(points, rows[g]) for g in groups])
    center = own.mean(axis=0)
    return _Ball(center, float(_distance(own, center).max()), rows=rows)


def build_tree(points: np.ndarray) -> BallTree:
    """The balls of a non-empty matrix of whole numbers."""
    at, order, table = 0, [], []
    waiting = [(_grow(points.astype(float), np.arange(len(points))), -1, "")]
    while waiting:
        ball, parent, side = waiting.pop()
        if parent >= 0:
            table[parent][side] = len(table)
        table.append({"center": ball.center, "radius": ball.radius, "start": at, "left": -1, "right": -1})
        if ball.children:
            waiting += [(ball.children[1], len(table) - 1, "right"), (ball.children[0], len(table) - 1, "left")]
        else:
            order.append(ball.rows)
            at += len(ball.rows)
            table[-1]["end"] = at
    for ball in reversed(table):
        if ball["right"] >= 0:
            ball["end"] = table[ball["right"]]["end"]
    columns = {k: np.array([b[k] for b in table]) for k in ("center", "radius", "start", "end", "left", "right")}
    rows = np.concatenate(order)
    before = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[rows], axis=0)])
    return BallTree(points=points[rows], order=rows, sums=before[columns["end"]] - before[columns["start"]], **columns)


def nearest_entries(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each point (ties: the lowest), and sums and numbers of the points of each entry."""
    largest = max(float(np.abs(tree.points).max()), float(np.abs(entries).max()))
    exact = np.float64 if 4 * largest**2 * entries.shape[1] < EXACT else np.int64
    points, owned = tree.points.astype(exact), entries.astype(exact).T
    lengths = (owned**2).sum(axis=0)
    centers = entries.astype(float)
    between = _distance(centers[:, None], centers[None])
    slack = 1e-9 * (1 + largest**2)
    codes, single = np.empty(len(points), np.int64), np.zeros(len(points), bool)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    balls, able = np.zeros(1, np.int64), np.zeros((1, len(entries)), bool)
    able[0, np.unique(entries, axis=0, return_index=True)[1]] = True  # of equal entries only the first can own a point
    while len(balls):  # one level after the other
        away = np.where(able, ((centers - tree.center[balls, None]) ** 2).sum(axis=2), np.inf)
        best = away.argmin(axis=1)
        able &= away - away.min(axis=1)[:, None] <= 2 * tree.radius[balls, None] * between[best] + slack
        whole, leaf = able.sum(axis=1) == 1, tree.left[balls] < 0
        np.add.at(sums, best[whole], tree.sums[balls[whole]])
        np.add.at(counts, best[whole], (tree.end - tree.start)[balls[whole]])
        for ball, entry in zip(balls[whole], best[whole]):
            codes[tree.start[ball] : tree.end[ball]] = entry
        for i in np.flatnonzero(leaf & ~whole):
            start, end, left = tree.start[balls[i]], tree.end[balls[i]], np.flatnonzero(able[i])
            # Squared distances without the point's own length, which is the same for all entries.
            codes[start:end] = left[(lengths[left] - 2 * (points[start:end] @ owned[:, left])).argmin(axis=1)]
            single[start:end] = True
        deeper = ~whole & ~leaf
        balls = np.concatenate([tree.left[balls[deeper]], tree.right[balls[deeper]]])
        able = np.concatenate([able[deeper]] * 2)
    found = codes[single]
    counts += np.bincount(found, minlength=len(entries))
    for i, column in enumerate(tree.points[single].T):
        sums[:, i] += np.bincount(found, column, len(entries)).astype(np.int64)
    out = np.empty_like(codes)
    out[tree.order] = codes
    return out, sums, counts


def _pack(trees: list[BallTree]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **{f"{i}-{f.name}": getattr(t, f.name) for i, t in enumerate(trees) for f in fields(t)})
    return out.getvalue()


def _unpack(data: bytes) -> Iterator[BallTree]:
    with np.load(io.BytesIO(data)) as arrays:
        for i in range(len(arrays.files) // len(fields(BallTree))):
            yield BallTree(**{f.name: arrays[f"{i}-{f.name}"] for f in fields(BallTree)})


class VectorCodes:
    """Product codes of a table of vectors.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  Rows whose vector is null or holds a null, infinite or undefined
    component are left out.  A component x counts as floor(``scale`` * x), and
    shorter vectors as filled up with zeros to a whole number of ``parts``.
    ``codebooks`` (part, entry, position) start as the parts of the rows with the
    smallest ids and are then averaged in ``rounds`` rounds, rounding down; an
    entry that owns nothing stays.  With fewer rows than ``entries`` the codebooks
    are shorter; an empty table has none.
    """

    def __init__(self, vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256.0):
        scaled = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
            F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("long"))
        rows = vectors.where(is_finite("embedding")).select(F.col("vec_id").cast("long"), "label", scaled.alias("v"))
        first = rows.orderBy("vec_id", "v").limit(entries).select("v").toArrow()
        width = rows.agg(F.max(F.size("v"))).first()[0] or 1
        self._parts, self._size = parts, -(-width // parts)
        start = matrix(first["v"], parts * self._size)
        self.codebooks = start.reshape(len(start), parts, self._size).transpose(1, 0, 2)
        self._label = vectors.schema["label"].dataType.simpleString()
        self._trees = saved(rows.mapInArrow(self._grow_trees(),
                                            f"vec_ids array<long>, labels array<{self._label}>, trees binary"), "vector-balls")
        for _ in range(rounds if len(first) else 0):
            self._average()

    def _grow_trees(self):
        parts, size = self._parts, self._size

        def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                for start in range(0, batch.num_rows, CHUNK):
                    held.append(batch.slice(start, CHUNK))
                    if sum(b.num_rows for b in held) >= CHUNK:
                        yield pa.Table.from_batches(held)
                        held = []
            if sum(b.num_rows for b in held):
                yield pa.Table.from_batches(held)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in chunks(batches):
                v = matrix(table["v"], parts * size).reshape(-1, parts, size)
                ends = pa.array([0, len(table)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, table[c].combine_chunks()) for c in ("vec_id", "label")]
                    + [pa.array([_pack([build_tree(v[:, i]) for i in range(parts)])], pa.binary())],
                    ["vec_ids", "labels", "trees"])

        return run

    def _average(self) -> None:
        codebooks = self.codebooks

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
            for batch in batches:
                for data in batch.column("trees"):
                    for i, tree in enumerate(_unpack(data.as_py())):
                        _, more, n = nearest_entries(tree, codebooks[i])
                        sums[i] += more
                        counts[i] += n
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "sums"])

        found = self._trees.select("trees").mapInArrow(run, "part long, entry long, n long, sums array<long>")
        totals = found.groupBy("part", "entry").agg(
            F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(self._size)]).collect()  # a row per entry
        new = codebooks.copy()
        for part, entry, n, *sums in totals:
            new[part, entry] = [s // n for s in sums]
        self.codebooks = new

    def codes(self) -> DataFrame:
        """Each row's ``vec_id``, ``label``, ``code`` (entry numbers in order of the parts) and squared ``error``."""
        codebooks = self.codebooks

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    codes, error = [], 0
                    for entries, tree in zip(codebooks, _unpack(batch.column("trees")[i].as_py())):
                        found, _, _ = nearest_entries(tree, entries)
                        part = np.empty_like(tree.points)
                        part[tree.order] = tree.points
                        codes.append(found)
                        error = error + ((part - entries[found]) ** 2).sum(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("vec_ids")[i].values, batch.column("labels")[i].values,
                         pa.array(list(np.stack(codes, axis=1)), pa.list_(pa.int64())), pa.array(error)],
                        ["vec_id", "label", "code", "error"])

        return self._trees.mapInArrow(run, f"vec_id long, label {self._label}, code array<long>, error long")


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, its label's summed error and the codebooks' digest."""
    fitted = VectorCodes(read_table(spark, data_dir, "embeddings"))
    rows = saved(fitted.codes().withColumn("code", F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")),
                 "vector-codes")
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, fitted.codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
