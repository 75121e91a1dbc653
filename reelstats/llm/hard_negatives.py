"""Hard negatives by an inverted multi-index.

Vectors are cut in two halves, and each half gets a codebook.  A row lies in the
cell of its two entries.  For an anchor, the product with an entry plus the
anchor's length times the entry's radius bounds every half score from above, so
that the sum of two such bounds holds for a whole cell.  A heap over both lists
of half bounds yields the cells in the order of their sums, and the search ends
where no window of scores can gain from what is left.

Rows are written as tiles of neighbouring cells.  Each anchor searches its own
tile first, and then only the tiles with a cell that can still matter.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.common import saved
from reelstats.llm.vectors import (EXACT, fit_entries, is_finite, matrix, nearest_entry, read_tile, tile_numbers,
                                   write_tiles)

#: Rows that the codebooks are fitted on, and entries of each.
FIT_VECTORS = 4096
ENTRIES = 32
#: Rows of a tile, and rows scored between two looks at the bounds.
TILE = 4096
STEP = 1024
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of the two lists with their sums, the highest sum first."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)] if len(a) and len(b) else []
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


class _Bounds:
    """Bounds of the scores in every cell, from the entries and radii of both halves."""

    def __init__(self, codebooks: list[np.ndarray], radii: list[np.ndarray]):
        self.codebooks, self.radii = codebooks, radii
        self.split = codebooks[0].shape[1]

    def of(self, v: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Lowest and highest half scores by entry, for each half of a vector."""
        out = []
        for half, entries, radii in zip((v[: self.split], v[self.split :]), self.codebooks, self.radii):
            half = half.astype(float)
            length = float(np.sqrt(half @ half))
            middle, reach = entries @ half, length * radii
            # Rounding of the products, generously.
            reach = reach + 1e-9 * (1 + length * (np.sqrt((entries**2).sum(axis=1)) + radii))
            out.append((middle - reach, middle + reach))
        return out


class _Tile:
    """One tile's rows, in the order of their cells."""

    def __init__(self, table: pa.Table, width: int):
        cells = np.stack([table[c].to_numpy() for c in "ab"])
        order = np.lexsort(cells[::-1])
        self.ids, self.labels = table["vec_id"].to_numpy()[order], table["group"].to_numpy()[order]
        self.v = matrix(table["v"], width)[order]
        self.codes = [np.unique(c) for c in cells]
        at = [np.searchsorted(codes, c[order]) for codes, c in zip(self.codes, cells)]
        flat = at[0] * len(self.codes[1]) + at[1]
        self.ends = np.searchsorted(flat, np.arange(len(self.codes[0]) * len(self.codes[1]) + 1))
        self._largest = float(np.abs(self.v.astype(float)).max())
        self._float = self.v.astype(float)

    def scores(self, rows: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Exact inner products, held within 64 bits."""
        if self._largest * float(np.abs(v.astype(float)).max()) * len(v) < EXACT:
            return (self._float[rows] @ v.astype(float)).astype(np.int64)
        sums = self.v[rows].astype(object) @ v.astype(object)
        return np.array([max(_LOWEST, min(_HIGHEST, s)) for s in sums], np.int64)


def search_tile(tile: _Tile, bounds: _Bounds, anchor: int, label: int, v: np.ndarray, same: bool,
                windows: list[tuple[int, int]], k: int) -> list[tuple[int, int, int]]:
    """Window number, score and id of the ``k`` best rows in each window of scores.

    A window is the lowest and highest score wanted.  Only rows of the anchor's
    label count if ``same`` is set, else only those of others.
    """
    (low_a, high_a), (low_b, high_b) = (tuple(x[codes] for x in half) for half, codes in zip(bounds.of(v), tile.codes))
    needed, highest = [w[0] for w in windows], max(w[1] for w in windows)
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]

    def take(cells: list[np.ndarray]) -> None:
        rows = np.concatenate(cells)
        rows = rows[((tile.labels[rows] == label) == same) & (tile.ids[rows] != anchor)]
        scores, ids = tile.scores(rows, v), tile.ids[rows]
        for i, (_, top) in enumerate(windows):
            inside = (scores >= needed[i]) & (scores <= top)
            if inside.any():
                s, x = np.concatenate([best[i][0], scores[inside]]), np.concatenate([best[i][1], ids[inside]])
                order = np.lexsort((x, np.invert(s)))[:k]
                best[i] = s[order], x[order]
                if len(order) == k:
                    needed[i] = int(best[i][0][-1])

    held, size = [], 0
    for bound, a, b in cells_by_bound(high_a, high_b):
        if bound < min(needed):
            break
        cell = a * len(high_b) + b
        start, end = tile.ends[cell], tile.ends[cell + 1]
        if end > start and low_a[a] + low_b[b] <= highest:
            held.append(np.arange(start, end))
            size += end - start
            if size >= STEP:
                take(held)
                held, size = [], 0
    if held:
        take(held)
    return [(i, int(s), int(x)) for i, found in enumerate(best) for s, x in zip(*found)]


class MultiIndex:
    """The inverted multi-index of a table of whole-number vectors.

    ``rows`` needs ``vec_id``, ``group`` (label number) and ``v`` (array of long).
    """

    def __init__(self, rows: DataFrame):
        self._width = max(2, rows.agg(F.max(F.size("v"))).first()[0] or 0)
        fit = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).select("v").toArrow()["v"], self._width)
        split = self._width // 2
        halves = fit[:, :split].astype(float), fit[:, split:].astype(float)
        codebooks = [fit_entries(half, ENTRIES) if len(half) else np.zeros((1, half.shape[1])) for half in halves]
        width = self._width

        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                v = matrix(batch.column("v"), width).astype(float)
                for name, reach, half, entries in zip("ab", ("ra", "rb"), (v[:, :split], v[:, split:]), codebooks):
                    own, away = nearest_entry(half, entries)
                    batch = batch.append_column(name, pa.array(own.astype(np.int32))).append_column(reach, pa.array(away))
                yield batch

        indexed = saved(rows.select("vec_id", "group", "v").mapInArrow(
            assign, "vec_id long, group long, v array<long>, a int, ra double, b int, rb double"), "multi-index")
        # At most a row per cell, whatever the size of the table.
        cells = indexed.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("ra").alias("ra"), F.max("rb").alias("rb")) \
            .orderBy("a", "b").collect()
        radii = [np.zeros(len(c)) for c in codebooks]
        for c in cells:
            radii[0][c.a], radii[1][c.b] = max(radii[0][c.a], c.ra), max(radii[1][c.b], c.rb)
        self._bounds = _Bounds(codebooks, radii)
        tiles = tile_numbers([c.n for c in cells], TILE)
        self._cells = [np.array(x, np.int64) for x in zip(*((c.a, c.b, *t) for c, t in zip(cells, tiles)))]
        places = rows.sparkSession.createDataFrame([(c.a, c.b, *t) for c, t in zip(cells, tiles)], "a int, b int, first int, parts int")
        tile = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
        self.rows = indexed.join(F.broadcast(places), ["a", "b"]).select("vec_id", "group", "v", "a", "b", tile.alias("tile"))
        self._folder, self._files = write_tiles(self.rows, "index-tiles")
        self._n_tiles = sum(tiles[-1]) if tiles else 1

    def _tiles_for(self):
        """Tiles besides its own that an anchor has to search."""
        bounds, (a, b, first, parts) = self._bounds, self._cells or [np.empty(0, np.int64)] * 4
        width = self._width

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for v, own, windows in zip(matrix(batch.column("v"), width), batch.column("tile").to_pylist(),
                                           batch.column("windows").to_pylist()):
                    (low_a, high_a), (low_b, high_b) = bounds.of(v)
                    able = ((high_a[a] + high_b[b] >= min(w["low"] for w in windows))
                            & (low_a[a] + low_b[b] <= max(w["high"] for w in windows)))
                    tiles = {t for f, p in zip(first[able].tolist(), parts[able].tolist()) for t in range(f, f + p)}
                    found.append(sorted(tiles - {own}))
                yield pa.RecordBatch.from_arrays([batch.column("tile"), pa.array(found, pa.list_(pa.int32()))], ["own", "tiles"])

        return run

    def _search(self, anchors: DataFrame, pairs: DataFrame, same: bool, k: int) -> DataFrame:
        """Search the pairs of anchor tiles (``own``) and index tiles (``tile``)."""
        bounds, width, folder = self._bounds, self._width, self._folder
        anchor_folder, anchor_files = write_tiles(anchors, "anchor-tiles")

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, tile = None, None
            for batch in batches:
                for file, anchor_file in zip(batch.column("file").to_pylist(), batch.column("anchor_file").to_pylist()):
                    if file != at:
                        at, tile = file, _Tile(read_tile(folder, file), width)
                    table = read_tile(anchor_folder, anchor_file)
                    out = []
                    for v, r in zip(matrix(table["v"], width), table.drop_columns(["v"]).to_pylist()):
                        windows = [(w["low"], w["high"]) for w in r["windows"]]
                        out += [(r["vec_id"], *row) for row in search_tile(
                            tile, bounds, r["vec_id"], r["group"], v, same, windows, k)]
                    columns = zip(*out) if out else [()] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                     ["anchor_id", "window", "score", "vec_id"])

        named = (pairs.join(self._files, "tile")
                 .join(anchor_files.withColumnsRenamed({"tile": "own", "file": "anchor_file"}), "own"))
        # Tile numbers are few bytes but much work, so adaptive execution must not join their tasks.
        return named.repartition(self._n_tiles, "tile").sortWithinPartitions("tile").select("file", "anchor_file").mapInArrow(
            run, "anchor_id long, window long, score long, vec_id long")

    def best_in_windows(self, anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """The ``k`` best rows of every window of scores of every anchor.

        ``anchors`` are rows of ``self.rows`` with ``windows``, an array of ``low`` and
        ``high``.  Returns ``anchor_id``, ``window`` (its index), ``score``, ``vec_id``
        and ``rank``, ties going to the smaller id.
        """
        best_first = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")

        def best(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

        anchors = saved(anchors, "anchors")
        near = saved(best(self._search(anchors, anchors.select(F.col("tile").alias("own"), "tile").distinct(), same, k)), "near-rows")
        # What a full window has found already is the least that other tiles must offer.
        full = (near.where(F.col("rank") == k).groupBy("anchor_id")
                .agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("least")))
        raised = F.transform("windows", lambda w, i: F.struct(
            F.greatest(w.low, F.col("least")[i.cast("long")]).alias("low"), w.high.alias("high")))
        open_ = saved(anchors.join(full, anchors["vec_id"] == full["anchor_id"], "left")
                      .select(*[anchors[c] for c in anchors.columns if c != "windows"], raised.alias("windows")), "open-anchors")
        pairs = (open_.select("v", "tile", "windows").mapInArrow(self._tiles_for(), "own int, tiles array<int>")
                 .select("own", F.explode("tiles").alias("tile")).distinct())
        far = self._search(open_, pairs, same, k)
        return best(near.drop("rank").unionByName(far))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: float = 256.0) -> DataFrame:
    """Hard negatives of every anchor for each of its nearest rows of the same label.

    ``vectors`` needs ``vec_id`` (unique), ``label`` and ``embedding``; other columns
    are ignored.  A component x counts as floor(``scale`` * x), and scores are inner
    products.  Rows without a label, and those whose vector is null or holds a null,
    infinite or undefined component, take no part; shorter vectors count as filled
    up with zeros.  An anchor's positives are its ``positives`` best other rows of
    the same label.  For each of them come the ``negatives`` best rows of other
    labels that score from ``least_percent`` to ``most_percent`` of it; anchors
    without positives, and positives without such rows, give no rows.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; ties go to the smaller id.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("label").isNotNull() & is_finite("embedding"))
    rows = saved(rows.select(F.col("vec_id").cast("long"), F.xxhash64(F.col("label").cast("string")).alias("group"), scaled.alias("v"),
                             F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "labelled-vectors")
    index = MultiIndex(rows)
    anchors = index.rows.join(rows.where("is_anchor").select("vec_id"), "vec_id", "left_semi").dropDuplicates(["vec_id"])

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = F.array(window(F.lit(_LOWEST), F.lit(_HIGHEST)))
    best = saved(index.best_in_windows(anchors.withColumn("windows", everything), same=True, k=positives), "positives")
    # Scores below 0 have an empty window.
    wanted = (best.where("score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_set("score")).alias("scores"))
              .withColumn("windows", F.transform("scores", lambda s: window(
                  F.ceil(s.cast("decimal(28,0)") * least_percent / 100), F.floor(s.cast("decimal(28,0)") * most_percent / 100)))))
    with_windows = anchors.join(wanted, anchors["vec_id"] == wanted["anchor_id"]).select(*[anchors[c] for c in anchors.columns], "windows")
    found = index.best_in_windows(with_windows, same=False, k=negatives)
    scored = found.join(wanted.select("anchor_id", "scores"), "anchor_id").select(
        "anchor_id", F.col("scores")[F.col("window").cast("int")].alias("positive_score"), "rank",
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return (best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(scored, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
