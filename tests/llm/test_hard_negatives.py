"""Hard negatives against a search of all rows."""

import numpy as np

from reelstats.llm import hard_negatives
from reelstats.llm.hard_negatives import cells_by_bound, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, a string"


def vectors(n=600, width=8):
    # Vectors made up for the test: clusters that labels cut across, repeats, and rows that take no part.
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(5, width))
    rows = [((centers[i % 5] + rng.normal(size=width) * 0.3).tolist(), int(rng.integers(0, 4))) for i in range(n)]
    rows += [rows[0]] * 25 + [([0.0] * width, 1), ([9.0] * width, 2), ([-3.0] * width, 77), ([1.0] * 3, 1)]
    rows += [(None, 1), (rows[3][0], None), ([None] * width, 1), ([float("nan")] * width, 2), ([float("inf")] * width, 3), ([], 0)]
    return [(i, v, label, "x") for i, (v, label) in enumerate(rows)]


def brute_force(rows, every):
    sound = [(i, np.floor(np.array([*v, *[0] * (8 - len(v))], np.float32).astype(float) * 256).astype(int), label)
             for i, v, label, _ in rows
             if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    for anchor, q, own in sound:
        if anchor % every:
            continue
        scores = sorted((-int(v @ q), i, label) for i, v, label in sound if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == own][:5]:
            inside = [(s, i) for s, i, label in scores if label != own and 30 * -p <= 100 * -s <= 90 * -p]
            for rank, (s, i) in enumerate(inside[:10], 1):
                yield anchor, positive, rank, i, -p, -s


def test_equals_a_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", 64)  # many tiles for little data
    rows = vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in mine_hard_negatives(df, df.vec_id % 10 == 0).collect()]
    want = list(brute_force(rows, 10))
    assert sorted(got) == sorted(want) and len(want) > 1000


def test_rows_without_partners_and_empty_tables(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, "x"), (1, [1.0, 2.0], 2, "x")], SCHEMA)
    for df in (one, one.limit(0)):
        assert mine_hard_negatives(df, df.vec_id % 2 == 0).count() == 0


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 20, 13).astype(float), rng.integers(0, 20, 7).astype(float)
    cells = list(cells_by_bound(a, b))
    assert sorted((i, j) for _, i, j in cells) == [(i, j) for i in range(13) for j in range(7)]
    assert [s for s, _, _ in cells] == sorted((x + y for x in a for y in b), reverse=True)
