"""Product codes against plain rounds over all parts."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from reelstats.llm import vector_codes
from reelstats.llm.common import read_table
from reelstats.llm.vector_codes import VectorCodes, build_tree, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label string, code string"


def plain_codes(rows, width, parts, entries, rounds):
    """Codebooks, and code and error by id."""
    kept = sorted((i, [*v, *[0] * (width - len(v))]) for i, v, *_ in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    x = np.floor(np.array([v for _, v in kept], np.float32).astype(float) * 256).astype(int).reshape(len(kept), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def assign():
        return np.stack([((x[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)

    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in set(codes[:, p]):
                own = x[codes[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    codes = assign()
    errors = sum(((x[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(parts))
    return books, {i: (c.tolist(), int(e)) for (i, _), c, e in zip(kept, codes, errors)}


def test_equals_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK", 150)
    monkeypatch.setattr(vector_codes, "LEAF", 12)
    # Vectors made up for the test: clusters, a third of one vector, and rows that are left out.
    rng = np.random.default_rng(2)
    rows = [(3 * i, (rng.normal(size=12) * 0.2 + i % 4).tolist(), "ab"[i % 2], "x") for i in range(400)]
    rows += [(2000 + i, rows[7][1], None, "x") for i in range(200)] + [(1, [0.5] * 5, "a", "x"), (2, [], "b", "x")]
    rows += [(4, None, "a", "x"), (5, [None] * 12, "a", "x"), (7, [float("nan")] * 12, "a", "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    fitted = VectorCodes(df, parts=4, entries=10, rounds=2)
    books, want = plain_codes(rows, 12, 4, 10, 2)
    assert (fitted.codebooks == books).all()
    got = fitted.codes().collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    assert {(r.vec_id, r.label) for r in got} == {(i, label) for i, _, label, _ in rows if i in want}


def test_empty_table_and_huge_components(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert VectorCodes(empty).codes().count() == 0
    huge = spark.createDataFrame([(1, [3e38, -3e38], "a", "x"), (2, [3e38, 1.0], "a", "x")], SCHEMA)
    assert [r.error for r in VectorCodes(huge, parts=2).codes().collect()] == [0, 0]


@pytest.mark.parametrize("scale", [3, 40, vector_codes.LARGEST])
def test_balls_give_the_nearest_entry_of_every_point(scale):
    rng = np.random.default_rng(3)
    points = rng.integers(-scale, scale, (3000, 3))
    tree = build_tree(points)
    for ball in range(len(tree.radius)):
        inside = tree.points[tree.start[ball] : tree.end[ball]]
        assert (inside.sum(0) == tree.sums[ball]).all()
        assert np.sqrt(((inside - tree.center[ball]) ** 2).sum(1)).max() <= tree.radius[ball] * (1 + 1e-9) + 1e-9
    entries = points[:50]
    codes, sums, counts = nearest_entries(tree, entries)
    assert (codes == ((points[:, None] - entries) ** 2).sum(2).argmin(1)).all()
    assert (sums.sum(0) == points.sum(0)).all() and counts.sum() == len(points)


def test_query_adds_sums_by_label_and_digest(spark, tiny_dir):
    rows = vector_codes.coded_embeddings(spark, tiny_dir).collect()
    labels = {r.vec_id: r.label for r in read_table(spark, tiny_dir, "embeddings").collect()}
    sums = Counter()
    for r in rows:
        sums[labels[r.vec_id]] += r.error
    assert all(r.label_error == sums[labels[r.vec_id]] and len(r.code) == 32 for r in rows) and len(rows) == len(labels)
    books = VectorCodes(read_table(spark, tiny_dir, "embeddings")).codebooks
    text = ",".join(str(int(x)) for part in books for entry in part for x in entry)
    assert {r.codebooks_sha256 for r in rows} == {hashlib.sha256(text.encode()).hexdigest()}
