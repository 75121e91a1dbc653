"""Vector search and embedding duplicates against full products."""

import numpy as np
import pytest

from reelstats.llm import embedding_duplicates as duplicates
from reelstats.llm import vector_search
from reelstats.llm.embedding_duplicates import embedding_duplicates
from reelstats.llm.vector_search import inner_product_search
from tests.llm.test_near_duplicates import components

SCHEMA = "vec_id long, embedding array<float>, n long"


def vectors():
    # Vectors made up for the test: a cluster, repeats, and rows that take no part.
    rng = np.random.default_rng(4)
    center = rng.normal(size=12)
    rows = [(center + rng.normal(size=12) * s).tolist() for s in rng.choice([0.1, 0.3, 0.5, 3.0], 300)]
    rows += [rows[0]] * 15 + [[0.0] * 12, [1e-3] * 12, [500.0] * 12]
    rows += [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    return [(i, r, 1) for i, r in enumerate(rows)]


@pytest.mark.parametrize("block", [8192, 40])
def test_search_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    monkeypatch.setattr(vector_search, "HEAD_VECTORS", 50)
    rows = vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    sound = {r.vec_id: np.floor(np.array(r.embedding) * 1024).astype(int)
             for r in df.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
    want = set()
    for q in (i for i in sound if i % 20 == 0):
        best = sorted((-int(v @ sound[q]), i) for i, v in sound.items() if i != q)[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    got = inner_product_search(df, df.vec_id % 20 == 0).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("tile", [6144, 30])
def test_duplicates_equal_all_cosines(spark, monkeypatch, tile):
    monkeypatch.setattr(duplicates, "TILE", tile)
    monkeypatch.setattr(duplicates, "PIVOTS", 6)
    df = spark.createDataFrame(vectors(), SCHEMA).repartition(4)
    ids = [r.vec_id for r in df.collect()]
    sound = {r.vec_id: np.array(r.embedding, float) for r in df.collect()
             if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)}
    links = [(a, b) for a, v in sound.items() for b, w in sound.items()
             if a < b and v @ w / (np.linalg.norm(v) * np.linalg.norm(w)) >= 0.9]
    lowest = components(ids, links)
    got = {r.vec_id: r for r in embedding_duplicates(df).collect()}
    assert sorted(got) == sorted(ids)
    for i, r in got.items():
        assert r.n_links == sum(i in link for link in links)
        assert r.component_id == lowest[i] and r.kept == (lowest[i] == i)


def test_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert inner_product_search(df, df.vec_id % 2 == 0).count() == 0
    assert embedding_duplicates(df).count() == 0
