"""Approximate answers checked against exact counts and their stated error bounds."""

import math

from pyspark.sql import functions as F

from reelstats import tables
from reelstats.operators import sketches


def test_approx_distinct_raters_within_bounds(spark, odd_dir):
    ratings = tables.load(spark, odd_dir, "ratings")
    exact = {r.movieId: r.n for r in ratings.where("movieId IS NOT NULL AND userId IS NOT NULL")
             .groupBy("movieId").agg(F.countDistinct("userId").alias("n")).collect()}
    est = {r.movieId: r.est_users for r in sketches.approx_distinct_raters(ratings).collect()}
    assert est.keys() == exact.keys()
    tight = sum(abs(est[m] - n) <= 0.05 * n + 2 for m, n in exact.items())
    assert tight >= 0.99 * len(exact)
    assert all(abs(est[m] - n) <= 0.2 * n + 2 for m, n in exact.items())


def test_approx_median_rank_error(spark, odd_dir):
    ratings = tables.load(spark, odd_dir, "ratings")
    valid = ratings.where("movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)")
    values = {}
    for r in valid.select("movieId", "rating").collect():
        values.setdefault(r.movieId, []).append(r.rating)
    med = {r.movieId: r.median_rating for r in sketches.approx_rating_median(ratings).collect()}
    assert med.keys() == values.keys()
    for m, vs in values.items():
        n = len(vs)
        assert med[m] in vs
        assert sum(v < med[m] for v in vs) <= 0.51 * n
        assert sum(v <= med[m] for v in vs) >= 0.49 * n


def test_heavy_hitters_bounds(spark, odd_dir):
    ratings = tables.load(spark, odd_dir, "ratings")
    n = ratings.count()
    exact = {r.movieId: r["count"] for r in ratings.groupBy("movieId").count().collect()
             if r.movieId is not None}
    got = {r.movieId: r.est_count for r in sketches.heavy_hitter_movies(ratings).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[m] >= 0.009 * n and abs(c - exact[m]) <= 0.001 * n for m, c in got.items())


def test_sample_size_and_repeatability(spark, small_dir):
    ratings = tables.load(spark, small_dir, "ratings")
    n, p = ratings.count(), 0.01
    a = sketches.ratings_sample(ratings, p, 7)
    k = a.count()
    assert abs(k - p * n) <= 4 * math.sqrt(n * p * (1 - p))
    assert a.exceptAll(sketches.ratings_sample(ratings, p, 7)).count() == 0
    assert a.exceptAll(ratings).count() == 0
