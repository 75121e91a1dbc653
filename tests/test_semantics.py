"""Hand-checked cases: ties, nulls, NaN, unknown films and duplicate ids."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats import schemas
from reelstats.operators import ranking, stats

NAN = float("nan")


@pytest.fixture(scope="module")
def two_movies(spark):
    # Made-up catalogue rows and ratings for the test.
    movies = spark.createDataFrame(
        [(31, "The Salt Lantern (1988)", "Drama|Mystery"),
         (47, "Nine Quiet Ferries (2002)", "Documentary")], schemas.MOVIES)
    ratings = spark.createDataFrame(
        [(8, 31, 4.0, 1010000000), (8, 47, 1.0, 1010000060),
         (9, 31, 1.0, 1020000000), (9, 47, 2.0, 1020000060), (9, 47, 2.0, 1020000090)], schemas.RATINGS)
    return movies, ratings


def test_basic_movie_stats_and_top_rows(two_movies):
    movies, ratings = two_movies
    rows = {r.movieId: r for r in stats.movie_ratings(movies, ratings).collect()}
    assert (rows[31].max_rating, rows[31].min_rating, rows[31].avg_rating) == (4.0, 1.0, 2.5)
    assert (rows[47].max_rating, rows[47].min_rating, rows[47].avg_rating) == (2.0, 1.0, 5 / 3)
    ranks = {(r.userId, r.movieId): r.rank for r in ranking.rank_within(ratings).collect()}
    assert ranks == {(8, 31): 1, (8, 47): 2, (9, 31): 3, (9, 47): 1}
    assert ranking.user_top_count(ratings, 9).collect()[0].n_rows == 3
    assert ranking.user_top_count(ratings, 9, k=2).collect()[0].n_rows == 2
    assert stats.movie_avg_lookup(stats.movie_ratings(movies, ratings), 31).collect()[0][0] == 2.5


def test_top_ranks_of_a_group_with_billions_of_ties(spark):
    counts = spark.createDataFrame([(None, 5.0, 3_000_000_000), (None, 4.0, 2), (None, 3.0, 1)],
                                   "userId long, rating float, _n long")
    rows = spark.createDataFrame([(None, 5.0), (None, 4.0)], "userId long, rating float")
    ranks = ranking.ranks_from_counts(counts, "userId", "rating")
    assert [tuple(r) for r in ranking.attach_ranks(rows, ranks, "userId", "rating", 3).collect()] == [(None, 5.0, 1)]


@pytest.fixture(scope="module")
def tie_case(spark):
    # Made-up ratings covering ties, nulls, an unknown film and a duplicated id.
    rows = [(1, 10, 5.0), (1, 11, 5.0), (1, 12, 5.0), (1, 13, 5.0), (1, 15, 4.0),
            (2, 10, 5.0), (2, 11, 4.0), (2, 12, 4.0), (2, 13, 3.0),
            (3, 10, 5.0), (3, 11, 4.0), (3, 12, 3.0), (3, 13, 3.0), (3, 15, 1.0),
            (4, 99, 2.0), (4, 14, None), (5, None, 3.0), (None, 10, 1.0)]
    ratings = spark.createDataFrame([(u, m, r, 100 + i) for i, (u, m, r) in enumerate(rows)],
                                    schemas.RATINGS)
    movies = spark.createDataFrame(
        [(10, "A", "Drama"), (11, "B", "Comedy|Drama"), (12, "C", "War"), (13, "D", "War"),
         (14, "E", None), (15, "F", "Drama"), (15, "F2", "Drama"), (16, "G", "Drama")],
        schemas.MOVIES)
    return movies, ratings


def test_ties_are_kept(tie_case):
    _, ratings = tie_case
    top = ranking.top_k(ratings, 3).collect()
    assert len(top) == 15
    by_user = {}
    for r in top:
        by_user.setdefault(r.userId, []).append(r.rank)
    assert sorted(by_user[1]) == [1, 1, 1, 1]
    assert sorted(by_user[2]) == [1, 2, 2]
    assert sorted(by_user[3]) == [1, 2, 3, 3]
    assert sorted(by_user[4]) == [1, 2]
    assert by_user[5] == [1] and by_user[None] == [1]


def test_join_edges(tie_case):
    movies, ratings = tie_case
    out = {(r.movieId, r.title): r for r in stats.movie_ratings(movies, ratings).collect()}
    assert len(out) == 7
    assert out[(10, "A")].avg_rating == 4.0 and out[(10, "A")].min_rating == 1.0
    assert out[(11, "B")].avg_rating == pytest.approx(13 / 3, rel=0, abs=0)
    assert out[(14, "E")].max_rating is None and out[(14, "E")].avg_rating is None
    assert out[(15, "F")].avg_rating == out[(15, "F2")].avg_rating == 2.5
    assert stats.rating_stats(ratings).count() == 8


def test_nan_rules(spark):
    # Made-up ratings with NaN and null values.
    ratings = spark.createDataFrame(
        [(1, 1, NAN, 1), (1, 1, 2.0, 2), (2, 2, NAN, 3), (2, 3, 5.0, 4), (2, 4, None, 5)],
        schemas.RATINGS)
    s = {r.movieId: r for r in stats.rating_stats(ratings).collect()}
    assert math.isnan(s[1].max_rating) and s[1].min_rating == 2.0 and math.isnan(s[1].avg_rating)
    ranks = {r.movieId: r.rank for r in ranking.rank_within(ratings).where("userId = 2").collect()}
    assert ranks == {2: 1, 3: 2, 4: 3}


def test_rank_equals_window_rank_with_ties_and_nulls(spark, odd_dir):
    from reelstats import tables
    ratings = tables.load(spark, odd_dir, "ratings")
    w = Window.partitionBy("userId").orderBy(F.col("rating").desc_nulls_last())
    want = ratings.withColumn("rank", F.rank().over(w))
    got = ranking.rank_within(ratings)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Laws: rank >= 1 and equal (user, rating) share a rank.
    assert got.where("rank < 1").count() == 0
    assert got.groupBy("userId", "rating").agg(F.countDistinct("rank").alias("n")) \
        .where("n > 1").count() == 0


def test_min_le_mean_le_max(spark, odd_dir):
    from reelstats import tables
    s = stats.rating_stats(tables.load(spark, odd_dir, "ratings"))
    bad = s.where(~F.isnan("avg_rating") & ((F.col("min_rating") > F.col("avg_rating") + 1e-9)
                                            | (F.col("avg_rating") > F.col("max_rating") + 1e-9)))
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from reelstats import tables
    ratings = tables.load(spark, small_dir, "ratings")
    a = ranking.top_k(ratings, 3)
    b = ranking.top_k(ratings.repartition(13, "movieId"), 3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
