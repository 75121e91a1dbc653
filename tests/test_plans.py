"""Physical plans: pruning, pushdown, partial aggregation and top-k pruning.

Run on delimited text inputs, as the job reads them.
"""

import os

import pytest
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import ranking, stats
from reelstats.sources import delimited


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def text_inputs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("text"))
    # Made-up catalogue and ratings, written as the job's text inputs.
    movies = spark.createDataFrame([(i, f"T{i} (1990)", "Drama") for i in range(1, 50)], schemas.MOVIES)
    ratings = spark.createDataFrame([(u, m, float(1 + (u * m) % 5), 100 + u)
                                     for u in range(1, 30) for m in range(1, 50, 3)], schemas.RATINGS)
    for name, df in (("movies.dat", movies), ("ratings.dat", ratings)):
        df.select(F.concat_ws("::", *[F.col(c).cast("string") for c in df.columns])) \
            .coalesce(1).write.text(os.path.join(folder, name))
    return delimited.read_inputs(spark, folder)


def test_movie_ratings_prunes_and_aggregates_before_join(text_inputs):
    movies, ratings = text_inputs
    plan = plan_of(stats.movie_ratings(movies, ratings))
    assert "ReadSchema: struct<movieId:bigint,rating:float>" in plan
    assert "partial_max" in plan and "partial_avg" in plan
    assert "Join" in plan and "Inner" in plan
    assert plan.index("partial_avg") > plan.index("Join")  # the aggregate sits below the join


def test_lookups_push_filters_into_the_scans(text_inputs):
    movies, ratings = text_inputs
    plan = plan_of(stats.movie_avg_lookup(stats.movie_ratings(movies, ratings), 1))
    assert plan.count("EqualTo(movieId,1)") == 2
    plan = plan_of(ranking.user_top_count(ratings, 1))
    assert plan.count("EqualTo(userId,1)") == 2


def test_top_movies_ranks_from_partial_counts(text_inputs):
    _, ratings = text_inputs
    plan = plan_of(ranking.top_k(ratings, 3))
    assert "partial_count" in plan  # rows counted per (user, value) before any shuffle
    assert "Window" in plan


def test_global_top_k_prunes_each_partition(spark, text_inputs):
    _, ratings = text_inputs
    plan = plan_of(ranking.most_active_users(ratings, 5))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latin1_text_needs_encoding_option(spark, tmp_path):
    # A made-up catalogue line saved in Latin-1 rather than UTF-8.
    path = tmp_path / "movies.dat"
    path.write_bytes("2::Café Noir (1991)::Film-Noir\n".encode("latin-1"))
    title = delimited.read_movies(spark, str(path)).collect()[0].title
    assert "�" in title
    fixed = delimited.read_movies(spark, str(path), encoding="ISO-8859-1").collect()[0].title
    assert fixed == "Café Noir (1991)"
