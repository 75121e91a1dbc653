"""Merged films, debiased scores, the released dataset and erased users."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstats import schemas, session, tables
from reelstats.operators import activity, debiasing, films, quality
from reelstats.plans import batch_job, erasure, release
from reelstats.sources import delimited
from reelstats.sources.parquet import read_parquet


def test_ids_linked_by_titles_are_one_film(spark):
    # Catalogue rows and ratings made up for the test.
    movies = spark.createDataFrame(
        [(5, "Quiet  Ferry (1990)", None), (9, " quiet ferry (1990) ", "Drama"), (9, "Ferry (1990)", "Drama"),
         (3, "FERRY (1990)", None), (4, "Ferry", None), (6, "Ferry", None), (7, "Other (1991)", None),
         (7, "Other (1991)", None)], schemas.MOVIES)
    mapping = films.film_ids(movies)
    assert dict(map(tuple, mapping.collect())) == {3: 3, 5: 3, 9: 3, 4: 4, 6: 6, 7: 7}
    ratings = spark.createDataFrame(
        [(1, 5, 2.0, 1), (2, 9, 5.0, 1), (2, 9, None, 1), (1, 6, None, 1), (1, 99, 1.0, 1), (1, None, 1.0, 1)],
        schemas.RATINGS)
    assert {tuple(r) for r in films.merged_film_ratings(mapping, ratings).collect()} == \
        {(3, 3, 3, 5.0, 2.0, 3.5), (6, 1, 1, None, None, None)}


def exact_scores(pairs: pd.DataFrame, penalty: float) -> dict:
    """Film scores from one dense solve over all user and film offsets."""
    users, u = np.unique(pairs.userId, return_inverse=True)
    movies, m = np.unique(pairs.movieId, return_inverse=True)
    design = np.zeros((len(pairs), len(users) + len(movies)))
    design[np.arange(len(pairs)), u] = 1
    design[np.arange(len(pairs)), len(users) + m] = 1
    values = pairs.rating.to_numpy("float64")
    offsets = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]),
                              design.T @ (values - values.mean()))
    return dict(zip(movies.tolist(), offsets[len(users):] + values.mean()))


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_debiased_scores_match_a_dense_solve(spark, request, which):
    ratings = tables.load(spark, request.getfixturevalue(which), "ratings")
    pairs = quality.latest_rating_per_pair(ratings).toPandas()
    want = exact_scores(pairs[np.isfinite(pairs.rating.astype("float64"))], 10.0)
    got = {r.movieId: r.score for r in debiasing.debiased_movie_scores(ratings).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-5


def test_debiased_scores_of_no_ratings(spark):
    assert debiasing.debiased_movie_scores(spark.createDataFrame([], schemas.RATINGS)).count() == 0


def test_rounds_read_users_not_single_ratings(spark, monkeypatch):
    # Ratings made up for the test.
    ratings = spark.createDataFrame([(u, m, float(1 + (u * m) % 5), 1) for u in range(12) for m in range(u % 4, 9)], schemas.RATINGS)
    read, written = [], []

    def noted(df):
        table = session.materialize(df)
        read.append(set(df.inputFiles()))
        written.append(set(table.inputFiles()))
        return table

    monkeypatch.setattr(debiasing, "materialize", noted)
    assert debiasing.debiased_movie_scores(ratings).count() == 9
    # The pairs are the first table; after the start values no round reads them again.
    assert len(read) > 3 and not any(written[0] & files for files in read[3:])


def test_release_files_hold_the_released_rows(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "release")
    released = release.dataset_release_job(spark, odd_dir, folder)
    assert released.groupBy("userId").count().agg(F.min("count")).first()[0] >= 20
    back = delimited.read_ratings(spark, f"{folder}/ratings.dat")
    assert released.count() == back.count() > 0 and back.exceptAll(released).count() == 0
    users = [line.value.split("::") for line in spark.read.text(f"{folder}/users.dat").collect()]
    assert {int(u[0]) for u in users} == {r.userId for r in released.select("userId").distinct().collect()}
    assert all(len(u) == 5 and any(u[1:]) for u in users)
    movies = tables.load(spark, odd_dir, "movies")
    assert spark.read.text(f"{folder}/movies.dat").count() == movies.select("movieId").distinct().count()


def test_erased_users_leave_no_trace(spark, odd_dir, tmp_path):
    movies, ratings = (tables.load(spark, odd_dir, n) for n in ("movies", "ratings"))
    # A film rated only by a user who is erased; the rows are made up for the test.
    movies = movies.unionByName(spark.createDataFrame([(10**9, "Alone (1999)", None)], schemas.MOVIES))
    ratings = ratings.unionByName(spark.createDataFrame([(2, 10**9, 5.0, 10**9)], schemas.RATINGS))
    users = spark.createDataFrame([(1,), (2,), (2,), (10**12,)], "userId long")
    root, version = str(tmp_path / "out"), "20040101000000"
    paths = batch_job.run_from_tables(movies, ratings, root, version)
    want = batch_job.build_outputs(movies, ratings.where("userId is null or userId not in (1, 2)"))
    for _ in range(2):
        erasure.erase_users(spark, root, version, ratings, users)
        for name, path in paths.items():
            rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in want[name].dtypes]
            got, expected = read_parquet(spark, path).select(rounded), want[name].select(rounded)
            assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    with pytest.raises(RuntimeError):
        erasure.erase_users(spark, root, "20050101000000", ratings, users)


def test_rows_of_one_moment_stay_in_one_sitting(spark):
    # Made-up ratings: two rows at the very moment a new sitting starts.
    rows = [(1, 10, 5.0, 1000), (1, 11, 4.0, 9000), (1, 12, 3.0, 9000)]
    found = activity.user_rating_sessions(spark.createDataFrame(rows, schemas.RATINGS)).collect()
    assert sorted(map(tuple, found)) == [(1, 1000, 1000, 1, 1), (1, 9000, 9000, 2, 2)]


def test_ratings_are_dealt_out_once_for_slots_films_and_sittings(spark):
    ratings = spark.createDataFrame([(1, 10, 5.0, 1000)], schemas.RATINGS)  # made up
    plan = activity.user_rating_sessions(ratings)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(userId" in line and "_slot" in line]
    # The ratings for either side of the join, and the sittings that meet them.
    assert len(dealt) == 3 and sum("REPARTITION_BY_COL" in line for line in dealt) == 2
