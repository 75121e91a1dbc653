"""Reports over the typed tables in a data folder.

Each function takes a session and the folder holding the Parquet tables
(``movies``, ``users``, ``ratings``, ``movie_lines``, ``rating_lines``) and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import tables
from reelstats.operators import activity, debiasing, films, learning, quality, ranking, similarity, sketches, stats
from reelstats.session import materialize, work_dir
from reelstats.sources.parquet import new_version, read_parquet, write_versioned

# Parameters of the standard reports.
TOP_K = 3
WIDE_TOP_K = 10
LOOKUP_MOVIE_ID = 1
LOOKUP_USER_ID = 1
AS_OF_CUTOFF = 1041379200  # 2003-01-01 00:00:00 UTC, epoch seconds
PREVIEW_ROWS = 5

_LOG = logging.getLogger(__name__)


def _load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [tables.load(spark, data_dir, n) for n in names]


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film id (null and unknown ids included): max, min and mean rating."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return stats.rating_stats(ratings)


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated catalogue row with its film's rating statistics."""
    movies, ratings = _load(spark, data_dir, "movies", "ratings")
    return stats.movie_ratings(movies, ratings)


def rating_stats_as_of(spark: SparkSession, data_dir: str, cutoff: int = AS_OF_CUTOFF) -> DataFrame:
    """``movie_ratings`` as it stood at ``cutoff``, from earlier ratings only."""
    movies, ratings = _load(spark, data_dir, "movies", "ratings")
    return stats.rating_stats_as_of(movies, ratings, cutoff)


def movie_avg_lookup(spark: SparkSession, data_dir: str, movie_id: int = LOOKUP_MOVIE_ID) -> DataFrame:
    """One film's mean rating, one row per catalogue row of the id."""
    return stats.movie_avg_lookup(movie_ratings(spark, data_dir), movie_id)


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: max, min, mean rating and number of rating rows."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return stats.user_rating_stats(ratings)


def user_rating_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with its rank within its user (highest first, ties share)."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return ranking.rank_within(ratings, "userId", "rating")


def top_movies(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each user's rating rows ranked ``k`` or better, ties kept."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return ranking.top_k(ratings, k)


def top_movies_k(spark: SparkSession, data_dir: str, k: int = WIDE_TOP_K) -> DataFrame:
    """``top_movies`` for a caller-chosen ``k`` (10 by default)."""
    return top_movies(spark, data_dir, k)


def user_top_count(spark: SparkSession, data_dir: str, user_id: int = LOOKUP_USER_ID) -> DataFrame:
    """One row: the number of ``top_movies`` rows of one user."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return ranking.user_top_count(ratings, user_id, TOP_K)


def movie_top_raters(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each film's rating rows ranked ``k`` or better by rating, ties kept."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return ranking.rank_within(ratings, "movieId", "rating", max_rank=k)


def top_movies_titled(spark: SparkSession, data_dir: str) -> DataFrame:
    """``top_movies`` with title and genres; picks of unknown films keep nulls."""
    movies, ratings = _load(spark, data_dir, "movies", "ratings")
    return ranking.top_movies_titled(ranking.top_k(ratings, TOP_K), movies)


def preview_rows(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` catalogue rows with the smallest ids."""
    (movies,) = _load(spark, data_dir, "movies")
    return movies.orderBy("movieId").limit(n)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating table exactly as stored, with its stored schema."""
    return read_parquet(spark, tables.table_path(data_dir, "ratings"))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 users with the most rating rows, ties at the cut kept."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return ranking.most_active_users(ratings, 100)


def movie_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 films by mean rating among films with 100 or more valid ratings."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return ranking.movie_leaderboard(ratings, 50, 100)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rating rows of its films, max, min and mean rating."""
    movies, ratings = _load(spark, data_dir, "movies", "ratings")
    return stats.genre_rating_stats(movies, ratings)


def top_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the ten best-rated films with 50 or more valid ratings, ties kept."""
    movies, ratings = _load(spark, data_dir, "movies", "ratings")
    return stats.top_movies_by_genre(movies, ratings, 10, 50)


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: rating rows, mean rating and lift over the user's mean."""
    movies, ratings = _load(spark, data_dir, "movies", "ratings")
    return stats.user_genre_affinity(movies, ratings)


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year in titles: films rated, rating rows, mean rating."""
    movies, ratings = _load(spark, data_dir, "movies", "ratings")
    return stats.release_year_stats(movies, ratings)


def rating_stats_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (gender, age band): rating rows, distinct raters, mean rating."""
    ratings, users = _load(spark, data_dir, "ratings", "users")
    return stats.rating_stats_by_demographic(ratings, users)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: rating rows, distinct raters, mean rating."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return stats.monthly_activity(ratings)


def movie_star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: counts on each whole star, other values and nulls."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return stats.movie_star_histogram(ratings)


def rolling_movie_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and day: count and mean over the trailing 30 days."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return stats.rolling_movie_average(ratings, 30)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating of each (user, film), the latest event winning."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return quality.latest_rating_per_pair(ratings)


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, film) pairs rated more than once."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return quality.repeated_rating_pairs(ratings)


def unknown_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows of films absent from the catalogue."""
    ratings, movies = _load(spark, data_dir, "ratings", "movies")
    return quality.unknown_movie_ratings(ratings, movies)


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows no rating refers to."""
    movies, ratings = _load(spark, data_dir, "movies", "ratings")
    return quality.unrated_movies(movies, ratings)


def duplicate_catalogue_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with two or more catalogue rows."""
    (movies,) = _load(spark, data_dir, "movies")
    return quality.duplicate_catalogue_ids(movies)


def ratings_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of problem in the rating table."""
    ratings, movies = _load(spark, data_dir, "ratings", "movies")
    return quality.ratings_validation_report(ratings, movies)


def catalogue_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of problem in the catalogue."""
    (movies,) = _load(spark, data_dir, "movies")
    return quality.catalogue_validation_report(movies)


def version_diff(spark: SparkSession, data_dir: str, cutoff: int = AS_OF_CUTOFF) -> DataFrame:
    """``movie_ratings`` as of ``cutoff`` against today's, per film id."""
    movies, ratings = _load(spark, data_dir, "movies", "ratings")
    return quality.version_diff(stats.rating_stats_as_of(movies, ratings, cutoff),
                                stats.movie_ratings(movies, ratings))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per film."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return sketches.approx_distinct_raters(ratings)


def approx_rating_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating per film."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return sketches.approx_rating_median(ratings)


def heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with at least 1% of all rating rows."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return sketches.heavy_hitter_movies(ratings, 0.01)


def ratings_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """About one percent of the rating rows, chosen independently per row."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return sketches.ratings_sample(ratings, fraction, seed)


PREDICTION_CUTOFF = 1041379200  # 2003-01-01 00:00:00 UTC: train before, test from here on


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings for the later (user, film) pairs, learned from earlier ones.

    The test error is logged.
    """
    (ratings,) = _load(spark, data_dir, "ratings")
    pairs = materialize(learning.whole_star_pairs(ratings))
    train, test = learning.time_split(pairs, PREDICTION_CUTOFF)
    mu, items, users = learning.fit_tuned(train)
    predictions = materialize(learning.predict(test, mu, items, users))
    error = learning.root_mean_square_error(predictions, test).first()
    _LOG.info("rating prediction: RMSE %s over %s test pairs", error.rmse, error.n_pairs)
    return predictions


def rating_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the prediction model next to the per-film mean baseline."""
    (ratings,) = _load(spark, data_dir, "ratings")
    pairs = materialize(learning.whole_star_pairs(ratings))
    train, test = learning.time_split(pairs, PREDICTION_CUTOFF)
    return learning.prediction_error(train, test)


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen films per user with the highest factor-model score."""
    (ratings,) = _load(spark, data_dir, "ratings")
    seen = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()) \
        .select("userId", "movieId")
    return learning.als_recommendations(materialize(learning.whole_star_pairs(ratings)), seen, k=10)


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film, the five films whose current ratings are most alike (cosine)."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return similarity.similar_movies(quality.latest_rating_per_pair(ratings), k=5)


def user_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sittings: rows at most half an hour apart, with their times, rows and films."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return activity.user_rating_sessions(ratings)


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first rating and month since: cohort size and users still rating."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return activity.rater_cohort_retention(ratings)


def movie_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and quarter: mean rating and its change from the quarter before."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return activity.movie_rating_drift(ratings)


def debiased_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: its rating level after allowing for harsh and generous raters."""
    (ratings,) = _load(spark, data_dir, "ratings")
    return debiasing.debiased_movie_scores(ratings)


def merged_film_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per film over all its catalogue ids; the mapping from id to film is written."""
    movies, ratings = _load(spark, data_dir, "movies", "ratings")
    mapping = write_versioned(films.film_ids(movies), work_dir(spark, "films"), "film_ids", new_version())
    return films.merged_film_ratings(read_parquet(spark, mapping), ratings)
