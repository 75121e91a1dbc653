"""Rating statistics: per film, per user and per derived group.

Everything here aggregates before it joins.  Per-film aggregates are built with
partial (map-side) aggregation, so a film holding a large share of all rating
rows costs one small partial row per input partition, not one hot reducer.
The joins that follow see one row per film and are cheap whichever side AQE
decides to broadcast.

Statistic rules (Spark's own): nulls are skipped; NaN is larger than every
number, so any NaN makes max and mean NaN, and min is NaN only when every
non-null rating is NaN; a group with only null ratings keeps null statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions import text


def rating_stats(ratings: DataFrame, key: str = "movieId", value: str = "rating") -> DataFrame:
    """Max, min and unrounded mean of ``value`` per ``key`` (null key is a group)."""
    return ratings.groupBy(key).agg(
        F.max(value).alias("max_rating"),
        F.min(value).alias("min_rating"),
        F.avg(value).alias("avg_rating"),
    )


def movie_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows joined (inner) to their film's rating statistics.

    One row per catalogue row whose id has at least one rating row; duplicate
    ids give one row each, unrated and unknown films and null ids drop out.
    """
    return movies.join(rating_stats(ratings), on="movieId", how="inner")


def rating_stats_as_of(movies: DataFrame, ratings: DataFrame, cutoff: int) -> DataFrame:
    """``movie_ratings`` from the ratings made strictly before ``cutoff`` (epoch s)."""
    return movie_ratings(movies, ratings.where(F.col("timestamp") < F.lit(cutoff)))


def movie_avg_lookup(movie_ratings_df: DataFrame, movie_id: int) -> DataFrame:
    """``avg_rating`` of every ``movie_ratings`` row of one film."""
    return movie_ratings_df.where(F.col("movieId") == F.lit(movie_id)).select("avg_rating")


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user (null included): max, min, mean rating and the number of rows."""
    return ratings.groupBy("userId").agg(
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def partial_stats(ratings: DataFrame, keys: list[str], value: str = "rating") -> DataFrame:
    """Mergeable per-key partials: rows, non-null values, sum, max and min.

    These combine exactly across groups (see ``merge_partials``), which lets a
    statistic over a group of films be computed from one row per film instead
    of joining every rating row to the group table.
    """
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(value).alias("_values"),
        F.sum(F.col(value).cast("double")).alias("_sum"),
        F.max(value).alias("_max"),
        F.min(value).alias("_min"),
    )


def merged_mean(total: Column, count: Column) -> Column:
    """Mean from a merged sum and count; null when there are no values."""
    return F.when(count > 0, total / count)


def merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine ``partial_stats`` rows per ``keys`` into the final statistics."""
    return partials.groupBy(*keys).agg(
        F.sum("_rows").alias("n_ratings"),
        F.max("_max").alias("max_rating"),
        F.min("_min").alias("min_rating"),
        merged_mean(F.sum("_sum"), F.sum("_values")).alias("avg_rating"),
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movieId, genre): the normalised genre set over all of a film's rows."""
    return (movies.select("movieId", F.explode(text.genre_items(F.col("genres"))).alias("genre"))
            .where(F.col("movieId").isNotNull())
            .distinct())


def genre_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: rows counted (null ratings included), max, min and mean rating.

    Each rating row counts once for every genre of its film.
    """
    per_movie = partial_stats(ratings.where(F.col("movieId").isNotNull()), ["movieId"])
    joined = per_movie.join(movie_genres(movies), on="movieId", how="inner")
    return merge_partials(joined, ["genre"]).select(
        "genre", "n_ratings", "max_rating", "min_rating", "avg_rating")


def movie_years(movies: DataFrame) -> DataFrame:
    """Distinct (movieId, year) from a trailing ``(YYYY)`` in catalogue titles."""
    return (movies.select("movieId", text.release_year(F.col("title")).alias("year"))
            .where(F.col("movieId").isNotNull() & F.col("year").isNotNull())
            .distinct())


def release_year_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release year: films rated, rating rows and mean rating.

    A rating row counts once per year of its film (a film whose catalogue
    rows disagree on the year counts in each).
    """
    per_movie = partial_stats(ratings.where(F.col("movieId").isNotNull()), ["movieId"])
    joined = per_movie.join(movie_years(movies), on="movieId", how="inner")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("_rows").alias("n_ratings"),
        merged_mean(F.sum("_sum"), F.sum("_values")).alias("avg_rating"),
    )


def rating_stats_by_demographic(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per (gender, age band): rating rows, distinct raters and mean rating.

    Gender is trimmed and upper-cased; null gender and null age are groups of
    their own.  Ratings of null or unknown users are left out.  Ratings are
    first reduced to one partial row per user, so the join with the user table
    and the distinct-rater count need no per-rating shuffle.
    """
    per_user = partial_stats(ratings.where(F.col("userId").isNotNull()), ["userId"])
    people = users.select("userId", F.upper(F.trim("gender")).alias("gender"), "age")
    joined = per_user.join(people, on="userId", how="inner")
    return joined.groupBy("gender", "age").agg(
        F.sum("_rows").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_users"),
        merged_mean(F.sum("_sum"), F.sum("_values")).alias("avg_rating"),
    )


def monthly_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC month ``YYYY-MM``: rating rows, distinct raters, mean rating."""
    per_user_month = partial_stats(
        ratings.withColumn("month", text.utc_month(F.col("timestamp"))), ["month", "userId"])
    return per_user_month.groupBy("month").agg(
        F.sum("_rows").alias("n_ratings"),
        F.count("userId").alias("n_users"),
        merged_mean(F.sum("_sum"), F.sum("_values")).alias("avg_rating"),
    )


def movie_star_histogram(ratings: DataFrame) -> DataFrame:
    """Per film: rows on each whole star 1-5, other values (NaN included), nulls."""
    r = F.col("rating")
    counts = [F.count(F.when(r == F.lit(float(s)), 1)).alias(f"n_{s}") for s in range(1, 6)]
    other = F.count(F.when(r.isNotNull() & (F.isnan(r) | ~r.isin(1.0, 2.0, 3.0, 4.0, 5.0)), 1))
    return (ratings.where(F.col("movieId").isNotNull())
            .groupBy("movieId")
            .agg(*counts, other.alias("n_other"), F.count(F.when(r.isNull(), 1)).alias("n_null")))


def rolling_movie_average(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Per film and UTC day with a valid rating: count and mean over the trailing window.

    The window is the ``days`` days ending with that day (``day_end - days*86400 <
    timestamp <= day_end``).  Rows are first reduced to one partial row per
    (film, day), so the range window runs over days, not over rating rows.
    """
    valid = ratings.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull()
                          & ~F.isnan("rating"))
    daily = (valid.withColumn("day", text.utc_date(F.col("timestamp")))
             .groupBy("movieId", "day")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_s")))
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("movieId").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "movieId", "day",
        F.sum("_n").over(w).alias("n_30d"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("avg_30d"),
    )


def top_movies_by_genre(movies: DataFrame, ratings: DataFrame, k: int = 10,
                        min_ratings: int = 50) -> DataFrame:
    """Per genre, the films ranked ``k`` or better by mean rating, ties kept.

    Only valid ratings count (non-null, not NaN) and only films with at least
    ``min_ratings`` of them take part.  Ratings are reduced to one row per
    film before the genre join, and each genre's window runs over its films.
    """
    valid = ratings.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull()
                          & ~F.isnan("rating"))
    per_movie = (valid.groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
                 .where(F.col("n_ratings") >= F.lit(min_ratings)))
    joined = per_movie.join(movie_genres(movies), on="movieId", how="inner")
    w = Window.partitionBy("genre").orderBy(F.col("avg_rating").desc())
    return (joined.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= F.lit(k))
            .select("genre", "movieId", "n_ratings", "avg_rating",
                    F.col("rank").cast("int").alias("rank")))


def user_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and genre: rating rows, mean rating and its lift over the user's mean.

    ``lift`` = genre mean - the user's overall mean, over non-null ratings
    (NaN rules as everywhere).  A rating counts once for each genre of its
    film; ratings of films without genres count only in the overall mean.
    Users rate a film once or twice, so rating rows are joined to the genres as
    they are and reduced per user and genre, before the shuffle.
    """
    keyed = ratings.where(F.col("userId").isNotNull())
    per_user = keyed.groupBy("userId").agg(F.avg("rating").alias("_user_avg"))
    per_genre = keyed.join(movie_genres(movies), on="movieId", how="inner").groupBy("userId", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    return (per_genre.join(per_user, on="userId", how="inner")
            .select("userId", "genre", "n_ratings", "avg_rating",
                    (F.col("avg_rating") - F.col("_user_avg")).alias("lift")))
