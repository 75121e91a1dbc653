"""Data-quality views of the catalogue and the rating events.

These make visible what the statistics silently include or drop: ratings of
films the catalogue lacks, catalogue entries nobody rated, duplicate ids,
repeated and re-rated pairs, and counts of each kind of problem.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import text


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """The current rating of each (user, film): the row with the largest timestamp.

    On equal timestamps the highest rating wins (NaN highest, null lowest).
    ``max`` over a (timestamp, rating) struct orders exactly that way and is a
    partial aggregate, so a pair with very many events is combined map-side.
    """
    keyed = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    latest = keyed.groupBy("userId", "movieId").agg(
        F.max(F.struct("timestamp", "rating")).alias("_last"))
    return latest.select("userId", "movieId", "_last.rating", "_last.timestamp")


def repeated_rating_pairs(ratings: DataFrame) -> DataFrame:
    """(user, film) pairs with two or more rows: rows, distinct values, first/last time."""
    keyed = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    per_value = keyed.groupBy("userId", "movieId", "rating").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"))
    return (per_value.groupBy("userId", "movieId")
            .agg(F.sum("_n").alias("n_rows"), F.count("rating").alias("n_values"),
                 F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"))
            .where(F.col("n_rows") >= 2))


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating rows whose non-null film id is absent from the catalogue."""
    ids = movies.select("movieId").where(F.col("movieId").isNotNull()).distinct()
    return ratings.where(F.col("movieId").isNotNull()).join(ids, on="movieId", how="left_anti") \
        .select(*ratings.columns)


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows whose id no rating row refers to (null-only ratings count)."""
    rated = ratings.select("movieId").where(F.col("movieId").isNotNull()).distinct()
    return movies.join(rated, on="movieId", how="left_anti").select(*movies.columns)


def duplicate_catalogue_ids(movies: DataFrame) -> DataFrame:
    """Ids on two or more catalogue rows, with their row and distinct-title counts."""
    per_title = movies.groupBy("movieId", "title").agg(F.count(F.lit(1)).alias("_n"))
    return (per_title.groupBy("movieId")
            .agg(F.sum("_n").alias("n_rows"), F.count("title").alias("n_titles"))
            .where(F.col("n_rows") >= 2))


def latest_catalogue_entry(parsed_movies: DataFrame) -> DataFrame:
    """One row per non-null id: the entry with the largest ``line_no`` wins."""
    latest = (parsed_movies.where(F.col("movieId").isNotNull())
              .groupBy("movieId")
              .agg(F.max(F.struct("line_no", "title", "genres")).alias("_e")))
    return latest.select("movieId", "_e.title", "_e.genres", "_e.line_no")


def _excess_rows(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row with column ``name``: rows minus distinct ``keys`` combinations (nulls equal)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias(name)))


def _report(parts: list[DataFrame]) -> DataFrame:
    """One (check_name, n_rows) row per column of the one-row ``parts``."""
    rows = [part.unpivot([], part.columns, "check_name", "n_rows") for part in parts]
    return reduce(DataFrame.unionByName, rows)


def ratings_validation_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Eight (check_name, n_rows) counts of problems in the rating table.

    All checks derive from one aggregate of the table by distinct row (with
    its multiplicity), so the rating table is scanned and shuffled once.  Three
    passes read that exchange: row by row, per film and per (user, film).
    """
    by_row = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("_n"))
    n, r = F.col("_n"), F.col("rating")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    row_checks = by_row.agg(
        rows_where(F.col("userId").isNull()).alias("null_user"),
        rows_where(F.col("movieId").isNull()).alias("null_movie"),
        rows_where(r.isNull()).alias("null_rating"),
        rows_where(F.isnan(r)).alias("nan_rating"),
        rows_where(r.isNotNull() & ~F.isnan(r) & ~r.isin(1.0, 2.0, 3.0, 4.0, 5.0)).alias("off_scale"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_row"),
    )
    # Conditional sums rather than filters: a filter on grouping columns would be
    # pushed below the shared aggregate and give each branch its own scan.
    ids = movies.select("movieId").where(F.col("movieId").isNotNull()).distinct()
    per_movie = by_row.groupBy("movieId").agg(F.sum("_n").alias("_n"))
    unknown = per_movie.join(ids, on="movieId", how="left_anti").agg(
        F.coalesce(F.sum(F.when(F.col("movieId").isNotNull(), F.col("_n"))), F.lit(0)).alias("unknown_movie"))
    per_pair = by_row.groupBy("userId", "movieId").agg(F.sum("_n").alias("_n"))
    both_ids = F.col("userId").isNotNull() & F.col("movieId").isNotNull()
    repeated = per_pair.agg(
        F.coalesce(F.sum(F.when(both_ids, F.col("_n") - 1)), F.lit(0)).alias("repeated_pair"))
    return _report([row_checks, unknown, repeated])


def catalogue_validation_report(movies: DataFrame) -> DataFrame:
    """Seven (check_name, n_rows) counts of problems in the catalogue."""
    g, t = F.col("genres"), F.col("title")
    known = list(text.KNOWN_GENRES)
    unknown_genre = g.isNotNull() & (g != text.NO_GENRES) & F.exists(
        F.split(g, r"\|", -1), lambda item: ~item.isin(*known))
    no_year = ~F.coalesce(F.trim(t).rlike(r"\([0-9]{4}\)\z"), F.lit(False))
    row_checks = movies.agg(
        F.count(F.when(g.isNull(), 1)).alias("null_genres"),
        F.count(F.when(g == text.NO_GENRES, 1)).alias("no_genres_listed"),
        F.count(F.when(unknown_genre, 1)).alias("unknown_genre"),
        F.count(F.when(no_year, 1)).alias("no_year"),
        F.count(F.when(t != F.trim(t), 1)).alias("padded_title"),
    )
    return _report([_excess_rows(movies, ["movieId"], "duplicate_id"),
                    _excess_rows(movies, movies.columns, "repeated_row"), row_checks])


def _same(a, b):
    """Null-safe equality where NaN equals NaN (Spark's ``<=>`` on floats)."""
    return a.eqNullSafe(b)


def version_diff(old_movie_ratings: DataFrame, new_movie_ratings: DataFrame,
                 rel_tol: float = 1e-9) -> DataFrame:
    """Per film id in either version: 'added', 'removed', 'changed' or 'same'.

    Duplicate catalogue rows of an id count once: both inputs are reduced to
    one statistics row per id before the full outer join.
    """
    cols = ["max_rating", "min_rating", "avg_rating"]

    def per_id(df, tag):
        return (df.select("movieId", *cols).dropDuplicates(["movieId"])
                .select("movieId", *[F.col(c).alias(f"{tag}_{c}") for c in cols],
                        F.lit(True).alias(f"{tag}_present")))

    old, new = per_id(old_movie_ratings, "o"), per_id(new_movie_ratings, "n")
    joined = old.join(new, on="movieId", how="full_outer")
    oa, na = F.col("o_avg_rating"), F.col("n_avg_rating")
    avg_same = _same(oa, na) | (F.abs(oa - na) <= F.lit(rel_tol) * F.greatest(F.abs(oa), F.abs(na)))
    same = (_same(F.col("o_max_rating"), F.col("n_max_rating"))
            & _same(F.col("o_min_rating"), F.col("n_min_rating"))
            & F.coalesce(avg_same, F.lit(False)))
    status = (F.when(F.col("o_present").isNull(), "added")
              .when(F.col("n_present").isNull(), "removed")
              .when(same, "same").otherwise("changed"))
    return joined.select("movieId", status.alias("status"),
                         oa.alias("old_avg"), na.alias("new_avg"))
