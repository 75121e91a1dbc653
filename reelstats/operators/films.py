"""Films entered in the catalogue under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators import stats
from reelstats.operators.components import connected_components


def film_ids(movies: DataFrame) -> DataFrame:
    """Every catalogue id with the smallest id of its film: ``movieId``, ``film_id``.

    Ids that share a title, apart from letter case and spacing, are one film,
    also when linked only through other ids.  Titles that do not end in a
    year such as ``(1994)`` link nothing.
    """
    name = F.trim(F.regexp_replace(F.lower("title"), " +", " "))
    ids = movies.where(F.col("movieId").isNotNull())
    named = ids.select("movieId", name.alias("_name")).where(F.col("_name").rlike(r"\([0-9]{4}\)\z")).distinct()
    first = named.groupBy("_name").agg(F.min("movieId").alias("_first"))
    links = named.join(first, on="_name").where(F.col("movieId") != F.col("_first")).select("movieId", "_first")
    linked = connected_components(links, "movieId", "_first").withColumnRenamed("node", "movieId")
    return (ids.select("movieId").distinct().join(linked, on="movieId", how="left")
            .select("movieId", F.coalesce("component", "movieId").alias("film_id")))


def merged_film_ratings(film_ids: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rated film of ``film_ids``: its ids, and the statistics over the ratings of all of them."""
    per_id = stats.partial_stats(ratings.where(F.col("movieId").isNotNull()), ["movieId"])
    sizes = film_ids.groupBy("film_id").agg(F.count(F.lit(1)).alias("n_ids"))
    merged = stats.merge_partials(per_id.join(film_ids, on="movieId"), ["film_id"])
    return merged.join(sizes, on="film_id").select(
        "film_id", "n_ids", "n_ratings", "max_rating", "min_rating", "avg_rating")
