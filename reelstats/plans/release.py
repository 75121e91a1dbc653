"""The publishable rating dataset, written as the three `::` text files other tools load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import tables
from reelstats.operators import learning
from reelstats.session import materialize, work_dir
from reelstats.sources import delimited

USERS_FILE = "users.dat"
PROFILE = ("gender", "age", "occupation", "zip")


def released_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame, min_ratings: int = 20) -> DataFrame:
    """Current whole-star ratings of catalogue films by active users with some profile data.

    A user is active with at least ``min_ratings`` such ratings.
    """
    described = users.where(F.coalesce(*[F.col(c).cast("string") for c in PROFILE]).isNotNull()).select("userId")
    candidates = (learning.whole_star_pairs(ratings)
                  .join(movies.select("movieId").distinct(), on="movieId", how="left_semi")
                  .join(described, on="userId", how="left_semi"))
    active = candidates.groupBy("userId").count().where(F.col("count") >= min_ratings).select("userId")
    return candidates.join(active, on="userId", how="left_semi").select("userId", "movieId", "rating", "timestamp")


def write_delimited(df: DataFrame, path: str) -> None:
    """Write the columns joined by `::`, without a header; null is an empty field."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    df.select(F.concat_ws("::", *fields)).write.text(path)


def write_release(released: DataFrame, users: DataFrame, movies: DataFrame, folder: str) -> None:
    """Write ``ratings.dat``, ``users.dat`` (users with a released rating) and ``movies.dat``.

    ``movies.dat`` has one line per catalogue id, rated or not; of several
    entries one with genres is taken first.
    """
    write_delimited(released.withColumn("rating", F.col("rating").cast("int")), f"{folder}/{delimited.RATINGS_FILE}")
    write_delimited(users.join(released.select("userId").distinct(), on="userId", how="left_semi")
                    .select("userId", *PROFILE), f"{folder}/{USERS_FILE}")
    entry = F.max(F.struct(F.col("genres").isNotNull(), "title", "genres"))
    write_delimited(movies.groupBy("movieId").agg(entry.alias("_entry"))
                    .select("movieId", "_entry.title", "_entry.genres"), f"{folder}/{delimited.MOVIES_FILE}")


def dataset_release_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Choose the publishable ratings, write the text files to ``folder`` and return the ratings.

    Without ``folder`` a new one in the shared folder is used.
    """
    ratings, users, movies = (tables.load(spark, data_dir, n) for n in ("ratings", "users", "movies"))
    released = materialize(released_ratings(ratings, users, movies))
    write_release(released, users, movies, folder or work_dir(spark, "release"))
    return released
