"""Deletion requests: take users out of written versions as if they had never rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import stats
from reelstats.plans import batch_job
from reelstats.session import materialize
from reelstats.sources.parquet import read_parquet, versioned_path


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of all other users; rows with a null user stay."""
    return rows.join(users.select("userId").distinct(), on="userId", how="left_anti").select(*rows.columns)


def corrected_movie_ratings(written: DataFrame, ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``written`` with new statistics for every film that ``users`` rated.

    Other films keep their rows, and films rated by nobody else disappear.
    """
    touched = (ratings.join(users.select("userId").distinct(), on="userId", how="left_semi")
               .where(F.col("movieId").isNotNull()).select("movieId").distinct())
    left = without_users(ratings.join(touched, on="movieId", how="left_semi"), users)
    catalogue = written.select("movieId", "title", "genres").join(touched, on="movieId", how="left_semi")
    return written.join(touched, on="movieId", how="left_anti").unionByName(stats.movie_ratings(catalogue, left))


def erase_users(spark: SparkSession, output_root: str, version: str, ratings: DataFrame, users: DataFrame) -> None:
    """Remove ``users`` (column ``userId``) from both outputs of one written version.

    ``ratings`` are the rows the version was made from.  Ranks are per user, so
    ``top_movies`` only loses rows.  Both corrected tables are complete in the
    shared folder before the first output is replaced.  If a run stops while
    replacing, the version is incomplete and the next call raises
    ``RuntimeError``: rebuild it with ``batch_job.run_from_tables`` from the
    remaining users' ratings.
    """
    if not all(batch_job.version_status(spark, output_root, version).values()):
        raise RuntimeError(f"version {version} is incomplete; rebuild it without the erased users")
    paths = {name: versioned_path(output_root, name, version) for name in batch_job.OUTPUT_NAMES}
    corrected = {
        "movie_ratings": materialize(
            corrected_movie_ratings(read_parquet(spark, paths["movie_ratings"]), ratings, users)),
        "top_movies": materialize(without_users(read_parquet(spark, paths["top_movies"]), users)),
    }
    batch_job.write_outputs(corrected, output_root, version)
