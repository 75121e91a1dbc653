"""The batch job: catalogue and ratings in, two versioned Parquet outputs out.

``movie_ratings`` (each rated catalogue row with its film's max, min and mean
rating) and ``top_movies`` (each user's rating rows ranked 3 or better, ties
kept) are written to ``<output>/movie_ratings_<version>`` and
``<output>/top_movies_<version>``.  Both outputs of one run share a version.
Writing an existing version replaces it, so rerunning a run that stopped
between the two writes with the same version repairs it; a version counts as
complete only when both folders carry Spark's ``_SUCCESS`` marker.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats import schemas, session, tables
from reelstats.operators import ranking, stats
from reelstats.sources import delimited, fs
from reelstats.sources.parquet import new_version, read_parquet, versioned_path, write_versioned

OUTPUT_NAMES = ("movie_ratings", "top_movies")
TOP_K = 3
_VERSIONED = re.compile(r"^(movie_ratings|top_movies)_([0-9]{14})$")


def build_outputs(movies: DataFrame, ratings: DataFrame, k: int = TOP_K) -> dict[str, DataFrame]:
    """Both outputs as lazy DataFrames, in write order."""
    return {
        "movie_ratings": stats.movie_ratings(movies, ratings),
        "top_movies": ranking.top_k(ratings, k),
    }


def write_outputs(outputs: dict[str, DataFrame], output_root: str, version: str) -> dict[str, str]:
    """Write each output under ``version``, in order; returns the written paths."""
    return {name: write_versioned(df, output_root, name, version) for name, df in outputs.items()}


def run(spark: SparkSession, data_dir: str, output_root: str, version: str | None = None,
        dry_run: bool = False) -> dict[str, str]:
    """Read ``movies.dat`` and ``ratings.dat`` from ``data_dir`` and write both outputs.

    A missing input fails at the read, before anything is written.  With
    ``dry_run`` the plans are built and analysed but nothing is written.
    Rating text is parsed once, to a typed table that both outputs read.
    """
    movies, ratings = delimited.read_inputs(spark, data_dir)
    if dry_run:
        build_outputs(movies, ratings)
        return {}
    return write_outputs(build_outputs(movies, session.materialize(ratings)), output_root, version or new_version())


def movie_ratings_job(spark: SparkSession, data_dir: str, output_root: str,
                      version: str | None = None) -> DataFrame:
    """Text files to the written ``movie_ratings_<version>``, read back."""
    movies, ratings = delimited.read_inputs(spark, data_dir)
    path = write_versioned(stats.movie_ratings(movies, ratings), output_root, "movie_ratings",
                           version or new_version())
    return read_parquet(spark, path)


def top_movies_job(spark: SparkSession, data_dir: str, output_root: str,
                   version: str | None = None, k: int = TOP_K) -> DataFrame:
    """The rating text file to the written ``top_movies_<version>``, read back."""
    ratings = delimited.read_ratings(spark, f"{data_dir.rstrip('/')}/{delimited.RATINGS_FILE}")
    path = write_versioned(ranking.top_k(ratings, k), output_root, "top_movies",
                           version or new_version())
    return read_parquet(spark, path)


def run_from_tables(movies: DataFrame, ratings: DataFrame, output_root: str,
                    version: str | None = None) -> dict[str, str]:
    """The same job over typed tables instead of text files."""
    return write_outputs(build_outputs(movies, ratings), output_root, version or new_version())


def output_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check mode: plan both outputs from the text inputs and report their columns.

    One row per output column (dataset, 1-based position, name, Spark type).
    Nothing is written and no output folder is touched.
    """
    movies, ratings = delimited.read_inputs(spark, data_dir)
    rows = [(name, pos, field.name, field.dataType.simpleString())
            for name, df in build_outputs(movies, ratings).items()
            for pos, field in enumerate(df.schema.fields, start=1)]
    schema = "dataset string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def summarize(spark: SparkSession, paths: dict[str, str], with_null_ratings: bool = False) -> DataFrame:
    """Per written dataset, read back from disk: rows and exact sum of movie ids.

    With ``with_null_ratings`` also the rows whose rating (``max_rating`` for
    ``movie_ratings``) is null.
    """
    parts = []
    for name, path in paths.items():
        df = read_parquet(spark, path)
        aggs = [F.count(F.lit(1)).alias("n_rows"),
                F.sum(F.col("movieId").cast("decimal(38,0)")).cast("decimal(38,0)")
                .alias("movie_id_sum")]
        if with_null_ratings:
            rating = "max_rating" if name == "movie_ratings" else "rating"
            aggs.append(F.count(F.when(F.col(rating).isNull(), 1)).alias("null_rating_rows"))
        parts.append(df.agg(*aggs).select(F.lit(name).alias("dataset"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def complete_versions(spark: SparkSession, output_root: str) -> list[str]:
    """Versions under ``output_root`` whose two output folders are both complete."""
    found: dict[str, set[str]] = {}
    for name, is_dir in fs.list_dir(spark, output_root):
        match = _VERSIONED.match(name)
        if is_dir and match and fs.is_complete(spark, f"{output_root.rstrip('/')}/{name}"):
            found.setdefault(match.group(2), set()).add(match.group(1))
    return sorted(v for v, names in found.items() if names == set(OUTPUT_NAMES))


def latest_complete_version(spark: SparkSession, output_root: str) -> DataFrame:
    """``movie_ratings`` of the newest complete version, with a ``version`` column.

    Partial versions (a missing or unfinished dataset) and older versions are
    ignored; nothing is changed on disk.  Empty if no version is complete.
    """
    versions = complete_versions(spark, output_root)
    if not versions:
        empty = T.StructType([T.StructField("version", T.StringType())] + schemas.MOVIE_RATINGS.fields)
        return spark.createDataFrame([], empty)
    latest = versions[-1]
    df = read_parquet(spark, versioned_path(output_root, "movie_ratings", latest))
    return df.select(F.lit(latest).alias("version"), *df.columns)


def version_status(spark: SparkSession, output_root: str, version: str) -> dict[str, bool]:
    """Whether each output folder of ``version`` carries its success marker."""
    return {name: fs.is_complete(spark, versioned_path(output_root, name, version))
            for name in OUTPUT_NAMES}


def ratings_batch_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the typed tables into the shared folder and summarise the outputs."""
    movies, ratings = tables.load(spark, data_dir, "movies"), tables.load(spark, data_dir, "ratings")
    paths = run_from_tables(movies, ratings, session.work_dir(spark, "outputs"))
    return summarize(spark, paths, with_null_ratings=True)


RATINGS_BATCH_JOB_FROM_TABLES_SQL = """
WITH s AS (
  SELECT movieId, max(rating) AS max_rating FROM ratings GROUP BY movieId),
mr AS (SELECT m.movieId, s.max_rating FROM movies m JOIN s ON m.movieId = s.movieId),
tm AS (
  SELECT * FROM (
    SELECT movieId, rating, rank() OVER (PARTITION BY userId ORDER BY rating DESC NULLS LAST) AS rank
    FROM ratings) WHERE rank <= 3)
SELECT 'movie_ratings' AS dataset, count(*) AS n_rows,
       CAST(sum(movieId) AS DECIMAL(38,0)) AS movie_id_sum,
       count(*) FILTER (WHERE max_rating IS NULL) AS null_rating_rows FROM mr
UNION ALL
SELECT 'top_movies', count(*), CAST(sum(movieId) AS DECIMAL(38,0)),
       count(*) FILTER (WHERE rating IS NULL) FROM tm
"""
