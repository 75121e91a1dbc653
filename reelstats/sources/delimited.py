"""Headerless ``::``-separated text files read with a fixed schema.

Parsing is permissive, like Spark's CSV reader in its default mode: a field
that does not parse as its type becomes null, short lines are padded with
nulls, fields beyond the schema are ignored and blank lines give no row.
Double quotes are honoured, so a quoted field may contain ``::``.  Text is
decoded as UTF-8.  A missing path fails at the read call, before any action.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats import schemas

SEPARATOR = "::"
MOVIES_FILE = "movies.dat"
RATINGS_FILE = "ratings.dat"


def read_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType | str,
                   sep: str = SEPARATOR, **options: str) -> DataFrame:
    """Read headerless delimited text bound by position to ``schema``."""
    reader = spark.read.option("sep", sep).option("header", "false")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path, schema=schema)


def read_movies(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The catalogue file: movieId BIGINT, title STRING, genres STRING."""
    return read_delimited(spark, path, schemas.MOVIES, **options)


def read_ratings(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The rating file: userId, movieId BIGINT, rating FLOAT, timestamp BIGINT."""
    return read_delimited(spark, path, schemas.RATINGS, **options)


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both job inputs, ``movies.dat`` and ``ratings.dat``, from one folder."""
    return (read_movies(spark, os.path.join(data_dir, MOVIES_FILE)),
            read_ratings(spark, os.path.join(data_dir, RATINGS_FILE)))
