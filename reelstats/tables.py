"""The typed input tables, stored as Parquet in one folder (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("movies", "users", "ratings", "movie_lines", "rating_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table with the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))
