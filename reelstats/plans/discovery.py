"""Reports that search the ratings for patterns, and tables prepared for others.

Each function takes a session and the folder holding the Parquet tables.  Jobs
that write their result also return it; without ``folder`` they write to a new
one in the shared folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import tables
from reelstats.operators import change_points, coordination, history, itemsets, publishing, skyline
from reelstats.plans.ingest import strict_ratings
from reelstats.session import work_dir
from reelstats.sources.parquet import read_parquet

#: Periods of the standard report on distinct raters, first and last day.
PERIODS = [(date(2000, 2, 29), date(2001, 3, 15)), (date(2002, 7, 4), date(2002, 7, 4)), (date(2003, 1, 1), date(2003, 12, 31))]


def coordinated_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three densest groups of users who give the same films five stars in the same weeks."""
    return coordination.coordinated_raters(tables.load(spark, data_dir, "ratings"), 3)


def film_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films that no other film beats in mean rating, number of raters and release year at once."""
    return skyline.film_skyline(tables.load(spark, data_dir, "movies"), tables.load(spark, data_dir, "ratings"))


def rating_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's history divided into periods of steady rating level."""
    return change_points.rating_change_points(tables.load(spark, data_dir, "ratings"))


def films_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more films that at least 1 % of the users with a favourite rate five stars."""
    return itemsets.films_liked_together(tables.load(spark, data_dir, "ratings"))


def ratings_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly film statistics as they stood after each day on which ratings arrived."""
    return history.ratings_known_at(strict_ratings(tables.load(spark, data_dir, "rating_lines")))


def raters_in_any_period(spark: SparkSession, data_dir: str, periods: list[tuple[date, date]] | None = None) -> DataFrame:
    """Store rater summaries of all films, then estimate the distinct raters in each period from them alone."""
    folder = work_dir(spark, "rater-summaries")
    history.write_rater_summaries(tables.load(spark, data_dir, "ratings"), folder)
    return history.raters_in_periods(spark, folder, periods or PERIODS)


def rating_features_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the table to train rating models on: ratings with what was known before each."""
    folder = folder or work_dir(spark, "rating-features")
    history.rating_features(tables.load(spark, data_dir, "ratings")).write.parquet(folder)
    return read_parquet(spark, folder)


def evaluation_split_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write training, validation and test sets (``split=<name>``) for comparing recommenders."""
    folder = folder or work_dir(spark, "evaluation-split")
    split = publishing.evaluation_split(tables.load(spark, data_dir, "ratings"))
    split.write.partitionBy("split").parquet(folder)
    return spark.read.schema(split.schema).parquet(folder).select(split.columns)


def anonymous_profiles_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write user profiles that at least five users share each."""
    folder = folder or work_dir(spark, "anonymous-profiles")
    publishing.anonymous_profiles(tables.load(spark, data_dir, "users")).write.parquet(folder)
    return read_parquet(spark, folder).withColumn("stage", F.col("stage").cast("int"))
