"""Tables made for others: evaluation splits for recommenders, and user profiles that point to nobody."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.learning import whole_star_pairs
from reelstats.session import materialize

PROFILE = ("gender", "age", "occupation", "area")


def well_connected_pairs(pairs: DataFrame, user_pairs: int, movie_pairs: int) -> DataFrame:
    """The largest set of pairs in which every user and every film has at least so many of them.

    Dropping a film can push a user below the limit and so on, so this repeats
    until nothing more falls out.
    """
    left = materialize(pairs)
    before, n = -1, left.count()
    while n != before:
        users = left.groupBy("userId").count().where(F.col("count") >= user_pairs)
        left = left.join(users, "userId", "left_semi")
        movies = left.groupBy("movieId").count().where(F.col("count") >= movie_pairs)
        left = materialize(left.join(movies, "movieId", "left_semi").select(pairs.columns))
        before, n = n, left.count()
    return left


def evaluation_split(ratings: DataFrame, user_pairs: int = 20, movie_pairs: int = 10) -> DataFrame:
    """Current whole-star ratings of well-connected users and films, each with its ``split``.

    Of each user's pairs in the order of time and film id, the last is for the test,
    the one before for validation and the rest for training.
    """
    latest = Window.partitionBy("userId").orderBy(F.desc("timestamp"), F.desc("movieId"))
    place = F.row_number().over(latest)
    return well_connected_pairs(whole_star_pairs(ratings), user_pairs, movie_pairs).select(
        "userId", "movieId", "rating", "timestamp",
        F.when(place == 1, "test").when(place == 2, "validation").otherwise("train").alias("split"))


def anonymous_profiles(users: DataFrame, least_users: int = 5) -> DataFrame:
    """User profiles, each just coarse enough that ``least_users`` users share it.

    Users are released in stages, by all columns of ``PROFILE`` first and by one
    less each time; columns left out are null.  At each stage the users not yet
    released count.  If fewer than ``least_users`` are left at the end, they get no
    row.  Empty text counts as null, and null is a value like any other.
    """
    def cleaned(column: str) -> Column:
        value = F.upper(F.trim(column))
        return F.when(value != "", value)

    profiles = users.select("userId", cleaned("gender").alias("gender"), "age", "occupation",
                            F.substring(cleaned("zip"), 1, 1).alias("area"))
    # A row per combination: stages are decided on these, not on users.
    groups = profiles.groupBy(*PROFILE).agg(F.count("*").alias("n")).withColumn("stage", F.lit(None).cast("int"))
    for stage in range(1, len(PROFILE) + 2):
        shared = Window.partitionBy(*[F.col(c) for c in PROFILE[: len(PROFILE) + 1 - stage]])
        waiting = F.sum(F.when(F.col("stage").isNull(), F.col("n"))).over(shared)
        groups = groups.withColumn("stage", F.coalesce("stage", F.when(waiting >= least_users, stage)))
    groups = groups.where("stage is not null").select(*[F.col(c).alias(f"_{c}") for c in PROFILE], "stage")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PROFILE]
    shown = [F.when(F.col("stage") <= len(PROFILE) - i, F.col(c)).alias(c) for i, c in enumerate(PROFILE)]
    return profiles.join(groups, same).select("userId", *shown, "stage")
