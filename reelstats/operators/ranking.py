"""Ranking with ties: per-group ranks, top-k per group and global top-k.

``rank`` here is SQL ``RANK``: 1 + the number of rows in the same group with a
strictly higher value.  Equal values share a rank and leave a gap, NaN ranks
above every number, nulls rank below everything, and a null group key is a
group of its own.  Ties at the cut are always kept, so "top 3" can be more
than three rows.

Per-group ranks are computed from value counts, not by sorting each group:
rows are first counted per (group, value) with map-side partial aggregation,
the ranks of those few distinct values are found with a window over the
counts, and the ranks are joined back to the rows.  A group holding a third of
all rows therefore never lands whole in one sort task; the join back is an
equi-join that AQE broadcasts when the rank table is small and splits per
skewed partition when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_KEY = "_rank_key"
_VALUE = "_rank_value"


def value_counts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows per distinct (key, value) as ``_n`` (partial aggregation absorbs hot keys)."""
    return df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))


def ranks_from_counts(counts: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value, rows, rank) from per-(key, value) row counts ``_n``; ranks are BIGINT.

    The rank of a value is 1 + the rows of its group with a strictly higher
    value: a running sum over the few distinct values of each group.
    """
    higher = (Window.partitionBy(key).orderBy(F.col(value).desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(
        F.col(key).alias(_KEY), F.col(value).alias(_VALUE), "_n",
        (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).alias("rank"))


def value_ranks(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value, rank) for every distinct value of every group."""
    return ranks_from_counts(value_counts(df, key, value), key, value)


def attach_ranks(df: DataFrame, ranks: DataFrame, key: str, value: str,
                 max_rank: int | None = None) -> DataFrame:
    """Join (key, value) ranks onto the rows of ``df`` (null-safe, NaN equal)."""
    if max_rank is not None:
        ranks = ranks.where(F.col("rank") <= F.lit(max_rank))
    cond = df[key].eqNullSafe(ranks[_KEY]) & df[value].eqNullSafe(ranks[_VALUE])
    return df.join(ranks, on=cond, how="inner").select(
        *[df[c] for c in df.columns], F.col("rank").cast("int").alias("rank"))


def rank_within(df: DataFrame, key: str = "userId", value: str = "rating",
                max_rank: int | None = None) -> DataFrame:
    """All columns of ``df`` plus ``rank`` of ``value`` (descending) within ``key``.

    With ``max_rank`` only rows ranked at most that are returned (ties kept).
    """
    return attach_ranks(df, value_ranks(df, key, value), key, value, max_rank)


def top_k(ratings: DataFrame, k: int = 3, key: str = "userId", value: str = "rating") -> DataFrame:
    """Each group's rows ranked ``k`` or better, all columns plus ``rank``."""
    return rank_within(ratings, key, value, max_rank=k)


def user_top_count(ratings: DataFrame, user_id: int, k: int = 3) -> DataFrame:
    """One row: how many of a user's rating rows rank ``k`` or better (0 if none).

    Ranks depend on the user's own rows alone, so only those are read and ranked.
    """
    own = ratings.where(F.col("userId") == F.lit(user_id))
    return top_k(own, k).agg(F.count(F.lit(1)).alias("n_rows"))


def top_movies_titled(top_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """Top rows with the catalogue title and genres; unknown films keep null text."""
    return top_movies.join(movies, on="movieId", how="left").select(
        "userId", "movieId", "rating", "timestamp", "rank", "title", "genres")


def global_top_k(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows of ``df`` whose ``value`` ranks ``k`` or better over the whole table.

    The rank filter sits directly on the window, so Spark inserts a partial
    ``WindowGroupLimit`` in every input partition: only each partition's top
    rows (ties kept) reach the single final task.
    """
    w = Window.orderBy(F.col(value).desc_nulls_last())
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= F.lit(k))


def most_active_users(ratings: DataFrame, k: int = 100) -> DataFrame:
    """Users with the most rating rows, rank ``k`` or better, ties kept."""
    counts = (ratings.where(F.col("userId").isNotNull())
              .groupBy("userId").agg(F.count(F.lit(1)).alias("n_ratings")))
    return global_top_k(counts, "n_ratings", k).select(
        "userId", "n_ratings", F.col("rank").cast("int").alias("rank"))


def movie_leaderboard(ratings: DataFrame, k: int = 50, min_ratings: int = 100) -> DataFrame:
    """Best mean rating among films with at least ``min_ratings`` valid ratings."""
    valid = ratings.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull()
                          & ~F.isnan("rating"))
    per_movie = (valid.groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
                 .where(F.col("n_ratings") >= F.lit(min_ratings)))
    return global_top_k(per_movie, "avg_rating", k).select(
        "movieId", "n_ratings", "avg_rating", F.col("rank").cast("int").alias("rank"))
