"""Sets of films that the same users like."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.quality import latest_rating_per_pair
from reelstats.session import materialize


def films_liked_together(ratings: DataFrame, percent: int = 1, least_users: int = 2, least_films: int = 3) -> DataFrame:
    """Sets of films rated five stars by enough of the users who like any film.

    Sets have at least ``least_films`` films, in ascending order of id, and any size
    beyond that; ``n_users`` like all of them.  A set needs ``least_users`` users and
    ``percent`` of all.
    """
    liked = latest_rating_per_pair(ratings).where("rating = 5")
    baskets = materialize(liked.groupBy("userId").agg(F.collect_list("movieId").alias("items")).select("items"))
    n_users = baskets.count()
    if not n_users:
        return baskets.select(F.col("items").alias("movieIds"), F.lit(0).cast("long").alias("n_users"))
    needed = max(least_users, -(-percent * n_users // 100))
    # Half a user less than needed, so that rounding cannot ask for one more.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / n_users)).fit(baskets).freqItemsets
    return found.where((F.size("items") >= least_films) & (F.col("freq") >= needed)).select(
        F.array_sort("items").alias("movieIds"), F.col("freq").alias("n_users"))
