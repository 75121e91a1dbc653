"""Approximate and sampled views, cheap on the hottest films.

All of these are mergeable aggregates (HyperLogLog++, quantile summaries,
counts), so each input partition sends one small partial per film and a film
holding a large share of the rows costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_raters(ratings: DataFrame, log_size: int = 13) -> DataFrame:
    """Estimated distinct raters per film, by HyperLogLog sketches of 2**``log_size`` cells.

    The relative standard deviation is about 1.04 / sqrt(cells).  A film with few
    raters has a sketch of a few bytes, so small films cost little to shuffle.
    """
    return (ratings.where(F.col("movieId").isNotNull() & F.col("userId").isNotNull())
            .groupBy("movieId")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(log_size))).alias("est_users")))


def approx_rating_median(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median rating per film; rank error about n/``accuracy``.

    The result is always one of the film's rating values.
    """
    valid = ratings.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull()
                          & ~F.isnan("rating"))
    return valid.groupBy("movieId").agg(
        F.percentile_approx("rating", 0.5, accuracy).cast("float").alias("median_rating"))


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Films drawing at least ``share`` of all rating rows, with their counts.

    Counts per film are exact partial aggregates; the total is a scalar
    subquery over the same table, so nothing is collected on the driver.
    """
    total = ratings.agg(F.count(F.lit(1))).scalar()
    counts = (ratings.where(F.col("movieId").isNotNull())
              .groupBy("movieId").agg(F.count(F.lit(1)).alias("est_count")))
    return counts.where(F.col("est_count") >= F.lit(share) * total)


def ratings_sample(ratings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``."""
    return ratings.sample(withReplacement=False, fraction=fraction, seed=seed)
