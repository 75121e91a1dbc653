"""Film scores that allow for harsh and generous raters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators import quality
from reelstats.session import materialize


def debiased_movie_scores(ratings: DataFrame, penalty: float = 10.0, tolerance: float = 1e-6,
                          max_rounds: int = 200) -> DataFrame:
    """Per film: current ratings and its level after each rater's own level is taken out.

    Every user and every film has an offset from the overall mean; together they
    minimise the squared error over the current finite ratings plus ``penalty``
    times the sum of squared offsets.  With the best user offsets put in, the film
    offsets solve a symmetric linear system, here by preconditioned conjugate
    gradients.  A round passes the users' film lists twice with partial aggregates (films
    to users and back).  Three sums and one number per film go through the driver.

    The system's smallest eigenvalue is at least ``penalty``, so stopping at a
    residual of ``penalty * tolerance`` keeps every offset within ``tolerance``.
    Raises ``RuntimeError`` if ``max_rounds`` do not get there.
    """
    finite = F.col("rating").isNotNull() & ~F.isnan("rating") & (F.abs("rating") != float("inf"))
    pairs = materialize(quality.latest_rating_per_pair(ratings).where(finite)
                        .select("userId", "movieId", F.col("rating").cast("double").alias("rating")))
    mean = pairs.agg(F.avg("rating")).first()[0] or 0.0
    # One row per user: what a round shuffles is film ids in arrays, not a row per rating.
    users = materialize(pairs.groupBy("userId").agg(F.collect_list("movieId").alias("films"),
                                                    F.sum(F.col("rating") - mean).alias("_sum")))

    def shared(user_sums: DataFrame) -> DataFrame:
        """Per film: sum over its raters of their shrunken mean, from ``films`` and ``_sum`` per user."""
        level = F.col("_sum") / (F.size("films") + penalty)
        return (user_sums.select(F.explode("films").alias("movieId"), level.alias("_level"))
                .groupBy("movieId").agg(F.sum("_level").alias("_through")))

    def through_users(film_values: DataFrame, value: str) -> DataFrame:
        """Per film: sum over its raters of their shrunken mean of ``value``."""
        sums = (users.select("userId", F.explode("films").alias("movieId")).join(F.broadcast(film_values), on="movieId")
                .groupBy("userId").agg(F.sum(value).alias("_sum")))
        # The film lists are the large side, whatever their files' size: never gathered on the driver.
        return shared(users.select("userId", "films").join(sums.hint("shuffle_hash"), on="userId"))

    films = pairs.groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"),
                                         F.sum(F.col("rating") - mean).alias("_sum"))
    weight = F.col("n_ratings") + penalty
    state = materialize(
        films.join(shared(users), on="movieId")
        .select("movieId", "n_ratings", F.lit(0.0).alias("offset"), (F.col("_sum") - F.col("_through")).alias("rest"))
        .withColumn("step", F.col("rest") / weight))
    sums = (F.sum(F.col("rest") * F.col("rest")), F.sum(F.col("rest") * F.col("rest") / weight))
    squared, scaled = state.agg(*sums).first()
    for _ in range(max_rounds):
        if not squared or squared <= (penalty * tolerance) ** 2:
            return state.select("movieId", "n_ratings", (F.col("offset") + mean).alias("score"))
        applied = materialize(state.join(through_users(state.select("movieId", "step"), "step"), on="movieId")
                              .withColumn("_applied", weight * F.col("step") - F.col("_through")).drop("_through"))
        length = scaled / applied.agg(F.sum(F.col("step") * F.col("_applied"))).first()[0]
        moved = (applied.withColumn("offset", F.col("offset") + length * F.col("step"))
                 .withColumn("rest", F.col("rest") - length * F.col("_applied")).drop("_applied"))
        before = scaled
        squared, scaled = moved.agg(*sums).first()
        state = moved.withColumn("step", F.col("rest") / weight + scaled / before * F.col("step"))
    raise RuntimeError(f"film offsets did not settle within {max_rounds} rounds")
