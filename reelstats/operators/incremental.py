"""Mergeable state for keeping ``movie_ratings`` and ``top_movies`` current.

New rating rows are folded into three small state tables instead of
recomputing from all history:

- ``movie_partials``: per film, rows, non-null values, sum, max and min;
  these merge exactly, and the statistics follow from them.
- ``value_counts``: per (user, rating value), the number of rows; the rank of
  a value is 1 + the rows of the user with a strictly higher value.
- ``top_rows``: the rating rows currently ranked within the top ``k``.

A row's rank can only grow as rows arrive, so a row that has left the top
never returns: the new top is found among the old top rows and the new rows
alone, ranked with the merged counts.  Users without new rows keep their
top rows as they are; only the users of the batch are ranked again.  The result after any sequence of
merges equals a full recomputation over all rows seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import ranking, stats

STATE_TABLES = ("movie_partials", "value_counts", "top_rows")


@dataclass
class RatingState:
    movie_partials: DataFrame
    value_counts: DataFrame
    top_rows: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"movie_partials": self.movie_partials, "value_counts": self.value_counts,
                "top_rows": self.top_rows}


def initial_state(new_rows: DataFrame, k: int = 3) -> RatingState:
    """State from a first batch of typed rating rows."""
    return RatingState(
        movie_partials=stats.partial_stats(new_rows, ["movieId"]),
        value_counts=ranking.value_counts(new_rows, "userId", "rating"),
        top_rows=ranking.top_k(new_rows, k),
    )


def merge(state: RatingState, new_rows: DataFrame, k: int = 3) -> RatingState:
    """Fold a batch of typed rating rows into ``state``."""
    fresh = initial_state(new_rows, k)
    partials = (state.movie_partials.unionByName(fresh.movie_partials)
                .groupBy("movieId")
                .agg(F.sum("_rows").alias("_rows"), F.sum("_values").alias("_values"),
                     F.sum("_sum").alias("_sum"), F.max("_max").alias("_max"),
                     F.min("_min").alias("_min")))
    counts = (state.value_counts.unionByName(fresh.value_counts)
              .groupBy("userId", "rating").agg(F.sum("_n").alias("_n")))
    # Only users with new rows can change rank; the others' top rows pass through.
    touched = new_rows.select(F.col("userId").alias("_user")).distinct()

    def of_touched(df: DataFrame, how: str) -> DataFrame:
        return df.join(touched, on=df["userId"].eqNullSafe(touched["_user"]), how=how) \
            .select(*df.columns)

    kept = of_touched(state.top_rows, "left_anti")
    candidates = of_touched(state.top_rows, "left_semi").drop("rank").unionByName(
        new_rows.select(*[f.name for f in schemas.RATINGS.fields]))
    ranks = ranking.ranks_from_counts(of_touched(counts, "left_semi"), "userId", "rating")
    top = kept.unionByName(ranking.attach_ranks(candidates, ranks, "userId", "rating", max_rank=k))
    return RatingState(partials, counts, top)


def movie_stats(state: RatingState) -> DataFrame:
    """``rating_stats`` rows from the merged partials."""
    p = state.movie_partials
    return p.select("movieId", F.col("_max").alias("max_rating"), F.col("_min").alias("min_rating"),
                    stats.merged_mean(F.col("_sum"), F.col("_values")).alias("avg_rating"))


def movie_ratings(movies: DataFrame, state: RatingState) -> DataFrame:
    """``movie_ratings`` from the catalogue and the merged partials."""
    return movies.join(movie_stats(state), on="movieId", how="inner")
