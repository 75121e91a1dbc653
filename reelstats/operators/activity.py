"""How people rate over time: sittings, cohorts, and films whose reception moves.

Rows are first reduced to one per key and time slot with partial aggregates.
The windows that follow order those slots, whose number per user or film is
bounded by the calendar, so a very active user never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions import text


def user_rating_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's sittings: a new one starts more than ``gap`` seconds after the last row.

    Per sitting: first and last time, rating rows and distinct films.  Rows
    without a user are left out.  Rows in the same slot of ``gap`` seconds always
    belong together, so only slots need to be put in order.
    """
    slot = F.col("timestamp") - F.pmod("timestamp", F.lit(gap))
    # Dealt by slot once: films, slots and the join below all meet there.
    films = (ratings.where(F.col("userId").isNotNull()).select("userId", slot.alias("_slot"), "movieId", "timestamp")
             .repartition("userId", "_slot").groupBy("userId", "_slot", "movieId")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"),
                  F.max("timestamp").alias("_last")))
    slots = films.groupBy("userId", "_slot").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    by_time = Window.partitionBy("userId").orderBy("_slot")
    before = F.lag("_last").over(by_time)
    starts = slots.withColumn("_start", F.when(before.isNull() | (F.col("_first") - before > gap), F.col("_first")))
    sittings = starts.select("userId", "_slot", F.last("_start", ignorenulls=True).over(by_time).alias("start_ts"))
    per_film = (films.join(sittings, on=["userId", "_slot"], how="inner")
                .groupBy("userId", "start_ts", "movieId")
                .agg(F.sum("_n").alias("_n"), F.max("_last").alias("_last")))
    return per_film.groupBy("userId", "start_ts").agg(
        F.max("_last").alias("end_ts"), F.sum("_n").alias("n_ratings"), F.count("movieId").alias("n_movies")
    ).select("userId", "start_ts", "end_ts", "n_ratings", "n_movies")


def rater_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Per month of first rating and later month: how many of the cohort still rate.

    Any row with a user counts as activity.  Months in which nobody of a cohort
    rates have no row.
    """
    month = text.month_number(F.col("timestamp"))
    active = ratings.where(F.col("userId").isNotNull()).select("userId", month.alias("_month")).distinct()
    joined = F.min("_month").over(Window.partitionBy("userId"))
    counts = (active.withColumn("_joined", joined)
              .groupBy("_joined", (F.col("_month") - F.col("_joined")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("_joined"))
    cohort = F.date_format(F.add_months(F.lit("1970-01-01").cast("date"), F.col("_joined")), "yyyy-MM")
    return counts.select(cohort.alias("cohort"), F.col("months_since").cast("int").alias("months_since"),
                         size.alias("cohort_size"), "n_active")


def movie_rating_drift(ratings: DataFrame) -> DataFrame:
    """Per film and UTC quarter: rows, mean rating and its change from the quarter before.

    Only ratings that are neither null nor NaN count.  ``change`` is null when
    the film has none in the calendar quarter directly before.
    """
    quarter = F.floor(text.month_number(F.col("timestamp")) / 3)
    valid = ratings.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating"))
    means = (valid.groupBy("movieId", quarter.alias("_quarter"))
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    by_time = Window.partitionBy("movieId").orderBy("_quarter").rangeBetween(-1, -1)
    name = F.concat((F.floor(F.col("_quarter") / 4) + 1970).cast("string"), F.lit("-Q"),
                    (F.pmod("_quarter", F.lit(4)) + 1).cast("string"))
    return means.select("movieId", name.alias("quarter"), "n_ratings", "avg_rating",
                        (F.col("avg_rating") - F.first("avg_rating").over(by_time)).alias("change"))
