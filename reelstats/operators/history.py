"""What was known when: statistics by arrival day, features from earlier ratings, and stored period summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions import text
from reelstats.sources.parquet import read_parquet

_EPOCH = date(1970, 1, 1)
#: Spans of days double from level to level; the longest are 2**(LEVELS - 1) days.
LEVELS = 13
#: Sketches have 2**LOG_SIZE cells, for a standard error of about 1.6 %.
LOG_SIZE = 12
#: Seconds of a stretch of a user's or film's history.  Most users rate on many days, so
#: sums per day would be about as many as the ratings.
STRETCH = 90 * text.SECONDS_PER_DAY


def ratings_known_at(valid_lines: DataFrame) -> DataFrame:
    """Per film, rating month and arrival day with news: count and mean of all ratings received by then.

    ``valid_lines`` has ``movieId``, ``rating``, ``timestamp`` and ``received_at``.
    What was known at the end of a day stands in the row with ``known_from`` up to
    it and ``known_until`` after it or null.
    """
    daily = (valid_lines.groupBy("movieId", text.utc_month(F.col("timestamp")).alias("month"), F.to_date("received_at").alias("known_from"))
             .agg(F.count("*").alias("n"), F.sum("rating").alias("total")))
    days = Window.partitionBy("movieId", "month").orderBy("known_from")
    n_ratings = F.sum("n").over(days)
    return daily.select("movieId", "month", "known_from", F.lead("known_from").over(days).alias("known_until"),
                        n_ratings.alias("n_ratings"), (F.sum("total").over(days) / n_ratings).alias("avg_rating"))


def earlier_stretches(rows: DataFrame, key: str) -> DataFrame:
    """Per key and stretch of time with ratings: count and sum of the key's ratings in earlier stretches."""
    before = Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy(F.col(key).alias("_key"), F.floor(F.col("timestamp") / STRETCH).alias("_stretch"))
            .agg(F.count("*").alias("_n"), F.sum(F.col("rating").cast("double")).alias("_total"))
            .select("_key", "_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"),
                    F.coalesce(F.sum("_total").over(before), F.lit(0.0)).alias("_total")))


def _add_earlier(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Adds count and mean of the key's ratings with a smaller timestamp.

    Stretches of time are added up first, and only the ratings of one stretch are put
    in order, so the history of a popular film is spread over many tasks.
    """
    rating = F.col("rating").cast("double")
    within = Window.partitionBy(key, "_own").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    n = F.col("_n") + F.col("_n_own")
    return (rows.withColumn("_own", F.floor(F.col("timestamp") / STRETCH))
            .withColumns({"_n_own": F.count("*").over(within), "_total_own": F.coalesce(F.sum(rating).over(within), F.lit(0.0))})
            .join(earlier_stretches(rows, key), (F.col(key) == F.col("_key")) & (F.col("_own") == F.col("_stretch")))
            .select(*rows.columns, n.alias(f"{prefix}_n"), F.when(n > 0, (F.col("_total") + F.col("_total_own")) / n).alias(f"{prefix}_avg")))


def rating_features(ratings: DataFrame) -> DataFrame:
    """Each usable rating with the count and mean of its user's and its film's earlier ratings.

    Ratings of the same second do not see each other; without earlier ones the
    count is 0 and the mean null.  Rows without a user, film or finite rating are
    left out and count for nothing.
    """
    finite = F.col("rating").isNotNull() & ~F.isnan("rating") & (F.abs("rating") < float("inf"))
    rows = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & finite).select("userId", "movieId", "rating", "timestamp")
    return _add_earlier(_add_earlier(rows, "userId", "user"), "movieId", "movie")


def write_rater_summaries(ratings: DataFrame, folder: str) -> None:
    """Store sketches of each film's raters for spans of 1, 2, 4 ... days under ``folder``.

    Every level is merged from the one below, so the ratings are read once.
    """
    keyed = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    span = F.floor(F.col("timestamp") / text.SECONDS_PER_DAY).alias("span")
    level = keyed.groupBy("movieId", span).agg(F.hll_sketch_agg("userId", F.lit(LOG_SIZE)).alias("raters"))
    for number in range(LEVELS):
        path = f"{folder}/level={number}"
        level.write.parquet(path)
        level = (read_parquet(ratings.sparkSession, path).groupBy("movieId", F.floor(F.col("span") / 2).alias("span"))
                 .agg(F.hll_union_agg("raters").alias("raters")))


def covering_spans(first: int, last: int) -> list[tuple[int, int]]:
    """The fewest stored spans (level, number) that make up the days from ``first`` to ``last``."""
    spans, level = [], 0
    while first <= last:
        if level == LEVELS - 1:
            return spans + [(level, n) for n in range(first, last + 1)]
        if first % 2:
            spans.append((level, first))
            first += 1
        if last % 2 == 0 and first <= last:
            spans.append((level, last))
            last -= 1
        first, last, level = first // 2, last // 2, level + 1
    return spans


def raters_in_periods(spark: SparkSession, folder: str, periods: list[tuple[date, date]]) -> DataFrame:
    """Estimated distinct raters of each film in each period (both days included), from stored summaries."""
    needed = [(a, b, level, number) for a, b in periods for level, number in covering_spans((a - _EPOCH).days, (b - _EPOCH).days)]
    spans = spark.createDataFrame(needed, "from_day date, to_day date, level int, span long")
    stored = spark.read.parquet(folder)
    return (stored.join(F.broadcast(spans), ["level", "span"]).groupBy("from_day", "to_day", "movieId")  # a few spans a period
            .agg(F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("est_users")))

