"""Films that no other film beats in mean rating, number of raters and release year at once."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators import learning, stats
from reelstats.session import materialize

POINT = ("avg_rating", "n_users", "year")
#: Partial results that one task merges.
MERGED = 16


def film_points(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rated film with a release year: mean of the current whole-star ratings, their number, latest year."""
    scores = learning.whole_star_pairs(ratings).groupBy("movieId").agg(
        F.avg("rating").alias("avg_rating"), F.count("*").alias("n_users"))
    years = stats.movie_years(movies).groupBy("movieId").agg(F.max("year").alias("year"))
    return scores.join(years, "movieId")


def unbeaten(points: Iterable[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """The distinct points that no other one reaches in all three values."""
    kept = []
    # Of the points so far, the (year, -n_users) that no other one reaches: both rise along the list.
    stairs: list[tuple[int, int]] = []
    for avg, n, year in sorted(set(points), reverse=True):  # whatever beats a point comes before it
        at = bisect_left(stairs, (year,))
        if at < len(stairs) and -stairs[at][1] >= n:
            continue
        kept.append((avg, n, year))
        end = bisect_left(stairs, (year + 1,))
        start = end
        while start and -stairs[start - 1][1] <= n:
            start -= 1
        del stairs[start:end]
        insort(stairs, (year, -n))
    return kept


def _keep_unbeaten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept: list[tuple[float, int, int]] = []
    for batch in batches:
        kept = unbeaten([*kept, *zip(*(batch.column(c).to_pylist() for c in POINT))])
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), (pa.float64(), pa.int64(), pa.int32()))], POINT)


def film_skyline(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films that no other film beats: ``movieId``, ``avg_rating``, ``n_users`` and ``year``.

    A film is beaten by one at least as high in all three values and higher in
    one; equal films all stay.  Each task keeps the unbeaten points of its films,
    and these are merged step by step, so no task sees all films.
    """
    films = materialize(film_points(movies, ratings))
    schema = "avg_rating double, n_users long, year int"
    left = films.select(*POINT).mapInArrow(_keep_unbeaten, schema)
    parts = int(films.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while parts > 1:
        parts = -(-parts // MERGED)
        left = left.repartition(parts).mapInArrow(_keep_unbeaten, schema)
    return films.join(left, list(POINT)).select("movieId", *POINT)
