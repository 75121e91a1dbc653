"""Periods of steady rating level in each film's history."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import text
from reelstats.operators.learning import STARS

#: What a further period must save in squared deviations.
PENALTY = 12.0
_TIE = 1e-7


def best_periods(n: np.ndarray, total: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First day numbers of the cheapest division into consecutive periods.

    ``n`` and ``total`` are a day's number and sum of ratings.  A period costs its
    ratings' squared deviations from their mean, plus ``penalty``; of equally cheap
    divisions one with the fewest periods is taken.  A start that is already more
    expensive than the best division up to a day can't be part of a better one later.
    """
    ratings, sums = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0.0], np.cumsum(total)])
    # Squared ratings add the same to every division and are left out.
    cost, periods, last = np.zeros(len(n) + 1), np.zeros(len(n) + 1, int), np.zeros(len(n) + 1, int)
    starts = np.zeros(1, int)
    for end in range(1, len(n) + 1):
        costs = cost[starts] - (sums[end] - sums[starts]) ** 2 / (ratings[end] - ratings[starts])
        able = np.flatnonzero(costs <= costs.min() + _TIE)
        best = able[np.argmin(periods[starts[able]])]
        cost[end], periods[end], last[end] = costs[best] + penalty, periods[starts[best]] + 1, starts[best]
        starts = np.append(starts[costs <= cost[end] + _TIE], end)
    found, end = [], len(n)
    while end:
        end = int(last[end])
        found.append(end)
    return found[::-1]


def _whole_films(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``movieId``, regrouped so that no film is cut."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*rest, batch])
        movies = rows.column("movieId").to_numpy()
        cut = int(np.searchsorted(movies, movies[-1])) if len(movies) else 0
        if cut:
            yield rows.slice(0, cut)
        rest = rows.slice(cut).to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def _divide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_films(batches):
        movies, n, total = (rows.column(c).to_numpy() for c in ("movieId", "n", "total"))
        films = [0, *(np.flatnonzero(np.diff(movies)) + 1).tolist(), len(movies)]
        starts = np.array([a + start for a, b in pairwise(films)
                           for start in (best_periods(n[a:b], total[a:b].astype(float)) if b - a > 1 else [0])])
        counts = np.add.reduceat(n, starts)
        days = pa.concat_arrays(rows.column("day").chunks)
        yield pa.RecordBatch.from_arrays(
            [pa.array(movies[starts]), days.take(pa.array(starts)), days.take(pa.array(np.append(starts[1:], len(movies)) - 1)),
             pa.array(counts), pa.array(np.add.reduceat(total, starts) / counts)],
            ["movieId", "start_day", "end_day", "n_ratings", "avg_rating"])


def rating_change_points(ratings: DataFrame) -> DataFrame:
    """Each film's periods of steady level: first and last day, ratings and their mean.

    Whole-star ratings count in the UTC day of their timestamp, repeats included.
    They are added up per day first, so a film's history is as long as its days,
    however many ratings it has.  Days are streamed in order, so a task holds few
    histories at a time.
    """
    day = F.floor(F.col("timestamp") / text.SECONDS_PER_DAY).cast("int")
    daily = (ratings.where(F.col("movieId").isNotNull() & F.col("rating").isin(*STARS)).groupBy("movieId", day.alias("day"))
             .agg(F.count("*").alias("n"), F.sum("rating").cast("long").alias("total")))
    in_order = daily.repartition("movieId").sortWithinPartitions("movieId", "day")
    found = in_order.mapInArrow(_divide, "movieId long, start_day int, end_day int, n_ratings long, avg_rating double")
    return found.withColumns({c: F.date_from_unix_date(c) for c in ("start_day", "end_day")})
