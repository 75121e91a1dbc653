"""Folding batches into state gives the same outputs as one run over all rows."""

import random

import pytest

from reelstats import schemas
from reelstats.operators import incremental, ranking, stats

NAN = float("nan")


def _rows(seed: int, n: int):
    # Made-up ratings with null ids, NaN and null values.
    rng = random.Random(seed)
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 4.5, None, NAN]
    return [(rng.choice([1, 2, 3, None]), rng.choice([10, 11, 12, None]), rng.choice(values), i)
            for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_merged_state_equals_full_run(spark, seed):
    rows = _rows(seed, 120)
    movies = spark.createDataFrame([(10, "A", "Drama"), (11, "B", None), (11, "B2", "War")],
                                   schemas.MOVIES)
    cuts = [0, 15, 16, 70, 120]
    state = None
    for lo, hi in zip(cuts, cuts[1:]):
        batch = spark.createDataFrame(rows[lo:hi], schemas.RATINGS)
        state = incremental.initial_state(batch) if state is None else incremental.merge(state, batch)
        # Materialise each state, as the jobs do between batches.
        state = incremental.RatingState(*[spark.createDataFrame(df.collect(), df.schema)
                                          for df in state.tables().values()])
    everything = spark.createDataFrame(rows, schemas.RATINGS)
    pairs = [(incremental.movie_ratings(movies, state), stats.movie_ratings(movies, everything)),
             (state.top_rows, ranking.top_k(everything, 3))]
    for got, want in pairs:
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
