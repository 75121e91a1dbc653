"""Generated rating tables: ranks and statistics equal plain-Python brute force."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstats import schemas
from reelstats.operators import ranking, stats

NAN = float("nan")
# Made-up rating rows: few users and films so that ties and repeats are common.
ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)),
                          st.one_of(st.none(), st.integers(1, 5)),
                          st.sampled_from([1.0, 2.0, 3.0, 4.5, 5.0, NAN, None]),
                          st.integers(0, 10)), min_size=1, max_size=40)


def order_key(r):
    """Descending rating order: NaN first, numbers high to low, null last."""
    if r is None:
        return (2, 0.0)
    if math.isnan(r):
        return (0, 0.0)
    return (1, -r)


def brute_rank(rows):
    out = []
    for u, m, r, t in rows:
        higher = sum(1 for u2, _, r2, _ in rows if u2 == u and order_key(r2) < order_key(r))
        out.append((u, m, r, t, 1 + higher))
    return out


def _key(v):
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0.0)
    return (2, float(v))


def canon(rows):
    return sorted(tuple(_key(v) for v in row) for row in rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_rank_and_top_k_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, schemas.RATINGS)
    want = brute_rank(rows)
    assert canon(map(tuple, ranking.rank_within(df).collect())) == canon(want)
    assert canon(map(tuple, ranking.top_k(df, 2).collect())) == canon(w for w in want if w[4] <= 2)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_rating_stats_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, schemas.RATINGS)
    got = {r.movieId: r for r in stats.rating_stats(df).collect()}
    groups = {}
    for _, m, r, _ in rows:
        groups.setdefault(m, []).append(r)
    assert got.keys() == groups.keys()
    for m, values in groups.items():
        vals = [v for v in values if v is not None]
        row = got[m]
        if not vals:
            assert row.max_rating is None and row.min_rating is None and row.avg_rating is None
            continue
        nums = [v for v in vals if not math.isnan(v)]
        has_nan = len(nums) < len(vals)
        assert (math.isnan(row.max_rating) if has_nan else row.max_rating == max(nums))
        assert (math.isnan(row.min_rating) if not nums else row.min_rating == min(nums))
        assert (math.isnan(row.avg_rating) if has_nan else
                abs(row.avg_rating - sum(nums) / len(nums)) < 1e-12)
