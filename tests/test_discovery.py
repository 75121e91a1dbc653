"""Pattern reports against SQL, brute force and their guarantees."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from reelstats import schemas, tables
from reelstats.operators import change_points, coordination, history, itemsets, publishing, skyline
from reelstats.plans import discovery, discovery_sql
from tests.compare import assert_same_rows, duck

RATINGS = "userId long, movieId long, rating float, timestamp long"
WITH_SQL = sorted(n[: -len("_SQL")].lower() for n in dir(discovery_sql)
                  if n.endswith("_SQL") and n.startswith(("FILM", "RATINGS_KNOWN", "RATING_FEATURES", "ANONYMOUS")))


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in getattr(discovery, name)(spark, data_dir).collect()]
    assert_same_rows(got, duck(data_dir).execute(getattr(discovery_sql, name.upper() + "_SQL")).fetchall())
    assert got


def test_unbeaten_points_equal_all_comparisons():
    rng = random.Random(1)
    for _ in range(200):
        points = {(float(rng.randint(1, 6)), rng.randint(1, 6), rng.randint(1, 6)) for _ in range(rng.randint(0, 40))}
        want = {p for p in points if not any(q != p and all(a >= b for a, b in zip(q, p)) for q in points)}
        assert set(skyline.unbeaten(points)) == want


def densest(links):
    """Highest density of any set of users and targets, by trying all."""
    users, targets, best = sorted({u for u, _ in links}), sorted({t for _, t in links}), 0.0
    for chosen in product([0, 1], repeat=len(users) + len(targets)):
        members = {m for m, c in zip([*users, *targets], chosen) if c}
        if members:
            best = max(best, sum(w for (u, t), w in links.items() if u in members and t in members) / len(members))
    return best


def test_peeling_comes_near_the_highest_density():
    rng = random.Random(2)
    for _ in range(15):
        links = {(f"u{rng.randint(0, 4)}", f"t{rng.randint(0, 4)}"): rng.random() for _ in range(rng.randint(1, 18))}
        users, targets = ([sorted({k[i] for k in links}).index(k[i]) for k in links] for i in (0, 1))
        density, _ = coordination.peel(np.array(users), np.array(targets), np.array(list(links.values())))
        assert 0.45 * densest(links) <= density <= densest(links) + 1e-9


@pytest.mark.parametrize("last_links", [coordination.LAST_LINKS, 30])
def test_coordinated_groups_are_found(spark, monkeypatch, last_links):
    monkeypatch.setattr(coordination, "LAST_LINKS", last_links)
    rng = random.Random(3)
    week = coordination.SECONDS_PER_WEEK
    # Made-up ratings: two groups push six films each, the rest spread out.
    rows = [(1000 * g + u, 100 * g + m, 5.0, 50 * g * week + u) for g in (1, 2) for u in range(12 + 6 * g) for m in range(6)]
    rows += [(rng.randint(1, 900), rng.randint(1, 90), 5.0, rng.randint(0, 200) * week) for _ in range(600)]
    rows += rows[:20] + [(None, 1, 5.0, 0), (1, None, 5.0, 0), (1001, 1, 4.0, 0), (1001, 2, None, 0)]
    df = spark.createDataFrame(rows, RATINGS)
    found = coordination.coordinated_raters(df, 2).collect()
    assert len(found) == len(set(found)) and {r.group_no for r in found} == {1, 2}
    if last_links > 30:
        users = {n: {r.userId for r in found if r.group_no == n} for n in (1, 2)}
        assert users == {1: set(range(1000, 1018)), 2: set(range(2000, 2024))} and len(found) == 6 * (18 + 24)
    weights = {tuple(r[:3]): r.weight for r in coordination.target_links(df).collect()}
    group = {tuple(r[1:]) for r in found if r.group_no == 1}
    members = {u for u, *_ in group}, {(m, w) for _, m, w in group}
    assert group == {k for k in weights if k[0] in members[0] and k[1:] in members[1]}
    pushed = sum(w for (u, *_), w in weights.items() if u >= 2000) / (24 + 6)
    assert sum(weights[k] for k in group) / sum(map(len, members)) >= 0.45 * pushed
    assert coordination.coordinated_raters(spark.createDataFrame([], RATINGS)).count() == 0


def cheapest_division(days, penalty):
    """Cost and number of periods of the best division, by trying all."""
    best = (float("inf"), 0)
    for cuts in product([0, 1], repeat=len(days) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(days)]
        cost = 0.0
        for start, end in zip([0, *ends], ends):
            ratings = [r for day in days[start:end] for r in day]
            cost += penalty + float(((np.array(ratings) - np.mean(ratings)) ** 2).sum())
        best = min(best, (round(cost, 6), len(ends)))
    return best


def test_periods_are_the_cheapest_division():
    rng = random.Random(4)
    for _ in range(60):
        days = [[rng.choice([1, 2] if i % 8 < 4 else [4, 5]) for _ in range(rng.randint(1, 9))] for i in range(rng.randint(1, 9))]
        starts = change_points.best_periods(np.array([len(d) for d in days]), np.array([sum(d) for d in days], float), 4.0)
        cost = sum(4.0 + float(((x := np.array([r for d in days[a:b] for r in d])) - x.mean()) @ (x - x.mean()))
                   for a, b in zip(starts, [*starts[1:], len(days)]))
        assert (round(cost, 6), len(starts)) == cheapest_division(days, 4.0)


def test_periods_cover_all_ratings_and_mirror(spark, tiny_dir):
    ratings = tables.load(spark, tiny_dir, "ratings").where("rating in (1, 2, 3, 4, 5) and movieId is not null")
    found = change_points.rating_change_points(ratings).collect()
    assert sum(r.n_ratings for r in found) == ratings.count() and len(found) > len({r.movieId for r in found})
    mirrored = change_points.rating_change_points(ratings.withColumn("rating", 6 - ratings.rating)).collect()
    assert {r[:4] for r in found} == {r[:4] for r in mirrored}


def test_liked_sets_equal_all_combinations(spark):
    rng = random.Random(5)
    liked = {u: set(rng.sample(range(12), rng.randint(1, 7))) for u in range(60)}
    rows = [(u, m, 5.0, 2) for u, ms in liked.items() for m in ms] + [(u, 12, 4.0, 1) for u in liked]
    rows += rows[:30] + [(0, 13, 5.0, 1), (0, 13, 3.0, 2)]  # a later rating takes the like back
    got = itemsets.films_liked_together(spark.createDataFrame(rows, RATINGS), percent=4).collect()
    counts = Counter(c for ms in liked.values() for n in range(3, 8) for c in combinations(sorted(ms), n))
    assert {tuple(r.movieIds): r.n_users for r in got} == {c: n for c, n in counts.items() if n >= 3} and len(got) > 50
    assert itemsets.films_liked_together(spark.createDataFrame([], RATINGS)).count() == 0


def test_spans_cover_each_day_once():
    rng = random.Random(6)
    for _ in range(300):
        first = rng.randint(-3000, 20_000)
        last = first + rng.randint(0, 9000)
        days = [d for level, n in history.covering_spans(first, last) for d in range(n << level, n + 1 << level)]
        assert sorted(days) == list(range(first, last + 1))


def test_estimated_raters_are_near_the_exact_numbers(spark, small_dir):
    exact = defaultdict(set)
    for r in tables.load(spark, small_dir, "ratings").where("userId is not null and movieId is not null").collect():
        day = date(1970, 1, 1) + timedelta(days=r.timestamp // 86_400)
        for a, b in discovery.PERIODS:
            if a <= day <= b:
                exact[a, b, r.movieId].add(r.userId)
    got = {(r.from_day, r.to_day, r.movieId): r.est_users for r in discovery.raters_in_any_period(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    wrong = [k for k, users in exact.items() if abs(got[k] - len(users)) > 0.05 * len(users) + 2]
    assert len(wrong) <= 0.01 * len(exact)


def test_split_keeps_the_largest_well_connected_set(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 60), min(40, int(rng.expovariate(0.06)) + 1), float(rng.randint(1, 5)), rng.randint(0, 500)) for _ in range(1500)]
    df = spark.createDataFrame(rows, RATINGS)
    got = publishing.evaluation_split(df, user_pairs=14, movie_pairs=12).collect()
    pairs = {(u, m) for u, m, *_ in rows}
    while True:
        users, movies = Counter(u for u, _ in pairs), Counter(m for _, m in pairs)
        left = {(u, m) for u, m in pairs if users[u] >= 14 and movies[m] >= 12}
        if left == pairs:
            break
        pairs = left
    assert {(r.userId, r.movieId) for r in got} == pairs and 100 < len(got) == len(pairs) < 1200
    for user in {r.userId for r in got}:
        own = sorted((r.timestamp, r.movieId, r.split) for r in got if r.userId == user)
        assert [s for *_, s in own] == ["train"] * (len(own) - 2) + ["validation", "test"]


def test_histories_are_divided_from_a_stream_of_days():
    # Made-up days: film 1 spans three batches, film 3 has one day without a date.
    rows = [(1, d, 10, 10 if d < 5 else 50) for d in range(9)] + [(2, 4, 1, 3), (3, None, 2, 8)]
    schema = pa.schema([("movieId", pa.int64()), ("day", pa.int32()), ("n", pa.int64()), ("total", pa.int64())])
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    found = [tuple(r.values()) for b in change_points._divide(table.to_batches(max_chunksize=4)) for r in b.to_pylist()]
    assert found == [(1, 0, 4, 50, 1.0), (1, 5, 8, 40, 5.0), (2, 4, 4, 1, 3.0), (3, None, None, 2, 4.0)]


def test_history_of_daily_ratings_is_summed_in_few_stretches(spark):
    # Made-up ratings: one user rates a film a day.
    rows = spark.createDataFrame([(1, day, 4.0, day * 86_400) for day in range(120)], schemas.RATINGS)
    assert history.earlier_stretches(rows, "userId").count() == 2
    found = history.rating_features(rows).orderBy("timestamp").collect()
    assert [(r.user_n, r.user_avg) for r in found] == [(day, 4.0 if day else None) for day in range(120)]
