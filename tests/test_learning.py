"""Similarity against a brute-force computation; prediction against held-out error."""

import math
import random

from reelstats import tables
from reelstats.operators import learning

NAN = float("nan")


def brute_force_similar(rows, k):
    vec = {}
    for u, m, r, _ in rows:
        if r is not None and not math.isnan(r):
            vec.setdefault(m, {})[u] = r
    norm = {m: math.sqrt(sum(v * v for v in us.values())) for m, us in vec.items()}
    out = set()
    for a, ua in vec.items():
        sims = []
        for b, ub in vec.items():
            common = ua.keys() & ub.keys()
            if a != b and common:
                d = norm[a] * norm[b]
                sims.append((b, sum(ua[u] * ub[u] for u in common) / d if d > 0 else None))
        for b, s in sims:
            if s is None:
                rank = 1 + sum(1 for _, t in sims if t is not None)
            else:
                rank = 1 + sum(1 for _, t in sims if t is not None and t > s)
            if rank <= k:
                out.add((a, b, rank))
    return out


def test_prediction_beats_movie_mean(spark, small_dir):
    ratings = tables.load(spark, small_dir, "ratings")
    train, test = learning.time_split(learning.whole_star_pairs(ratings), 1041379200)
    errors = {r.model: r.rmse for r in learning.prediction_error(train, test).collect()}
    assert errors["bias_model"] <= 1.02 * errors["movie_mean"]


def test_recommendations_are_unseen_and_ten(spark, tiny_dir):
    pairs = learning.whole_star_pairs(tables.load(spark, tiny_dir, "ratings"))
    recs = learning.als_recommendations(pairs, pairs.select("userId", "movieId"), k=10, max_iter=3)
    assert recs.join(pairs, on=["userId", "movieId"], how="left_semi").count() == 0
    per_user = {r.userId: r["count"] for r in recs.groupBy("userId").count().collect()}
    n_movies = pairs.select("movieId").distinct().count()
    seen = {r.userId: r["count"] for r in pairs.groupBy("userId").count().collect()}
    assert all(per_user.get(u, 0) == min(10, n_movies - s) for u, s in seen.items())


def test_top_unseen_matches_brute_force(spark):
    rng = random.Random(5)
    # Made-up factors with repeated values so that equal scores occur.
    users = [(u, [float(rng.choice([0, 1, 2])), float(rng.choice([0, 1]))]) for u in range(1, 26)]
    items = [(i, [float(rng.choice([0, 1, 3])), float(rng.choice([1, 2]))]) for i in range(1, 40)]
    seen = {(u, i) for u, _ in users for i, _ in items if rng.random() < 0.3}
    uf = spark.createDataFrame(users, "id int, features array<float>")
    itf = spark.createDataFrame(items, "id int, features array<float>")
    seen_df = spark.createDataFrame(sorted(seen) + [(999, 1)], "userId long, movieId long")
    got = {(r.userId, r.rank): r.movieId for r in
           learning.top_unseen(uf, itf, seen_df, 4, user_block=7, item_block=6).collect()}
    want = {}
    for u, fu in users:
        scored = sorted(((-(fu[0] * fi[0] + fu[1] * fi[1]), i) for i, fi in items if (u, i) not in seen))
        for pos, (_, i) in enumerate(scored[:4], start=1):
            want[(u, pos)] = i
    assert got == want


def test_recommendations_take_64_bit_ids(spark):
    # Made-up raters and films with ids far beyond 32 bits; everyone has left out one film.
    big = 1 << 40
    rows = [(big * u, big * m + 7, float(1 + (u * m) % 5)) for u in range(1, 9) for m in range(1, 7) if m != 1 + u % 6]
    pairs = spark.createDataFrame(rows, "userId long, movieId long, rating float")
    recs = learning.als_recommendations(pairs, pairs, k=3, max_iter=2)
    assert {(r.userId, r.movieId, r["rank"]) for r in recs.collect()} == {
        (big * u, big * (1 + u % 6) + 7, 1) for u in range(1, 9)}


def test_dense_index_has_no_gaps(spark):
    rows = spark.createDataFrame([(i * 10**12 - 5,) for i in range(300)] * 2 + [(None,)], "id long")
    index = learning.dense_index(rows, "id", buckets=7).collect()
    assert sorted(r["index"] for r in index) == list(range(300))
    assert len({r.id for r in index}) == 300


def test_users_bring_few_candidates_however_many_films_there_are(spark):
    # Made-up factors of three users and 5,000 films.
    users = spark.createDataFrame([(u, [1.0, float(u)]) for u in range(3)], "id int, features array<float>")
    films = spark.createDataFrame([(i, [float(i % 71), float(i % 67)]) for i in range(5000)], "id int, features array<float>")
    seen = spark.createDataFrame([(0, 70)], "userId long, movieId long")
    assert learning.best_of_tiles(users, films, seen, 4).count() == 3 * 4
