"""Learning from ratings: rating prediction and factor-model recommendations.

Both start from the current rating of each (user, film) pair
(``latest_rating_per_pair``) restricted to whole stars 1 to 5.

Rating prediction is a regularised baseline model, global mean + film bias +
user bias, fitted by alternating grouped averages: every step is a partial
aggregate by film or by user and an equi-join of one row per film or user,
so it scales like the statistics do.  Recommendations use Spark ML's ALS
factor model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstats.functions.blocks import block_count, block_of
from reelstats.operators import quality
from reelstats.session import materialize

STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


def whole_star_pairs(ratings: DataFrame) -> DataFrame:
    """Latest rating per (user, film), kept when it is a whole star 1-5."""
    return quality.latest_rating_per_pair(ratings).where(F.col("rating").isin(*STARS))


def time_split(pairs: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Training pairs before ``cutoff``; test pairs after it whose user and film were seen."""
    train = pairs.where(F.col("timestamp") < F.lit(cutoff))
    later = pairs.where(F.col("timestamp") >= F.lit(cutoff))
    test = (later.join(train.select("userId").distinct(), on="userId", how="left_semi")
            .join(train.select("movieId").distinct(), on="movieId", how="left_semi"))
    return train, test


def fit_biases(train: DataFrame, item_reg: float = 5.0, user_reg: float = 10.0,
               rounds: int = 2) -> tuple[Column, DataFrame, DataFrame]:
    """Global mean (a scalar-subquery column), film biases and user biases."""
    mu = train.agg(F.avg("rating")).scalar()
    users = None
    items = None
    for _ in range(rounds):
        rows = train if users is None else train.join(users, on="userId", how="left")
        user_part = F.coalesce(F.col("b_user"), F.lit(0.0)) if users is not None else F.lit(0.0)
        items = (rows.groupBy("movieId")
                 .agg((F.sum(F.col("rating") - mu - user_part) / (F.count(F.lit(1)) + item_reg))
                      .alias("b_item")))
        rows = train.join(items, on="movieId", how="left")
        users = (rows.groupBy("userId")
                 .agg((F.sum(F.col("rating") - mu - F.coalesce(F.col("b_item"), F.lit(0.0)))
                       / (F.count(F.lit(1)) + user_reg)).alias("b_user")))
    return mu, items, users


# Candidate (film, user) regularisation strengths tried on held-out training data.
REG_GRID = ((5.0, 10.0), (10.0, 100.0), (10.0, 1000.0), (25.0, 1.0e6))


def _rmse_of(preds: DataFrame, labels: DataFrame) -> float:
    scored = preds.join(labels.select("userId", "movieId", "rating"), on=["userId", "movieId"])
    value = scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).first()[0]
    return float("inf") if value is None else float(value)


def tune_regularisation(train: DataFrame, holdout_share: float = 0.1) -> tuple[float, float]:
    """Pick (film, user) regularisation by error on the latest slice of ``train``.

    The training pairs are split in time once more; each candidate of
    ``REG_GRID`` is fitted on the earlier part and scored on the later part.
    Only the few scores come back to the driver.
    """
    cut = train.agg(F.percentile_approx("timestamp", 1.0 - holdout_share)).first()[0]
    inner_train, inner_test = time_split(train, int(cut))
    best, best_err = REG_GRID[0], float("inf")
    for item_reg, user_reg in REG_GRID:
        mu, items, users = fit_biases(inner_train, item_reg, user_reg)
        err = _rmse_of(predict(inner_test, mu, items, users), inner_test)
        if err < best_err:
            best, best_err = (item_reg, user_reg), err
    return best


def predict(pairs: DataFrame, mu: Column, items: DataFrame, users: DataFrame) -> DataFrame:
    """(userId, movieId, prediction) clipped to the 1-5 star range."""
    raw = (mu + F.coalesce(F.col("b_item"), F.lit(0.0)) + F.coalesce(F.col("b_user"), F.lit(0.0)))
    return (pairs.join(items, on="movieId", how="left").join(users, on="userId", how="left")
            .select("userId", "movieId", F.least(F.greatest(raw, F.lit(1.0)), F.lit(5.0))
                    .cast("double").alias("prediction")))


def movie_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """(userId, movieId, prediction): each film's mean training rating."""
    means = train.groupBy("movieId").agg(F.avg("rating").alias("prediction"))
    return test.join(means, on="movieId", how="inner").select("userId", "movieId", "prediction")


def fit_tuned(train: DataFrame) -> tuple[Column, DataFrame, DataFrame]:
    """Biases fitted on all of ``train`` with regularisation tuned on its latest slice."""
    item_reg, user_reg = tune_regularisation(train)
    return fit_biases(train, item_reg, user_reg)


def root_mean_square_error(predictions: DataFrame, test: DataFrame) -> DataFrame:
    """One row: ``rmse`` of the predictions and ``n_pairs``, the test pairs they cover."""
    scored = predictions.join(test.select("userId", "movieId", "rating"), on=["userId", "movieId"], how="inner")
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"),
                      F.count(F.lit(1)).alias("n_pairs"))


def prediction_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per model ('bias_model', 'movie_mean'): test RMSE and test pairs."""
    mu, items, users = fit_tuned(train)
    parts = []
    for name, preds in (("bias_model", predict(test, mu, items, users)),
                        ("movie_mean", movie_mean_baseline(train, test))):
        parts.append(root_mean_square_error(preds, test)
                     .select(F.lit(name).alias("model"), "rmse", "n_pairs"))
    return parts[0].unionByName(parts[1])


def best_of_tiles(user_factors: DataFrame, item_factors: DataFrame, seen: DataFrame, k: int,
                  user_block: int = 32768, item_block: int = 131072) -> DataFrame:
    """(userId, movieId, score): each user's best ``k`` unseen films of every film block.

    ``user_factors`` / ``item_factors`` hold (id, features); ``seen`` holds
    (userId, movieId) pairs to exclude.  Users and films are dealt to blocks by hash;
    each (user block, film block) tile is searched in one task, which keeps each
    user's best ``k`` of the tile (ties by film id).  A tile goes through its films from the longest
    factors to the shortest: a score is at most the product of both lengths, so a
    user is done once no film left can reach the ``k`` found.  Each row is copied once
    per block of the other side, so blocks are large.
    """
    n_ub, n_ib = block_count(user_factors.count(), user_block), block_count(item_factors.count(), item_block)
    users = user_factors.select(F.col("id").cast("long").alias("key"), "features", block_of("id", n_ub).alias("ub"))
    items = item_factors.select(F.col("id").cast("long").alias("key"), "features", block_of("id", n_ib).alias("ib"))
    user_blocks, item_blocks = (F.sequence(F.lit(0), F.lit(n - 1)) for n in (n_ub, n_ib))
    tiles = (users.select(F.lit("u").alias("kind"), "key", "features", "ub",
                          F.explode(item_blocks).alias("ib"))
             .unionByName(items.select(F.lit("i").alias("kind"), "key", "features",
                                       F.explode(user_blocks).alias("ub"), "ib")))
    marks = seen.select(F.col("userId").alias("u"), F.col("movieId").alias("m"),
                        block_of("userId", n_ub).alias("ub"), block_of("movieId", n_ib).alias("ib")).distinct()

    def best_of_tile(factors, excluded):
        # Defined here so that it travels with the task by value.
        import numpy as np
        import pandas as pd

        def side(kind):
            rows = factors[factors["kind"] == kind].sort_values("key")
            return rows["key"].to_numpy(), np.array(rows["features"].tolist(), "float64")

        (u_ids, u_mat), (i_ids, i_mat) = side("u"), side("i")
        if not len(u_ids) or not len(i_ids):
            return pd.DataFrame({"userId": [], "movieId": [], "score": []})
        # Seen films as sorted numbers user * films + film; ids that are not in the tile drop out.
        places = [np.minimum(np.searchsorted(ids, excluded[c].to_numpy()), len(ids) - 1) for ids, c in ((u_ids, "u"), (i_ids, "m"))]
        known = (u_ids[places[0]] == excluded["u"].to_numpy()) & (i_ids[places[1]] == excluded["m"].to_numpy())
        marked = np.append(np.sort(places[0][known] * len(i_ids) + places[1][known]), np.iinfo("int64").max)
        # Rounding must not end a search early.
        u_len, i_len = np.linalg.norm(u_mat, axis=1) * (1 + 1e-9), np.linalg.norm(i_mat, axis=1)
        longest = np.argsort(-i_len, kind="stable")
        i_mat, i_len = i_mat[longest], i_len[longest]
        best = np.full((len(u_ids), k), -np.inf)
        film = np.full((len(u_ids), k), len(i_ids))
        for low in range(0, len(u_ids), 256):
            group, at, width = np.arange(low, min(low + 256, len(u_ids))), 0, 64
            while at < len(i_ids):
                group = group[u_len[group] * i_len[at] >= best[group, -1]]
                if not len(group):
                    break
                scores = u_mat[group] @ i_mat[at:at + width].T
                rows, cols = np.nonzero(scores >= best[group, -1:])
                user, item, score = group[rows], longest[at + cols], scores[rows, cols]
                mark = user * len(i_ids) + item
                new = marked[np.searchsorted(marked, mark)] != mark
                changed = np.unique(user[new])
                # Highest score first, equal scores by film id (films are numbered in id order).
                user = np.concatenate([np.repeat(changed, k), user[new]])
                item = np.concatenate([film[changed].ravel(), item[new]])
                score = np.concatenate([best[changed].ravel(), score[new]])
                order = np.lexsort((item, -score, user))
                kept = order[(np.searchsorted(user[order], changed)[:, None] + np.arange(k)).ravel()]
                best[changed], film[changed] = score[kept].reshape(-1, k), item[kept].reshape(-1, k)
                at, width = at + width, min(2 * width, 2048)
        found = np.isfinite(best)
        return pd.DataFrame({"userId": np.repeat(u_ids, found.sum(axis=1)), "movieId": i_ids[film[found]], "score": best[found]})

    # Small in bytes but not in work: dealt to a fixed number of tasks, which are not merged.
    n_tasks = 4 * n_ub * n_ib
    return (tiles.repartition(n_tasks, "ub", "ib").groupBy("ub", "ib")
            .cogroup(marks.repartition(n_tasks, "ub", "ib").groupBy("ub", "ib"))
            .applyInPandas(best_of_tile, "userId long, movieId long, score double"))


def top_unseen(user_factors: DataFrame, item_factors: DataFrame, seen: DataFrame, k: int,
               user_block: int = 32768, item_block: int = 131072) -> DataFrame:
    """Exact top-``k`` unseen films per user by factor score: the best of the user's best in every tile."""
    candidates = best_of_tiles(user_factors, item_factors, seen, k, user_block, item_block)
    w = Window.partitionBy("userId").orderBy(F.col("score").desc(), F.col("movieId"))
    return (candidates.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(k))
            .select("userId", "movieId", "score", F.col("rank").cast("int").alias("rank")))


def dense_index(rows: DataFrame, column: str, buckets: int = 1024) -> DataFrame:
    """(``column``, index): the distinct non-null ids numbered from 0 without gaps.

    Ids are numbered within hash buckets and each bucket starts where the one
    before it ends, so no task orders all ids and a recomputed task gives the
    same numbers.
    """
    ids = (rows.select(column).where(F.col(column).isNotNull()).distinct()
           .withColumn("_bucket", block_of(column, buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(column)) - 1
    return (ids.withColumn("_place", place).join(starts, "_bucket")
            .select(column, (F.col("_start") + F.col("_place")).cast("int").alias("index")))


def als_recommendations(pairs: DataFrame, seen: DataFrame, k: int = 10, rank: int = 10,
                        max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> DataFrame:
    """For each user, the ``k`` films not in ``seen`` with the highest ALS score.

    The factor model is Spark ML's ALS, trained on ``pairs`` (userId, movieId,
    rating); scoring and the exclusion of seen films run in ``top_unseen``.
    ALS takes 32-bit ids only, so users and films are numbered for the training.
    """
    from pyspark.ml.recommendation import ALS

    users, films = (materialize(dense_index(pairs, column)) for column in ("userId", "movieId"))
    numbered = (pairs.join(users.withColumnRenamed("index", "user"), "userId")
                .join(films.withColumnRenamed("index", "film"), "movieId").select("user", "film", "rating"))
    model = ALS(userCol="user", itemCol="film", ratingCol="rating", rank=rank,
                maxIter=max_iter, regParam=reg, seed=seed, coldStartStrategy="drop",
                nonnegative=False).fit(numbered)

    def with_ids(factors: DataFrame, index: DataFrame, column: str) -> DataFrame:
        return (factors.join(index, factors["id"] == index["index"])
                .select(F.col(column).alias("id"), "features"))

    return top_unseen(with_ids(model.userFactors, users, "userId"),
                      with_ids(model.itemFactors, films, "movieId"), seen, k)
