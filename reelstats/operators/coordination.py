"""Groups of users who push the same films in the same weeks.

Users and targets (a film in one week) form a graph of five-star ratings, in
which a link to a popular target weighs little.  A coordinated group is a part
of it with as much weight per member as possible.  Peeling finds one: each round
removes the members that hold little more than an average share, and the densest
state met on the way has more than 0.45 times the highest possible density.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import materialize

SECONDS_PER_WEEK = 604_800
LINK = ("userId", "movieId", "week")
#: A round removes members below (1 + SLACK) average shares; 1 / (2 + 2 * SLACK) of the best density is certain.
SLACK = 0.1
#: Links that one task peels to the end; more are peeled in rounds over all executors first.
LAST_LINKS = 1 << 20


def target_links(ratings: DataFrame) -> DataFrame:
    """Distinct five-star links ``userId``, ``movieId``, ``week`` with their ``weight``."""
    links = (ratings.where((F.col("rating") == 5) & F.col("userId").isNotNull() & F.col("movieId").isNotNull())
             .select("userId", "movieId", F.floor(F.col("timestamp") / SECONDS_PER_WEEK).alias("week")).distinct())
    sizes = links.groupBy("movieId", "week").agg((1 / F.log(F.count("*") + F.lit(5))).alias("weight"))
    return links.join(sizes, ["movieId", "week"]).select(*LINK, "weight")


def peel(users: np.ndarray, targets: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Density and link numbers of the densest state met while peeling; members are numbered from 0.

    Members that hold less than the density go together, as all gain by it; without
    any, those go that hold least.
    """
    left, best = np.arange(len(weights)), (0.0, np.arange(0))
    while len(left):
        shares = [np.bincount(side[left], weights[left]) for side in (users, targets)]
        members = sum(np.count_nonzero(np.bincount(side[left])) for side in (users, targets))
        density = weights[left].sum() / members
        if density > best[0]:
            best = density, left
        least = min(s[s > 0].min() for s in shares)
        strong = [s > max(density * (1 - 1e-9), 1.02 * least) if least >= density else s >= density for s in shares]
        left = left[strong[0][users[left]] & strong[1][targets[left]]]
    return best


def _peel_in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    user, movie, week = (table[c].to_numpy() for c in LINK)
    users = np.unique(user, return_inverse=True)[1]
    targets = np.unique(np.stack([movie, week]), axis=1, return_inverse=True)[1].ravel()
    density, links = peel(users, targets, table["weight"].to_numpy())
    yield from table.take(pa.array(links)).append_column("density", pa.array(np.full(len(links), density))).to_batches()


def densest_group(links: DataFrame) -> DataFrame | None:
    """The links of one dense group, or None if there are no links."""
    best, best_density = None, 0.0
    while True:
        users = materialize(links.groupBy("userId").agg(F.sum("weight").alias("share"), F.count("*").alias("n")))
        n_users, total, n_links = users.agg(F.count("*"), F.sum("share"), F.sum("n")).first()
        if not n_users:
            return best
        if n_links <= LAST_LINKS:
            last = materialize(links.coalesce(1).mapInArrow(
                _peel_in_task, "userId long, movieId long, week long, weight double, density double"))
            return last.drop("density") if last.first()["density"] > best_density else best
        targets = materialize(links.groupBy("movieId", "week").agg(F.sum("weight").alias("share")))
        density = total / (n_users + targets.count())
        if density > best_density:
            best, best_density = links, density
        strong = F.col("share") > 2 * (1 + SLACK) * density
        links = materialize(links.join(users.where(strong), "userId", "left_semi")
                            .join(targets.where(strong), ["movieId", "week"], "left_semi").select(links.columns))


def coordinated_raters(ratings: DataFrame, n_groups: int = 3) -> DataFrame:
    """Links of the ``n_groups`` densest groups, each found among the links that no earlier one holds.

    Returns ``group_no`` from 1, ``userId``, ``movieId`` and ``week`` (weeks since
    1970).  There are fewer groups once links run out.
    """
    left = materialize(target_links(ratings))
    found = left.limit(0).select(F.lit(0).alias("group_no"), *LINK)
    for number in range(1, n_groups + 1):
        group = densest_group(left)
        if group is None:
            break
        found = found.unionByName(group.select(F.lit(number).alias("group_no"), *LINK))
        if number < n_groups:
            left = materialize(left.join(group, list(LINK), "left_anti").select(left.columns))
    return found
