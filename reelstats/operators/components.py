"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import materialize


def _checksum(edges: DataFrame) -> tuple:
    # Sums of 32-bit parts: a plain sum of 64-bit hashes could overflow.
    hashed = F.xxhash64("node", "parent")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(hashed, 32)),
                           F.sum(hashed.bitwiseAND(0xFFFFFFFF))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node id reachable from each linked node: ``node``, ``component``.

    ``edges`` holds undirected links between 64-bit ids, in any order and with
    repeats; self-links and links with a null end are ignored.  Nodes that are
    the smallest of their component are not listed, nor are nodes without links.

    Each round points every node's larger neighbours, then its smaller ones, to
    the smallest node it knows, until nothing changes; the number of rounds grows
    with the logarithm of the longest chain.  Rounds are written to the shared
    folder, and no ids pass through the driver.
    """
    x, y = F.col(a), F.col(b)
    current = materialize(edges.where(x != y)
                          .select(F.greatest(x, y).alias("node"), F.least(x, y).alias("parent")).distinct())
    before = _checksum(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        lowest = both.groupBy("node").agg(F.least(F.min("parent"), F.col("node")).alias("low"))
        large = (both.where(F.col("parent") > F.col("node")).join(lowest, "node")
                 .select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct())
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("parent")),
                                           F.struct(F.col("parent").alias("node"), F.col("low").alias("parent"))))
                         .alias("e")).select("e.*").where("node != parent").distinct())
        current = materialize(small)
        after = _checksum(current)
        if after == before:
            break
        before = after
    return current.select("node", F.col("parent").alias("component"))
