"""Mixing sources to target weights by proportionate-fair block schedules.

Each source's documents, in a random but fixed order, are cut into blocks of
about equal size.  A source with weight w of a total of W owns w of every W
slots; its k-th block may not be placed before slot floor(k * W / w) and must be
placed before slot ceil((k + 1) * W / w).  The released block with the earliest
deadline takes each slot, so that at any slot a source is less than one block
away from its exact share.  The slots repeat after W, so one period is
scheduled and every block's slot follows from its number.

Sources too small for whole slots of a period share a class, which is scheduled by
the same rule inside.  There, sources are grouped into bands of about equal rates.
The sources of a band take turns, which is what the rule comes to for equal
weights, and the bands are scheduled by their summed rates; bands too small for a
period again share a class, one level below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.common import read_table, saved

#: Characters of one block.
BLOCK_CHARS = 1 << 16
#: Documents that one task orders.
TASK_DOCS = 20_000
#: Slots of a period from which a source has a class of its own; rounding changes its share by 5 % at most.
LEAST_SLOTS = 10
#: Power of a source's number of documents that its weight follows.
POWER = 0.5
#: Bands for each doubling of the rate; rounding changes a source's share within its class by 5 % at most.
BANDS = 8


def source_weights(docs: DataFrame, period: int = 1000, power: float = POWER) -> dict[str | None, int]:
    """Integer weights in proportion to each source's number of documents to a power.

    A power below 1 gives small sources more than their share of the documents.
    Sources with a share of at least ``LEAST_SLOTS`` of ``period`` are named; the
    key None holds the weights of all others together.  All add up to about ``period``.
    """
    counts = docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))
    total = counts.agg(F.sum("weight")).first()[0] or 1.0
    large = counts.where(F.col("source").isNotNull() & (F.col("weight") * period >= LEAST_SLOTS * total))
    shares = {r.source: r.weight / total for r in large.collect()}  # at most period / LEAST_SLOTS rows
    return {s: max(1, round(period * x)) for s, x in (shares | {None: 1 - sum(shares.values())}).items()}


def period_schedule(spark: SparkSession, weights: list[int]) -> DataFrame:
    """One period's slots: ``class`` (index of the weight), ``turn`` (its block there), ``place``."""
    total = sum(weights)
    shares = F.array(*[F.lit(w).cast("long") for w in weights])

    def step(state: Column, slot: Column) -> Column:
        waiting = F.transform(shares, lambda w, i: F.struct(
            F.ceil((state.turns[i] + 1) * total / w).alias("deadline"), i.alias("class"), state.turns[i].alias("turn"),
            (F.floor(state.turns[i] * total / w) <= slot).alias("released")))
        next_block = F.array_min(F.filter(waiting, lambda b: b.released))
        return F.struct(
            F.transform(state.turns, lambda n, i: n + F.when(i == next_block["class"], 1).otherwise(0).cast("long"))
            .alias("turns"),
            F.concat(state.order, F.array(F.struct(next_block["class"].alias("class"), next_block.turn.alias("turn"))))
            .alias("order"))

    start = F.struct(F.transform(shares, lambda _: F.lit(0).cast("long")).alias("turns"),
                     F.expr("cast(array() as array<struct<class:int,turn:bigint>>)").alias("order"))
    order = F.aggregate(F.sequence(F.lit(0).cast("long"), F.lit(total - 1).cast("long")), start, step, lambda s: s.order)
    return spark.range(1).select(F.posexplode(order).alias("place", "slot")).select("slot.*", "place")


def _with_running_total(rows: DataFrame, keys: list[str], order: list[str], value: str, before: str) -> DataFrame:
    """Adds the sum of ``value`` over the rows before, by ``part`` and then ``order``, to each group's rows.

    Sums within parts are added to those of the parts before, so no group is ordered
    by one task.  Also adds the group's ``total`` and number of rows, ``n``.
    """
    own = Window.partitionBy(*keys)
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(rows.groupBy(*keys, "part").agg(F.sum(value).alias("part_total"), F.count("*").alias("part_n"))
                  .select(*keys, "part", F.coalesce(F.sum("part_total").over(earlier), F.lit(0)).alias("base"),
                          F.sum("part_total").over(own).alias("total"), F.sum("part_n").over(own).alias("n")), "mixture-parts")
    within = Window.partitionBy(*keys, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn(before, F.coalesce(F.sum(value).over(within), F.lit(0))).join(parts, [*keys, "part"])
            .withColumn(before, F.col("base") + F.col(before)).drop("base", "part"))


def band_levels(rates: dict[int, float]) -> list[tuple[list[int], list[int]]]:
    """Bands to schedule at each level, and their weights.

    All levels but the last have one weight more, that of the levels below.  The
    bands of a level hold at least half of what is left, so there are few levels.
    """
    levels, left = [], sorted(rates, key=lambda b: (-rates[b], b))
    while left:
        total, period = sum(rates[b] for b in left), 2 * LEAST_SLOTS * len(left)
        own = [b for b in left if rates[b] * period >= LEAST_SLOTS * total]
        left = left[len(own) :]
        rest = [sum(rates[b] for b in left)] if left else []
        levels.append((own, [max(1, round(period * r / total)) for r in [*(rates[b] for b in own), *rest]]))
    return levels


def _slot(rows: DataFrame, weights: list[int], kind: Column, turn: Column) -> DataFrame:
    """Adds ``slot``, where a class (``kind``) has its given turn in the schedule of the weights."""
    places = period_schedule(rows.sparkSession, weights).select(F.col("class").alias("_class"), F.col("turn").alias("_turn"), "place")
    share = F.array(*[F.lit(w).cast("long") for w in weights])[kind]
    return (rows.withColumn("_share", share)
            .join(F.broadcast(places), (kind == F.col("_class")) & (turn % F.col("_share") == F.col("_turn")))  # one period
            .withColumn("slot", F.floor(turn / F.col("_share")) * sum(weights) + F.col("place"))
            .drop("_class", "_turn", "_share", "place"))


def _in_turns(rows: DataFrame, sources: DataFrame, block_size: int, n_parts: int) -> DataFrame:
    """Gives the rows of the small sources their ``position`` in the class that these share.

    ``sources`` has ``source``, its ``total`` size and its number of rows ``n``.
    """
    blocks = F.greatest(F.lit(1), F.round(F.col("total") / block_size)).cast("long")
    banded = (sources.select("source", blocks.alias("blocks"), (F.col("total") / blocks).alias("block_length"),
                             F.pow("n", F.lit(POWER)).alias("weight"), F.lit(1).alias("one"),
                             F.pmod(F.xxhash64("source"), F.lit(n_parts)).cast("int").alias("part"))
              .withColumn("band", F.floor(F.log2(F.col("weight") / F.col("block_length")) * BANDS).cast("int")))
    numbered = saved(_with_running_total(banded, ["band"], ["source"], "one", "number")
                     .select("source", "blocks", "block_length", "band", "number", F.col("n").alias("members")), "mixture-sources")
    # The bands are few, however many sources there are: their number grows with the logarithm of the rates.
    rates = {r.band: r["count"] * 2 ** (r.band / BANDS) for r in numbered.groupBy("band").count().collect()}
    levels = band_levels(rates)
    level_of = {b: (depth, i) for depth, (bands, _) in enumerate(levels) for i, b in enumerate(bands)}

    def lookup(item: int) -> Column:
        return F.create_map(*[F.lit(x) for b, place in level_of.items() for x in (b, place[item])])[F.col("band")]

    block = F.least(F.floor(F.col("position") / F.col("block_length")), F.col("blocks") - 1)
    rows = (rows.drop("total", "n").join(numbered, "source").withColumns({"depth": lookup(0), "index": lookup(1)})
            .withColumn("slot", block * F.col("members") + F.col("number")))
    for depth in reversed(range(len(levels))):
        weights = levels[depth][1]
        here = F.when(F.col("depth") == depth, F.col("index")).otherwise(len(levels[depth][0]))
        waiting = rows.where(F.col("depth") < depth) if depth else None
        rows = _slot(rows.where(F.col("depth") >= depth).withColumn("_kind", here).withColumnRenamed("slot", "_old"),
                     weights, F.col("_kind"), F.col("_old")).drop("_kind", "_old")
        rows = rows.unionByName(waiting) if depth else rows
    last = rows.agg(F.max("slot")).first()[0] or 0
    dealt = rows.withColumn("part", F.floor(F.col("slot") / (last // n_parts + 1)).cast("int")).drop("position")
    return _with_running_total(dealt, ["class"], ["slot", "key", "id"], "size", "position")


def mix_sources(docs: DataFrame, weights: dict[str | None, int], block_size: int = BLOCK_CHARS,
                size: Column | None = None) -> DataFrame:
    """Give every document its place in a mixture of sources with target weights.

    ``docs`` needs ``doc_id`` and ``source``, and ``text`` unless ``size`` says how
    much a row counts.  ``weights`` holds positive integers by source; rows of
    other sources and without one go by the weight of the key None (1 if absent),
    which these sources share by their numbers of documents to the power ``POWER``.
    Returns ``doc`` (the whole row), ``class``, ``block``, ``slot`` and ``position``
    (where the row begins in its class); sorting by ``slot`` and ``position`` gives
    the mixture.  No row is dropped, repeated ones included: once a source runs out,
    the others go on by their slots.  An empty table gives an empty result.
    """
    named = sorted((s, w) for s, w in weights.items() if s is not None)
    shares = [w for _, w in named] + [weights.get(None, 1)]
    class_of = F.lit(len(named))
    if named:
        numbers = F.create_map(*[F.lit(x) for i, (s, _) in enumerate(named) for x in (s, i)])
        class_of = F.coalesce(numbers[F.col("source")], class_of)
    n_parts = max(16, -(-docs.count() // TASK_DOCS))
    source = F.when(class_of == len(named), F.concat(F.lit("="), F.col("source").cast("string")))
    rows = docs.select(
        class_of.alias("class"), F.coalesce(source, F.lit("")).alias("source"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(n_parts)).cast("int").alias("part"),
        F.xxhash64("doc_id").alias("key"), F.col("doc_id").alias("id"),
        F.greatest(F.lit(1), F.coalesce(size if size is not None else F.length("text"), F.lit(0))).cast("long").alias("size"),
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    placed = _with_running_total(rows, ["class", "source"], ["key", "id"], "size", "position")
    wanted = ["class", "position", "doc"]
    sharing = rows.where(F.col("class") == len(named)).groupBy("source").agg(F.sum("size").alias("total"), F.count("*").alias("n"))
    if sharing.limit(2).count() > 1:
        small = _in_turns(placed.where(F.col("class") == len(named)), sharing, block_size, n_parts)
        placed = placed.where(F.col("class") < len(named)).select(wanted).unionByName(small.select(wanted))
    placed = placed.withColumn("block", F.floor(F.col("position") / block_size))
    return _slot(placed, shares, F.col("class"), F.col("block")).select("doc", "class", "block", "slot", "position")


def by_place(docs: DataFrame) -> DataFrame:
    """Rows with ``doc_id``, ``slot`` and ``position`` in the order of the mixture, across partitions too."""
    place = ("slot", "position", "doc_id")
    return docs.repartitionByRange(*place).sortWithinPartitions(*place)


def in_mixed_order(docs: DataFrame, weights: dict[str | None, int]) -> DataFrame:
    """The rows of ``docs`` themselves, ordered by their place in the mixture."""
    return by_place(mix_sources(docs, weights).select("doc", "slot", "position", "doc.doc_id")).select("doc.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's slot in a mixture that weights sources by the root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", F.length("text").alias("size"))
    return mix_sources(docs, source_weights(docs), size=F.col("size")).select(
        F.col("doc.doc_id").alias("doc_id"), F.col("doc.source").alias("source"), "block", "slot", "position")
