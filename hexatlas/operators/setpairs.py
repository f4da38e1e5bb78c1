"""Pairs of similar sets, found exactly without comparing all that share an item.

Two sets that share enough of their items must share one of their rarest.  How many
of its rarest items a set has to offer depends on the other set's size, so it offers
them separately to every class of sizes that it can be similar to.  An item that
thousands of sets hold comes last in their order and is offered only by sets too
small to be similar without it.  Equal sets are compared once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: First size of each class: single sizes at first, then steps of a seventh.
EDGES = [1]
while EDGES[-1] < 1 << 40:
    EDGES.append(EDGES[-1] + max(1, EDGES[-1] // 7))
#: Parts (a power of 2) into which a large set's items of equal frequency are dealt, so that no task orders them all.
PARTS = 64
#: Sets with more items are large; a table has at most one for so many of its rows.
LARGE = 50_000


def _placed(rows: DataFrame, large: DataFrame) -> DataFrame:
    """Add ``place``: an item's position in its set, rarest first, from 1.

    ``rows`` has owner, item and holders (in how many sets the item is), ``large``
    the owners of large sets.  All sets follow one order: holders, part, item.
    """
    # never null, unlike a remainder: a null test would keep Spark from reusing the rows it moved before
    part = F.xxhash64("item").bitwiseAND(F.lit(PARTS - 1))
    group = ["owner", "holders", "dealt"]
    rows = rows.withColumn("part", part).join(F.broadcast(large.withColumn("large", F.lit(True))), "owner", "left")
    rows = rows.withColumn("dealt", F.when(F.col("large"), F.col("part")).otherwise(F.lit(0)))
    earlier = Window.partitionBy("owner").orderBy("holders", "dealt").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*group).agg(F.count("*").alias("n_dealt"))
    counts = counts.select(*group, F.coalesce(F.sum("n_dealt").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("part", "item"))
    return rows.withColumn("within", within).join(counts, group).select("owner", "item", (F.col("before") + F.col("within")).alias("place"))


def similar_set_pairs(members: DataFrame, least: float) -> DataFrame:
    """Pairs of owners whose item sets have a Jaccard similarity of at least ``least``.

    ``members`` has owner (long) and item, repeats and rows with a null mean nothing.
    Returns a < b, shared (items in both) and similarity, one row a pair.
    """
    if not 0 < least <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    rows = members.where("owner is not null and item is not null").select("owner", "item").distinct()
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(name) for seed, name in ((1, "h1"), (2, "h2"))]
    sets = rows.groupBy("owner").agg(F.count("*").alias("n"), *hashes)
    equal = sets.groupBy("n", "h1", "h2").agg(F.min("owner").alias("leader"))
    owners = sets.join(equal, ["n", "h1", "h2"]).select("owner", "leader", "n")
    leaders = equal.select(F.col("leader").alias("owner"), "n")

    rows = rows.join(leaders.select("owner"), "owner", "left_semi")
    holders = rows.groupBy("item").agg(F.count("*").alias("holders")).where("holders > 1")
    common = rows.join(holders, "item")  # the others stand in one set, and come first in its order
    single = leaders.join(common.groupBy("owner").agg(F.count("*").alias("n_common")), "owner").withColumn("single", F.expr("n - n_common"))

    # sizes that a set can be similar to, by class, and how many of its rarest items each is offered
    edges = F.array(*map(F.lit, EDGES))
    own = lambda size: F.size(F.filter(edges, lambda e: e <= size))
    fewest = F.ceil(F.col("n") * least - 1e-9)
    offers = F.transform(F.sequence(own(fewest), own(F.floor(F.col("n") / least + 1e-9))), lambda c: F.struct(
        F.least(c, own(F.col("n"))).alias("low"), F.greatest(c, own(F.col("n"))).alias("high"),
        (F.col("n") - F.ceil((F.col("n") + F.greatest(F.element_at(edges, c), fewest)) * (least / (1 + least)) - 1e-9) + 1).alias("offered"),
    ))
    offers = single.select("owner", "n", "single", F.explode(offers).alias("o")).where("o.offered > single")
    placed = _placed(common, leaders.where(F.col("n") > LARGE).select("owner"))
    offered = placed.join(offers, "owner").where("single + place <= o.offered").select("owner", "n", "o.low", "o.high", "item")

    one, other = offered.alias("x"), offered.alias("y")
    near = F.expr(f"x.owner < y.owner and least(x.n, y.n) >= greatest(x.n, y.n) * {least!r} - 1e-9")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("low", "high", "item")]
    pairs = one.join(other, [*same, near]).select(F.col("x.owner").alias("a"), F.col("y.owner").alias("b"), (F.col("x.n") + F.col("y.n")).alias("both")).distinct()

    items = common.select("owner", "item")
    shared = pairs.join(items.withColumnRenamed("owner", "a"), "a").join(items.withColumnRenamed("owner", "b"), ["b", "item"])
    shared = shared.groupBy("a", "b", "both").agg(F.count("*").alias("shared"))
    similarity = F.col("shared") / (F.col("both") - F.col("shared"))
    found = shared.select("a", "b", "shared", similarity.alias("similarity")).where(F.col("similarity") >= least)

    # every owner of either set, then owners of the same set
    named = lambda name: owners.select(F.col("leader").alias(name), F.col("owner").alias(f"{name}_owner"))
    across = found.join(named("a"), "a").join(named("b"), "b").select("a_owner", "b_owner", "shared", "similarity")
    copies = owners.where("owner <> leader").select("leader").distinct()
    alike = owners.join(copies, "leader", "left_semi")
    within = alike.alias("x").join(alike.alias("y"), F.expr("x.leader = y.leader and x.owner < y.owner"))
    within = within.select(F.col("x.owner").alias("a_owner"), F.col("y.owner").alias("b_owner"), F.col("x.n").alias("shared"), F.lit(1.0).alias("similarity"))
    every = across.union(within)
    return every.select(F.least("a_owner", "b_owner").alias("a"), F.greatest("a_owner", "b_owner").alias("b"), "shared", "similarity")
