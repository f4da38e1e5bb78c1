"""Every shared beginning of conversations, as a tree of turns.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it.  Turns become columns: a row holds a few turns of a conversation
in order, and ROLLUP over the columns groups conversations by the first turn, the
first two, and so on, all at once.  Longer conversations continue in further rows.
These are grouped within the node that the earlier turns lead to, so that every
depth is aggregated in the same pass.

A node is known by an exclusive or of one hash a turn, each of the turn's text, role
and place, which adds up along a path.  Whatever belongs to a subtree is counted at
its members instead: a conversation owns the nodes of which it is the smallest
member, and these are the end of its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from hexatlas.llm.files import stored

#: Turns in a row.
WIDTH = 6
TURNS = [f"t{k}" for k in range(WIDTH)]
#: Ids written as one piece of text at most.
PIECE_IDS = 4096


def running(rows: DataFrame, key: str, order: list[str], totals: dict[str, Column], merge: dict[str, str]) -> DataFrame:
    """Add running aggregates of the rows before each one, within its key.

    ``rows`` are dealt out by ``part`` so that parts follow one another in ``order``
    (see :func:`in_parts`).  A part's total is added to all later parts, so that a
    key may hold any share of the rows.  ``totals`` names the aggregates; ``merge``
    gives the function that joins two of them.
    """
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(key, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(key, "part").agg(*(x.alias(name) for name, x in totals.items()))
    parts = parts.select(key, "part", *(F.expr(f"{merge[name]}({name})").over(earlier).alias(f"_{name}") for name in totals))
    rows = rows.select("*", *(x.over(within).alias(name) for name, x in totals.items())).join(parts, [key, "part"])
    both = {name: (F.coalesce(name, F.lit(0)), F.coalesce(f"_{name}", F.lit(0))) for name in totals}
    return rows.withColumns({name: a.bitwiseXOR(b) if merge[name] == "bit_xor" else a + b for name, (a, b) in both.items()}).drop(*(f"_{name}" for name in totals))


def in_parts(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Rows sorted by key and order over all partitions, with the partition as ``part``."""
    return stored(rows.repartitionByRange(key, *order).withColumn("part", F.spark_partition_id()), name)


def numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place ``n`` in the conversation, from 0.

    Turns follow by number, a missing one first; equal numbers by role, then text.
    """
    order = ["turn", "role", "text"]
    return running(in_parts(turns, "conv_id", order, "turns"), "conv_id", order, {"n": F.count("*")}, {"n": "sum"})


def prefix_tree(turns: DataFrame, cost: str = "octet_length(text)", conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversations' beginnings, and the node at which each ends.

    Columns used: conv_id, turn, role and text; null roles and texts count as empty,
    turns without a conv_id belong to no conversation.  ``conversations`` may name
    further ones (conv_id) that have no turns.  ``cost`` is what a turn costs, of
    role and text.

    Nodes: conv_id (the smallest member) and depth, which name a node; parent_conv_id
    (null for the root, at depth 0), n_convs (members), n_children, n_leaves (nodes
    without children in its subtree, itself included) and saved: the cost of turns
    in its subtree that would be repeated if members shared nothing.
    Ends: conv_id, and its last node as node_conv_id and depth.
    Without conversations both are empty.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = numbered(rows).withColumn("cost", F.expr(cost).cast("long"))
    # two hashes a turn: one alone may be equal by chance somewhere in very many turns
    hashes = (F.xxhash64(F.lit(seed), "n", "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b")))
    rows = stored(rows.select("conv_id", "part", "n", "cost", *hashes), "turn_hashes")
    sums = {"before_a": F.bit_xor("a"), "before_b": F.bit_xor("b"), "before": F.sum("cost")}
    rows = running(rows, "conv_id", ["n"], sums, {"before_a": "bit_xor", "before_b": "bit_xor", "before": "sum"})

    place, block = F.col("n") % WIDTH, F.expr(f"n div {WIDTH}")
    first = lambda c: F.max(F.when(place == 0, F.col(c))).alias(c)
    columns = [F.max(F.when(place == k, F.struct("a", "b", "cost"))).alias(t) for k, t in enumerate(TURNS)]
    blocks = stored(rows.groupBy("conv_id", block.alias("block")).agg(*map(first, sums), *columns), "turn_blocks")
    paths = rows.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("cost").alias("cost"))
    if conversations is not None:
        bare = conversations.select("conv_id").where("conv_id is not null").distinct().join(paths, "conv_id", "left_anti")
        paths = paths.unionByName(bare.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "cost"))))
    paths = stored(paths, "conversation_paths")

    def rollup(rows: DataFrame, *sums: Column) -> DataFrame:
        """One row a node but the root, by the turn that leads to it."""
        grouped = rows.rollup(F.struct("block", "before_a", "before_b", "before").alias("from"), *TURNS).agg(F.grouping_id().alias("level"), *sums)
        last = F.coalesce(*reversed(TURNS))
        steps = [F.col("level") == (1 << (WIDTH - 1 - k)) - 1 for k in range(WIDTH)]
        depth = F.coalesce(*(F.when(step & F.col(t).isNotNull(), F.lit(k + 1)) for k, (step, t) in enumerate(zip(steps, TURNS, strict=True))))
        key = lambda c: [F.coalesce(F.col(f"{t}.{c}"), F.lit(0)) for t in TURNS]
        xor = lambda columns: [x := columns[0], *(x := x.bitwiseXOR(y) for y in columns[1:])][-1]
        nodes = grouped.where(depth.isNotNull()).select(
            (F.col("from.block") * WIDTH + depth).alias("depth"), *(xor([F.col(f"from.before_{c}"), *key(c)]).alias(c) for c in "ab"),
            last.alias("last"), (F.col("from.before") + sum(key("cost")) - last["cost"]).alias("before"), *grouped.columns[WIDTH + 2 :],
        )
        return nodes.select("*", *(F.col(c).bitwiseXOR(F.col(f"last.{c}")).alias(f"parent_{c}") for c in "ab")).drop("last")

    # the first node that a conversation owns, and whether its last one has no children
    lengths = blocks.join(paths.select("conv_id", F.col("depth").alias("length")), "conv_id")
    owned = rollup(lengths, F.min("conv_id").alias("owner"), F.max("length").alias("longest"))
    owned = owned.groupBy("owner").agg(F.min("before").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    members = paths.join(owned, paths["conv_id"] == owned["owner"], "left").select("conv_id", F.coalesce("shared", "cost").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    members = stored(members, "conversation_members")

    counts = (F.min(F.struct("conv_id", "shared")).alias("first"), F.count("*").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.sum("shared").alias("shared"))
    zero = F.lit(0).cast("long")
    root = members.agg(*counts).where("n_convs > 0").select(zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("before"), *(c for c in ("first", "n_convs", "n_leaves", "shared")))
    nodes = rollup(blocks.join(members, "conv_id"), *counts).unionByName(root, allowMissingColumns=True)
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("before")
    nodes = nodes.select("depth", "a", "b", "parent_a", "parent_b", F.col("first.conv_id").alias("conv_id"), "n_convs", "n_leaves", saved.alias("saved"))
    nodes = stored(nodes, "prefix_nodes")

    above = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(parents, ["depth", "parent_a", "parent_b"], "left").join(children, ["depth", "a", "b"], "left")
    alone = F.when((F.col("depth") == 0) & F.col("n_children").isNull(), 1).otherwise(F.col("n_leaves"))
    tree = tree.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), alone.cast("long").alias("n_leaves"), "saved")
    ends = paths.join(nodes.select("depth", "a", "b", F.col("conv_id").alias("node_conv_id")), ["depth", "a", "b"]).select("conv_id", "node_conv_id", "depth")
    return tree, ends


def id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node.

    A digest needs its text in order.  Ids are therefore sorted and written out in
    pieces by all tasks, and only the pieces of a node meet in one, which reads them
    one at a time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(k).to_pylist() for k in range(3))
            found = []
            for node, rows in groupby(zip(*columns, strict=True), lambda r: r[:2]):
                ids = [r[2] for r in rows]
                found += [(*node, ids[k], ",".join(map(str, ids[k : k + PIECE_IDS]))) for k in range(0, len(ids), PIECE_IDS)]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["node_conv_id", "depth", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple[int, int, str]]:
            pieces = (tuple(r.values()) for batch in batches for r in batch.to_pylist())
            for node, rows in groupby(pieces, lambda r: r[:2]):
                text, between = hashlib.sha256(), ""
                for *_, ids in rows:
                    text.update(f"{between}{ids}".encode())
                    between = ","
                yield *node, text.hexdigest()

        for found in batched(digests(), PIECE_IDS):
            yield pa.RecordBatch.from_pydict(dict(zip(("conv_id", "depth", "ends_sha256"), zip(*found, strict=True), strict=True)))

    order = ["node_conv_id", "depth", "conv_id"]
    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "node_conv_id long, depth long, first long, ids string")
    pieces = pieces.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "first")
    return pieces.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def prefix_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree's nodes, each with a digest of the conversations that end there."""
    tree, ends = prefix_tree(turns, conversations=conversations)
    none = F.lit(hashlib.sha256().hexdigest())
    found = tree.join(id_list_digests(ends), ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256")
