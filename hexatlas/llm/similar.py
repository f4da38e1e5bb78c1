"""Exact Jaccard join of documents on their word shingles.

A document's set holds its distinct runs of five words (lower-cased A to Z); a
shorter text counts as one run.  Two documents link when their sets' Jaccard
similarity reaches a threshold, and links are followed to groups.

The join treats sets by their size.  Small ones list all their subsets that are
large enough to prove a link, so that two of them link exactly when they list
the same one.  Large ones are dealt into parts by shingle hash, with more parts
than two linked sets can differ in: at least one part is then the same in both,
and an inverted list for each part's content finds the pair.  A part holds some
shingles together, so a passage that many documents share makes no long lists.
The size from which lists are cheaper follows from the cost of either way.

Within a list, documents are compared with the list's first only.  Pairs that
this leaves open (neither linked through the first nor compared) are compared in
a second step, so no link is lost and no list expands to all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hexatlas.llm.files import stored
from hexatlas.llm.subwords import ragged
from hexatlas.llm.words import mix, run_hashes, slices, split
from hexatlas.operators.graph import components
from hexatlas.sources.tables import table_path

SHINGLE_WORDS = 5
#: Hash bits of a shingle inside a slice of texts; the others hold the text's number.
BITS = 52
#: A document's set: ``node`` tells equal sets, ``row`` finds the text again.
SETS = "doc_id long, row long, n_shingles long, node long, sketch array<long>, fine binary"
#: Bits of a sketch: each is the parity of how many shingles fall to it, so two
#: sets differ in at least as many shingles as their sketches do in bits.
SKETCH_BITS = 512
#: Cost of comparing two texts, in rows of an index.
COMPARE_ROWS = 10


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each, and where each text's begin."""
    words = split(texts, fold_case=True)
    at, runs = words.runs(SHINGLE_WORDS)
    owner = words.text_of()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        runs = np.concatenate([runs, run_hashes(words.hashes, words.first[short], words.first[short + 1])])
        owner = np.concatenate([owner, short])
    both = np.unique((owner.astype(np.uint64) << np.uint64(BITS)) | (runs >> np.uint64(64 - BITS)))
    first = np.searchsorted(both, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))
    return both & np.uint64((1 << BITS) - 1), first


def set_signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    scan = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    return mix(scan[first[1:]] - scan[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def fine_sketches(shingles: np.ndarray, first: np.ndarray) -> pa.Array:
    """Longer sketches of sets that outgrow the common one, with about as many bits
    as the set has shingles; null for others.  The length is a power of two, so a
    longer sketch folds to the length of a shorter one."""
    sizes = np.diff(first)
    large = sizes > SKETCH_BITS
    bits = np.where(large, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), 0)
    ends = np.cumsum(bits)
    member = np.repeat(large, sizes)
    length, start = (np.repeat(x, sizes)[member] for x in (bits, ends - bits))
    place = start + (shingles[member] & (length - 1).astype(np.uint64)).astype(np.int64)
    data = np.packbits((np.bincount(place, minlength=int(bits.sum())) & 1).astype(np.uint8))
    offsets = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.array([data[a:b].tobytes() if b > a else None for a, b in zip(offsets, offsets[1:])], pa.binary())


def bits_apart(one: bytes, other: bytes) -> int:
    """In how many bits two fine sketches differ; their sets differ in no fewer shingles."""
    x, y = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def sketches(shingles: np.ndarray, first: np.ndarray) -> pa.Array:
    """A sketch of each set, for ruling pairs out without their texts."""
    n = len(first) - 1
    place = np.repeat(np.arange(n), np.diff(first)) * SKETCH_BITS + (shingles % SKETCH_BITS).astype(np.int64)
    bits = (np.bincount(place, minlength=n * SKETCH_BITS) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (SKETCH_BITS // 64), np.packbits(bits).view(np.int64))


class Index:
    """What each set is listed under, for a similarity threshold in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1, 2]
        while edges[-1] < 1 << 40:  # a class ends no sooner than what the largest set of the one before links to
            edges.append(max(edges[-1], (edges[-1] - 1) * 100 // percent) + 1)
        #: Linked sets are in the same or in neighbouring size classes.
        self.edges = np.array(edges)
        self.small = max((n for n in range(1, 64) if self.subsets(n) <= COMPARE_ROWS * 0.6 * n), default=0)

    def least(self, n: int) -> int:
        """The fewest shingles that a set of ``n`` shares with one that it links to."""
        return -(-n * self.percent // 100)

    def subsets(self, n: int) -> int:
        return sum(math.comb(n, k) for k in range(self.least(n), n + 1))

    def small_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Subsets that prove a link with a small set that lists them too: two sets
        link if what they share is at least the threshold of what they hold, so a
        subset is listed with the size of the other set."""
        n, own = len(shingles), mix(shingles)
        keys = []
        for size in range(self.least(n), n + 1):
            sums = np.array([own[list(c)].sum() for c in combinations(range(n), size)], np.uint64)
            for other in range(size, self.small + 1):
                if 100 * size >= self.percent * (n + other - size):
                    keys.append(mix(sums + np.uint64(min(n, other) << 8 | max(n, other))))
        return np.concatenate(keys)

    def large_keys(self, shingles: np.ndarray, first: np.ndarray, sets: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
        """Part contents of the chosen sets in their own size class, or (shift 1) the
        next; the owner and key of each."""
        sizes = np.diff(first)[sets]
        where = np.searchsorted(self.edges, sizes, "right") - 1 + shift
        differ = 100 / self.percent
        low, top = self.edges[where], self.edges[where + 1] - 1
        most = np.minimum(np.floor(sizes * differ), top)
        apart = np.floor((sizes + most) * (100 - self.percent) / (100 + self.percent) + 1e-9)
        spread = 2 * differ * (100 - self.percent) / (100 + self.percent)
        parts = np.ceil(low * spread * 1.08).astype(np.int64) + 6
        member = ragged(first[sets], sizes)
        owner = np.repeat(np.arange(len(sets)), sizes)
        part = (shingles[member].astype(np.float64) * (parts[owner] / 2.0**BITS)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])])) if len(member) else member
        content = np.add.reduceat(mix(shingles[member]), new) if len(new) else np.zeros(0, np.uint64)
        owners, filled = owner[new], part[new]
        label = lambda o, p: mix((where[o].astype(np.uint64) << np.uint64(40)) + p.astype(np.uint64) + np.uint64(1))
        keys = mix(content ^ label(owners, filled))
        # where parts without shingles might be all that two sets have in common, list those as well
        for k in np.flatnonzero(np.bincount(owners, minlength=len(sets)) <= apart):
            empty = np.setdiff1d(np.arange(parts[k]), filled[owners[: len(filled)] == k])
            owners = np.concatenate([owners, np.full(len(empty), k)])
            keys = np.concatenate([keys, mix(label(np.full(len(empty), k), empty))])
        return sets[owners], keys

    def keys(self, shingles: np.ndarray, first: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Owner and key of everything that the chosen sets are listed under."""
        sizes = np.diff(first)[sets]
        large = sets[sizes >= self.least(self.small + 1)]
        found = [self.large_keys(shingles, first, large, shift) for shift in (0, 1)]
        for k in sets[(sizes > 0) & (sizes <= self.small)]:
            keys = self.small_keys(shingles[first[k] : first[k + 1]])
            found.append((np.full(len(keys), k), keys))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def rooted_rows(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, row (the hash of id and text), n_shingles and root of every document.

    Documents with the same root are in one group, unless they have no shingles.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    index = Index(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            shingles, first = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays([*(rows.column(k) for k in (0, 2)), pa.array(np.diff(first)), pa.array(set_signatures(shingles, first)), sketches(shingles, first), fine_sketches(shingles, first)], ["doc_id", "row", "n_shingles", "node", "sketch", "fine"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets in one task are listed once
        for rows, texts in slices(batches):
            shingles, first = shingle_sets(texts)
            nodes = set_signatures(shingles, first).tolist()
            fresh = [k for k, node in enumerate(nodes) if first[k] < first[k + 1] and not (node in seen or seen.add(node))]
            owners, keys = index.keys(shingles, first, np.array(fresh, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(24)).view(np.int64)), rows.column(0).take(pa.array(owners))], ["key", "ref"])

    sets = stored(docs.select("doc_id", "text", "row").mapInArrow(describe, SETS), "shingle_sets")
    lists = Window.partitionBy("key").orderBy("ref")
    pairs = docs.select("row", "text").mapInArrow(listed, "key long, ref long").withColumn("first", F.first("ref").over(lists))
    pairs = pairs.where("ref <> first").groupBy("first", "ref").agg(F.count("*").alias("shared"))
    known = F.struct("n_shingles", *(F.col("sketch")[k].alias(f"s{k}") for k in range(SKETCH_BITS // 64)))
    nodes = sets.groupBy(F.col("row").alias("ref"), "node").agg(F.first(known).alias("set"))
    pairs = pairs.join(nodes.select("ref", F.col("node").alias("b"), F.col("set").alias("set_b")), "ref")
    pairs = pairs.join(nodes.select(F.col("ref").alias("first"), F.col("node").alias("a"), F.col("set").alias("set_a")), "first").where("a <> b")
    pairs = pairs.select("a", "b", "shared", "set_b", may_link("set_a", "set_b", percent).alias("near"))
    # equal sets that several tasks listed make the same pair
    pairs = stored(pairs.groupBy("a", "b").agg(F.max("shared").alias("shared"), F.first("set_b").alias("set_b"), F.first("near").alias("near")), "candidates")

    # each document against the first it shares most lists with; most groups are whole after that
    best = pairs.where("near").groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")).select("a", "b")
    links = compare(docs, sets, best, percent)
    groups = components(links)

    def named(df: DataFrame) -> DataFrame:
        """The pairs with the groups that both are in so far."""
        for node in ("a", "b"):
            df = df.join(groups.select(F.col("node").alias(node), F.col("root").alias(f"{node}_root")), node, "left").withColumn(f"{node}_root", F.coalesce(f"{node}_root", node))
        return df

    # then against all other first documents that it may link with outside its group
    links = links.union(compare(docs, sets, named(pairs.where("near").select("a", "b")).where("a_root <> b_root").select("a", "b"), percent))
    groups = components(links)
    # then whatever shares a list's first document, may link and isn't in one group yet
    members = stored(named(pairs.drop("shared")), "members")
    outside = members.where("a_root <> b_root")
    others = members.select("a", F.col("b").alias("c"), F.col("b_root").alias("c_root"), F.col("set_b").alias("set_c"), (F.col("a_root") == F.col("b_root")).alias("c_inside"))
    once = F.col("c_inside") | (F.col("b") < F.col("c"))  # two documents outside the first one's group meet in one order only
    open_pairs = outside.join(others, (outside["a"] == others["a"]) & (F.col("b_root") != F.col("c_root")) & once & may_link("set_b", "set_c", percent))
    left = open_pairs.select("b", "c").union(outside.where("near").select("b", "a"))
    left = left.select(F.least("b", "c").alias("a"), F.greatest("b", "c").alias("b")).distinct()
    left = left.join(best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    groups = components(links.union(compare(docs, sets, left, percent)))

    return sets.join(groups, "node", "left").select("doc_id", "row", "n_shingles", F.coalesce("root", "node").alias("root"))


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Columns used: doc_id and text.  component_id is the smallest doc_id reachable
    by links of at least ``percent`` similarity, the document's own included.
    Texts without words link with nothing.  Rows that repeat an id are separate
    documents; a row without an id takes part, and has no component_id unless
    one with an id is reachable.
    """
    rooted = rooted_rows(docs, percent)
    least = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    found = rooted.where("n_shingles > 0").join(least, "root").select("doc_id", "n_shingles", F.col("least").alias("component_id"))
    return found.union(rooted.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def may_link(one: str, other: str, percent: int) -> Column:
    """False only for sets that can't link: they would have to differ in fewer
    shingles than their sizes, or their sketches, say that they do."""
    apart = sum((F.bit_count(F.col(f"{one}.s{k}").bitwiseXOR(F.col(f"{other}.s{k}"))) for k in range(SKETCH_BITS // 64)), F.lit(0))
    n, m = F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")
    most = (n + m) * (100 - percent)
    return (F.abs(n - m) * (100 + percent) <= most) & (apart * (100 + percent) <= most)


def likely(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that fine sketches, a few hundredths of the texts' size, don't rule out."""
    fine = sets.where("fine is not null").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("fine").alias("fine"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes, one, other = (rows.column(k).to_pylist() for k in (2, 3, 4))
            near = [x is None or y is None or bits_apart(x, y) * (100 + percent) <= n * (100 - percent) for n, x, y in zip(sizes, one, other, strict=True)]
            yield rows.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = pairs.select("a", "b")
    for node in ("a", "b"):
        both = both.join(fine.select(F.col("node").alias(node), F.col("n").alias(f"n_{node}"), F.col("fine").alias(f"fine_{node}")), node, "left")
    return both.select("a", "b", F.expr("n_a + n_b"), "fine_a", "fine_b").mapInArrow(keep, "a long, b long")


def compare(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link, judged on the whole texts of their nodes."""
    pairs = stored(likely(sets, pairs, percent), "likely_pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # written first: Spark then knows how few rows are wanted, and reads the texts without a shuffle while that holds
    rows = stored(sets.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("row").alias("row")), "compared_rows")
    found = docs.select("row", "text").join(rows.select("row"), "row", "left_semi")
    texts = stored(rows.join(found, "row").select("node", "text"), "compared_texts")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ones in slices(batches, text=2):
            others = rows.column(3).to_pylist()
            a, first_a = shingle_sets(ones)
            b, first_b = shingle_sets(others)
            linked = []
            for k in range(len(ones)):
                x, y = a[first_a[k] : first_a[k + 1]], b[first_b[k] : first_b[k + 1]]
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(judge, "a long, b long"), "links")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_groups(spark.read.parquet(table_path(folder, "documents")))
