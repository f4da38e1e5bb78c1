"""Rank documents for short texts by the words they share.

A word's weight falls with the number of documents that hold it, and counts more
where it is frequent in a document that is short for the corpus (BM25, in whole
numbers, so that equal scores are equal everywhere).

Documents are read once for the words that the items ask for, which leaves a few
numbers a document.  Tasks then take blocks of documents.  For each item they turn
the bitmaps of its words into a mask a document, telling which of the words it has,
and group documents by mask.  The sum of the highest scores of a mask's words is the
most that its documents can reach.  Masks are evaluated from the highest such sum
down, until none can reach the item's current last place.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hexatlas.llm.files import stored
from hexatlas.llm.words import slices, split
from hexatlas.sources.tables import table_path

#: Items searched for in one pass over the documents; more of them take more passes.
BLOCK_ITEMS = 2000
#: Cells of a block of documents by words: bounds a task's memory to about ten bytes a cell.
BLOCK_CELLS = 1 << 22
#: Documents whose scores are computed at once.
SCORED = 64
#: Bytes that stand in no word: all of ASCII but letters and digits.
APART = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])


class Queries:
    """Items by their distinct words, which are numbered across all items."""

    def __init__(self, texts: list[str | None]):
        words = split(texts, fold_case=True, apart=APART)
        self.words, number = np.unique(words.hashes, return_inverse=True)
        self.items = []
        for start, end in zip(words.first, words.first[1:]):
            terms, times = np.unique(number[start:end], return_counts=True)
            self.items.append((terms, times))

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of words of each text; then text, word and how often it stands
        there, for every word that an item has."""
        words = split(texts, fold_case=True, apart=APART)
        if not len(self.words):
            none = np.zeros(0, np.int64)
            return words.counts, none, none, none
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        asked = self.words[at] == words.hashes
        both, times = np.unique(words.text_of()[asked] * len(self.words) + at[asked], return_counts=True)
        return words.counts, both // len(self.words), both % len(self.words), times


def word_counts(docs: DataFrame, queries: Queries) -> DataFrame:
    """doc_id, n_words, and the numbers and counts of the items' words in every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            n_words, text, terms, times = queries.count(texts)
            offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(n_words), *lists], ["doc_id", "n_words", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, terms array<int>, times array<int>")


def masks(there: np.ndarray) -> np.ndarray:
    """A number for each column of a table of booleans, the same for equal columns."""
    bits = np.packbits(there, axis=0)
    bits = np.concatenate([bits, np.zeros((-len(bits) % 8, bits.shape[1]), np.uint8)])
    group = np.zeros(bits.shape[1], np.int64)
    for part in np.ascontiguousarray(bits.T).view(np.uint64).T:
        _, number = np.unique(part, return_inverse=True)
        group = np.unique(group * (number.max(initial=0) + 1) + number, return_inverse=True)[1]
    return group


class Places:
    """The best documents of one item so far, as (-score, id is missing, id)."""

    def __init__(self, terms: np.ndarray, times: np.ndarray, limit: int):
        self.terms, self.times, self.limit = terms, times, limit
        self.best: list[tuple[int, bool, int]] = []

    def least(self) -> int:
        """The score below which a document has no place."""
        return -self.best[-1][0] if len(self.best) == self.limit else 1

    def add(self, scores: np.ndarray, present: np.ndarray, highest: np.ndarray, ids: list[int | None]) -> None:
        """Place documents; ``scores`` has a row a word, ``present`` tells where they
        are above 0, ``highest`` is the most in each row."""
        there = present[self.terms]
        group = masks(there)
        _, one = np.unique(group, return_index=True)
        most = ((self.times * highest[self.terms]) @ there[:, one])[group]
        able = np.flatnonzero(most >= self.least())
        able = able[np.argsort(-most[able], kind="stable")]
        for k in range(0, len(able), SCORED):
            if most[able[k]] < self.least():
                break
            docs = able[k : k + SCORED]
            found = self.times @ scores[np.ix_(self.terms, docs)]
            good = found >= self.least()
            rows = [(-s, ids[d] is None, ids[d] or 0) for s, d in zip(found[good].tolist(), docs[good].tolist(), strict=True)]
            self.best = heapq.nsmallest(self.limit, self.best + rows)


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` documents with the highest score for each item.

    Columns used: doc_id, text; item_id, text.  Returns item_id, rank (from 1),
    doc_id and score; documents that share no word of weight with an item have no
    row.  Equal scores go by doc_id, a missing one last.  Null and empty texts have
    no words.  Rows that repeat a doc_id are separate documents; items that are equal
    in id and text count once, those that share only the id are ranked apart.  The
    items are a query set: they go to every task in blocks of bounded number.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct().withColumn("item", F.xxhash64("item_id", "text"))
    blocks = -(-items.count() // BLOCK_ITEMS)
    schema = "item long, item_id long, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod("item", F.lit(blocks)) == block).collect()
        queries = Queries([r.text for r in rows])
        counted = stored(word_counts(docs, queries), "word_counts")
        n_docs, n_words = counted.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        weights = np.zeros(len(queries.words), np.int64)
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
        keys = [(r.item, r.item_id) for r in rows]

        def place(batches: Iterator[pa.RecordBatch], keys=keys, queries=queries, weights=weights, n_docs=n_docs, n_words=n_words) -> Iterator[pa.RecordBatch]:
            places = [Places(*x, limit) for x in queries.items]
            step = max(1, min(4096, BLOCK_CELLS // max(1, len(weights))))
            for batch in batches:
                for rows in (batch.slice(k, step) for k in range(0, batch.num_rows, step)):
                    terms, times = (rows.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                    doc = np.repeat(np.arange(rows.num_rows), np.diff(rows.column(2).offsets.to_numpy()))
                    length = 75 + 25 * rows.column(1).to_numpy() * n_docs // max(1, n_words)
                    scores = np.zeros((len(weights), rows.num_rows), np.int64)
                    scores[terms, doc] = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
                    present, highest, ids = scores > 0, scores.max(axis=1, initial=0), rows.column(0).to_pylist()
                    for item in places:
                        item.add(scores, present, highest, ids)
            best = [(*key, None if no_id else i, -s) for key, item in zip(keys, places, strict=True) for s, no_id, i in item.best]
            yield pa.RecordBatch.from_arrays([pa.array([b[k] for b in best], pa.int64()) for k in range(4)], ["item", "item_id", "doc_id", "score"])

        found = found.union(counted.mapInArrow(place, schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return rank_documents(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
